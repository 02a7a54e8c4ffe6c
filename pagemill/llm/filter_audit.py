"""What each filter of a chain removes, and what it would remove in any other place of the chain.

Every document gets a mask with one bit for each filter that it fails, so each part of a corpus is fully described by the
number of documents for each mask. A walk over all subsets of filters in Gray-code order switches one filter at a time:
each mask keeps the number of active filters that it fails, and the running survivors change only where that
number leaves or reaches zero. The survivors of every subset are stored; a step of any order is the
difference of two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import parts, staged, table

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b"#$%&*|"

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_text_filters(text: str) -> int:
    """The filters A to D that a text fails, as bits: too few words, too few distinct ones, capitals, marks."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (len(data.translate(None, _MARKS)) < len(data)) << 3
    )


def survivors(masks: np.ndarray, weights: np.ndarray, n_filters: int) -> np.ndarray:
    """Sums of ``weights`` over the rows that pass, for every subset of active filters; row ``k`` has the subset with the bits of ``k``."""
    active, failures, running = 0, np.zeros(len(masks), np.int64), weights.sum(axis=0)
    states = np.empty((1 << n_filters, weights.shape[1]), np.int64)
    states[0] = running
    for step in range(1, 1 << n_filters):
        bit = (step & -step).bit_length() - 1
        active ^= 1 << bit
        fails = masks >> bit & 1 == 1
        if active >> bit & 1:
            running = running - weights[fails & (failures == 0)].sum(axis=0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            running = running + weights[fails & (failures == 0)].sum(axis=0)
        states[active] = running
    return states


def order_report(states: np.ndarray, names: str) -> pd.DataFrame:
    """One row for each order of the filters and step, from the stored survivors (documents, good ones, toxic ones)."""
    everything = len(states) - 1
    rows, shapley = [], dict.fromkeys(names, 0)
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed, good, toxic = (states[before] - states[after]).tolist()
            fails = int(states[0, 0] - states[1 << k, 0])
            unique = int(states[everything ^ 1 << k, 0] - states[everything, 0])
            shapley[names[k]] += removed
            rows.append(("".join(names[j] for j in order), step, int(states[after, 0]), removed, fails - removed, unique, good, toxic))
            before = after
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    report = pd.DataFrame(rows, columns=columns)
    return report.assign(shapley=[shapley[order[step - 1]] for order, step in zip(report["filter_order"], report["step"], strict=True)])


def audit_filters(docs: DataFrame, names: str) -> DataFrame:
    """How the filters ``names`` (a letter each, at most six) work together in every ``part`` of ``docs``.

    ``docs`` has ``part``, ``mask`` (bit k is set if filter k fails), ``good`` and ``toxic`` (booleans; NULL is false).
    A NULL part is the part ``''``; a NULL mask fails nothing. A part without rows has no report. Returns ``REPORT``:
    for each order and step the documents ``kept`` after it and ``removed`` by it, those ``redundant`` (they fail the
    filter but were removed before), ``unique_fails`` (they fail this filter only), the good and toxic ones removed,
    and ``shapley``, the documents that the filter removes in all orders taken together.
    """
    if len(names) > 6:
        raise ValueError(f"{len(names)} filters have too many orders to report them all")
    count = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
    cells = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("mask", F.lit(0)).alias("mask"))
    cells = cells.agg(F.count(F.lit(1)).alias("n"), count("good"), count("toxic"))

    def report(cells: pd.DataFrame) -> pd.DataFrame:  # at most 64 rows
        weights = cells[["n", "good", "toxic"]].to_numpy(np.int64)
        found = order_report(survivors(cells["mask"].to_numpy(np.int64), weights, len(names)), names)
        return found.assign(part=cells["part"].iloc[0])

    return cells.groupBy("part").applyInPandas(report, REPORT)


def text_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``mask`` of every document for the filters ``FILTERS``.

    A document fails the last filter, E, if a smaller id has the same text. A NULL text is empty. Rows that share an id
    are not copies of each other, and a row without an id is nobody's copy nor original.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            texts = [t or "" for t in part["text"].to_pylist()]
            prints = [hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["lang"], pa.array(map(failed_text_filters, texts), pa.int32()), pa.array(prints, pa.binary())],
                ["doc_id", "part", "mask", "print"],
            )

    found = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    found = staged(found.mapInArrow(describe, "doc_id long, part string, mask int, print binary"), "filter_masks")
    first = found.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return found.join(first, "print", "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.shiftleft(copy, FILTERS.index("E"))).alias("mask")
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of five filters over the stored documents, with the labelled documents that each step costs."""
    label = lambda c: F.max(F.col(c) == 1)
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(label("quality").alias("good"), label("toxic").alias("toxic"))
    masks = text_masks(table(spark, folder, "documents"))
    return audit_filters(masks.join(labels, "doc_id", "left"), FILTERS)
