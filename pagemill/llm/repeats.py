"""Substring dedup: cut passages that an earlier text already has, by relative Lempel-Ziv parsing.

The reference of a text are all texts before it and its own beginning. A text is parsed from left to right into factors:
the longest stretches that continue at one place of the reference. Factors of ``window`` words or more are repeats.

To find them without comparing texts with each other, every window of words is named by its least ``GRAM`` words (by a
hash), its anchor. Equal windows have equal anchors, and neighbouring windows mostly share one, so a text is a
short list of runs of windows. The index of the reference has one entry for each anchor with the place where it came first.
Its blocks are dealt out by the anchor's hash, and each run is looked up in the one block that can hold it:

* If an anchor occurs in one context only, all of its runs but the first repeat the first one as a whole.
* At the ends of a factor the contexts differ. The windows there are looked up one by one in the same way.

Each lookup needs the first place of a key and one join. Both cope with passages that very many texts share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import discard, parts, staged, table

WINDOW = 20
GRAM = 8
FACTORS = "array<struct<begin:int,end:int,source:bigint,source_begin:int>>"

_LAST = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


class WordHashes:
    """Hashes of any stretch of words in some texts. ``starts`` and ``lengths`` say which words belong to a text."""

    def __init__(self, texts: list[bytes]) -> None:
        words = [t.split() for t in texts]  # at ASCII white space
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        n = int(self.lengths.sum())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text), np.uint64, n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64)))
        self.scale = _powers(_INVERSE, n + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``begin`` up to ``end``, equal for equal words wherever they stand."""
        mixed = (self.sums[end] - self.sums[begin]) * self.scale[begin] + (end - begin).astype(np.uint64)
        for shift, factor in ((29, 0xBF58476D1CE4E5B9), (32, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        return mixed ^ mixed >> np.uint64(29)


def runs(hashes: WordHashes, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text, first word within it, windows, hash of the anchor and of all words."""
    at = np.arange(max(int(hashes.lengths.sum()) - gram + 1, 0))
    names = hashes.of(at, at + gram)
    least, width, wanted = at, 1, window - gram + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        left, right = least[: len(least) - step], least[step:]
        least = np.where(names[right] < names[left], right, left)
        width += step
    count = np.maximum(hashes.lengths - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = within + hashes.starts[text]
    anchor = least[begin]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))[: len(text)])
    n = np.diff(np.concatenate((first, [len(text)])))
    return text[first], within[first], n, names[anchor[first]], hashes.of(begin[first], begin[first] + n + window - 1)


def _texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the keys ``_doc`` and ``_check``; rows without an id come after all others."""
    check = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_check": check})


def _encoded(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in batch["text"].to_pylist()]


def _first_places(rows: DataFrame, *keys: str, more: tuple[Column, ...] = ()) -> DataFrame:
    """The earliest place of all keys that occur more than once."""
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_places"), F.min(F.struct("doc", "begin")).alias("first"), *more)
    return found.where("n_places > 1").drop("n_places")


def _find_runs(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """All runs of all texts, one row each."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            data = _encoded(part)
            text, begin, n, anchor, words = runs(WordHashes(data), window, gram)
            check = np.array([zlib.crc32(t) for t in data], np.int64)
            columns = (part["doc_id"].to_numpy(zero_copy_only=False)[text], check[text], begin.astype(np.int32), n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (*columns, anchor.view(np.int64), words.view(np.int64))],
                ["doc", "check", "begin", "n", "anchor", "words"],
            )

    fields = "doc long, check long, begin int, n int, anchor long, words long"
    return _texts(docs).select(F.col("_doc").alias("doc_id"), "text").mapInArrow(describe, fields)


def _find_windows(open_runs: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The single windows of some runs, one row each."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch)):
            hashes, asked = WordHashes(_encoded(part)), part["runs"]
            run = asked.flatten()
            begin, n, anchor = (run.field(k).to_numpy() for k in range(3))
            text = np.repeat(np.arange(len(part)), asked.value_lengths().to_numpy())
            within = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            text, anchor = np.repeat(text, n), np.repeat(anchor, n)
            at = within + hashes.starts[text]
            doc, check = (part[c].to_numpy()[text] for c in ("doc", "check"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (doc, check, within.astype(np.int32), anchor, hashes.of(at, at + window).view(np.int64))],
                ["doc", "check", "begin", "anchor", "words"],
            )

    per_text = open_runs.groupBy("doc", "check").agg(F.collect_set(F.struct("begin", "n", "anchor")).alias("runs"))
    # rows that repeat both id and text are one text here
    texts = _texts(docs).select("text", "_doc", "_check")
    joined = texts.join(per_text, (F.col("_doc") == F.col("doc")) & (F.col("_check") == F.col("check")))
    return joined.select("doc", "check", "text", "runs").mapInArrow(
        describe, "doc long, check long, begin int, anchor long, words long"
    )


def parse_factors(matches: list[dict]) -> list[dict]:
    """Factors from left to right: matches that continue at the same place of one source become one.

    A match has ``begin``, ``end``, ``source`` (a document) and ``source_begin``.
    """
    factors: list[dict] = []
    for m in sorted(matches, key=lambda m: (m["begin"], m["end"])):
        last = factors[-1] if factors else None
        if last and last["source"] == m["source"] and m["begin"] <= last["end"] and (
            m["begin"] - last["begin"] == m["source_begin"] - last["source_begin"]
        ):
            last["end"] = max(last["end"], m["end"])
        else:
            factors.append(dict(m))
    return factors


def _cut(text: str | None, factors: list[dict]) -> tuple[str | None, int, int]:
    """The words outside all factors, joined by one space; the number of words, and of those removed."""
    words = (text or "").encode("utf-8", "replace").split()
    kept, done = [], 0
    for f in factors:
        kept += words[done : f["begin"]]
        done = max(done, f["end"])
    kept += words[done:]
    return None if text is None else b" ".join(kept).decode(), len(words), len(words) - len(kept)


def cut_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``docs`` without passages of ``window`` words or more that occur earlier, in a smaller ``doc_id`` or the same text.

    ``text`` becomes the words that are left, joined by one space; NULL stays NULL. Added are ``n_words``, ``n_removed`` and
    ``factors``, the removed stretches with the document and word where each stands first; existing columns of these
    names are replaced. Repeats are judged on the texts as given, not on what is left of them. Words are
    separated by ASCII white space and compared as they are.

    Rows that share both id and text are not repeats of each other. A row without an id comes after all others and is given as
    source 2**63 - 1.
    """
    found = staged(_find_runs(docs, window, gram), "repeat_runs")
    # most anchors occur once; written down, the others can be joined by splitting those that very many texts share
    shared = staged(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat_anchors")
    known = staged(found.join(shared, "anchor"), "repeat_known_runs")
    discard(found, shared)
    several = (F.min("words") != F.max("words")).alias("open")
    anchors = staged(_first_places(known, "anchor", more=(several,)), "repeat_anchors")
    later = F.struct("doc", "begin") > F.col("first")
    matches = staged(known.join(anchors, "anchor").where(F.col("open") | later), "repeat_matches")
    discard(known, anchors)

    windows = staged(_find_windows(matches.where("open"), docs, window), "repeat_windows")
    first = staged(_first_places(windows, "anchor", "words"), "repeat_first_windows")
    singles = windows.join(first, ["anchor", "words"]).where(later)
    match = lambda n: F.struct(
        "begin", (F.col("begin") + n + F.lit(window - 1)).alias("end"), F.col("first.doc").alias("source"),
        F.col("first.begin").alias("source_begin"),
    ).alias("match")
    hits = matches.where("NOT open").select("doc", "check", match(F.col("n"))).union(singles.select("doc", "check", match(F.lit(1))))
    hits = hits.groupBy("doc", "check").agg(F.collect_set("match").alias("_matches"))

    made = ("n_words", "n_removed", "factors")
    keep = [c for c in docs.columns if c not in made]
    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    same = (F.col("_doc") == F.col("doc")) & (F.col("_check") == F.col("check"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("source", pa.int64()), ("source_begin", pa.int32())]))
        for part in (p for batch in batches for p in parts(batch)):
            factors = [parse_factors(m or []) for m in part["_matches"].to_pylist()]
            texts, n_words, n_removed = zip(*map(_cut, part["text"].to_pylist(), factors), strict=True)
            columns = [pa.array(texts, pa.string()) if c == "text" else part[c] for c in keep]
            columns += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(factors, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *made])

    joined = _texts(docs.select(*keep)).join(hits, same, "left").select(*keep, "_matches")
    return joined.mapInArrow(cut, f"{fields}n_words long, n_removed long, factors {FACTORS}")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without passages of 20 words that occur earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "factors"
    )
