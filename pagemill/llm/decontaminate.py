"""Benchmark decontamination: find test phrases in training texts and cut them out.

The rows of a task are taken in shards of about a million words, and each shard gets an FM-index over its words.
Every phrase of the benchmark (``window`` consecutive words; a shorter item is one phrase) is searched
backwards in the index, its occurrences are located, and overlapping ones are merged into spans to remove.

The benchmark is the query set: it is read in blocks of bounded size, and each block is searched in all texts.
A lost executor costs only its shards, which are built again from the stored rows.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill.llm.common import parts, set_apart, staged, table
from pagemill.llm.fm_index import FMIndex

WINDOW = 10
SHARD_WORDS = 1_000_000
#: Characters of the benchmark that are searched at a time.
BLOCK_CHARS = 20_000_000

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

RESULT = "n_words long, spans array<struct<begin:int,end:int>>, items array<string>"


def fold_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits (A-Z only is folded); none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class Phrases:
    """The distinct phrases of some benchmark items, with the items each belongs to."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            found = fold_words(text)
            for k in range(max(1, len(found) - window + 1) if found else 0):
                owners[tuple(found[k : k + window])].add(item)
        self.window = window
        self.phrases = list(owners)
        self.owners = [sorted(x) for x in owners.values()]
        self.vocabulary = {w: k for k, w in enumerate({w for p in self.phrases for w in p})}
        self.codes = np.full((len(self.phrases), window), -1, np.int64)
        self.lengths = np.array([len(p) for p in self.phrases], np.int64)
        for row, phrase in zip(self.codes, self.phrases, strict=True):
            row[window - len(phrase) :] = [self.vocabulary[w] for w in phrase]


def search_shard(texts: list[array], seen: dict[bytes, int], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Hit flags of all words of a shard, where each text starts in them, and the items found in each text.

    ``texts`` holds word codes by ``seen``. Every text is followed by a code of its own, so no phrase spans two
    texts and equal texts are told apart at their ends.
    """
    ends = len(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    codes = np.empty(starts[-1], np.int64)
    for k, text in enumerate(texts):
        codes[starts[k] : starts[k + 1] - 1] = text
    codes += ends
    codes[starts[1:] - 1] = np.arange(ends)

    cover = np.zeros(len(codes) + 1, np.int32)
    items: list[set[str]] = [set() for _ in texts]
    local = np.array([seen.get(w, -1) + ends if w in seen else -2 for w in phrases.vocabulary], np.int64)
    wanted = np.where(phrases.codes >= 0, local[phrases.codes] if len(local) else -1, -1)
    here = np.flatnonzero(~(wanted == -2).any(axis=1))
    if len(here):
        index = FMIndex(codes)
        low, high = index.search(wanted[here])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(here, count)
        rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        at = index.locate(rows)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + phrases.lengths[phrase], -1)
        pairs = np.unique(np.stack((np.searchsorted(starts, at, side="right") - 1, phrase)), axis=1)
        for text, p in pairs.T.tolist():
            items[text].update(phrases.owners[p])
    return np.cumsum(cover[:-1]) > 0, starts, items


def _merged(hit: np.ndarray, old: list | None) -> list[dict[str, int]]:
    """Runs of hit words as spans, together with spans that earlier blocks have found."""
    if old is not None and len(old):
        hit = hit.copy()
        for span in old:
            hit[span["begin"] : span["end"]] = True
    edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"begin": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)]


def _without(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the words of ``spans``, nor what stands between those words."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, done = [], 0
    for span in spans:
        kept.append(text[done : at[span["begin"]][0]])
        done = at[span["end"] - 1][1]
    return "".join([*kept, text[done:]])


def _scan(
    batches: Iterator[pa.RecordBatch], phrases: Phrases, keep: list[str], text: str, cut: bool
) -> Iterator[pa.RecordBatch]:
    seen: dict[bytes, int] = defaultdict()
    seen.default_factory = seen.__len__
    held: list[pa.RecordBatch] = []
    texts: list[array] = []
    size = 0

    def flush() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        hit, starts, items = search_shard(texts, dict(seen), phrases)
        had = {c: rows[c].to_pylist() if c in rows.schema.names else [None] * len(rows) for c in ("spans", "items")}
        spans = [_merged(hit[starts[k] : starts[k + 1] - 1], had["spans"][k]) for k in range(len(rows))]
        columns = {c: rows[c] for c in keep}
        if cut:
            left = [_without(v, s) if s else v for v, s in zip(rows[text].to_pylist(), spans, strict=True)]
            columns[text] = pa.array(left, pa.string())
        columns["n_words"] = pa.array([len(t) for t in texts], pa.int64())
        columns["spans"] = pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
        columns["items"] = pa.array([sorted(x.union(old or ())) for x, old in zip(items, had["items"], strict=True)], pa.list_(pa.string()))
        return pa.RecordBatch.from_pydict(columns)

    for part in (p for batch in batches for p in parts(batch, text)):
        begin = 0
        for k, value in enumerate(part[text].to_pylist()):
            texts.append(array("i", map(seen.__getitem__, fold_words(value))))
            size += len(texts[-1]) + 1
            if size >= SHARD_WORDS:
                held.append(part.slice(begin, k + 1 - begin))
                yield flush()
                begin, size, held, texts = k + 1, 0, [], []
                seen.clear()
        if begin < len(part):
            held.append(part.slice(begin))
    if held:
        yield flush()


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of bounded length; one empty block if it has no items."""
    block, size, any_block = [], 0, False
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "") + 100
        if size >= BLOCK_CHARS:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def find_benchmark_phrases(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, cut_text: bool = False, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, the ``spans`` of words to remove, and the ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``; items without words find nothing. A NULL text has no words.
    Columns of ``docs`` with the three names are replaced. ``text`` is dropped, or returned without its spans if
    ``cut_text`` is set.
    """
    found = {"n_words", "spans", "items"}
    out = docs.drop(*found)
    blocks = _blocks(benchmark)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        last = following is None
        phrases = Phrases(block, window)
        kept = [f for f in out.schema if f.name not in found and (f.name != text or cut_text or not last)]

        def scan(batches, phrases=phrases, keep=[f.name for f in kept], cut=cut_text and last):
            return _scan(batches, phrases, keep, text, cut)

        out = out.mapInArrow(scan, StructType([*kept, *StructType.fromDDL(RESULT)]))
        if not last:
            out = staged(out, "decontamination")
        block = following
    return out


def remove_benchmark_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the spans of benchmark phrases cut from ``text``; a text that was nothing else goes.

    Documents without a phrase are passed on unchanged.
    """
    rows, restore = set_apart(docs, "text")
    found = find_benchmark_phrases(rows, benchmark, window, cut_text=True)
    return restore(found.where((F.size("spans") == 0) | F.col("text").rlike(_WORD.pattern)))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every stored document belong to benchmark phrases, and to which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_phrases(docs, table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["begin"]).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )
