"""Near copies: an exact Jaccard join of word shingles, filtered by prefixes under several token orders.

If two sets are similar enough, then under any order of all tokens their prefixes (the first tokens of each set, about
the share by which similar sets may differ) have a token in common. The join therefore works in these steps:

1. Count in how many texts each shingle occurs. The most frequent ones come last in every order, so that widely
   shared passages do not bring unrelated texts together; the rest is ordered by hashes that differ between orders.
2. Take texts with equal sets together, and give each distinct set its prefix under the first order.
3. Within each prefix token, pair every set with one leader, the set with the fewest rarer tokens. A large group of
   near copies is held together by these pairs, whose number is linear.
4. Pair the remaining sets that share a prefix token but are not connected yet. The smaller set of a pair must have the
   token in an even shorter prefix, so pages that share only a template after their own text are not paired.
5. Candidates must also share prefix tokens under the other orders; the survivors' shingles are compared exactly.

No candidate is left out: a pair that is not compared is already connected. Sizes and positions of the shared token
rule out pairs that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import add_columns, discard, may_contain, parts, set_apart, staged, table
from pagemill.llm.components import connected_components

SHINGLE, PERCENT = 5, 80
#: Odd factors: multiplying 64-bit tokens by them gives a different order each time.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: At most so many of the most frequent shingles are known to every task (12 bytes each).
FREQUENT = 1 << 18
#: Shingles that a worker holds while it counts them, 8 bytes each and twice that for sorting.
TALLY_TOKENS = 2_000_000


def shingles(text: str | None, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles of a text as sorted 64-bit hashes.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer words is one shingle; without words, none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(found) - n + 1
    mixed = hashes[:count].copy()
    for k in range(1, n):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed += hashes[k : k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return np.unique(mixed)


@dataclass
class TokenOrders:
    """Total orders of all tokens: by frequency class of the frequent ones, then by a permutation."""

    tokens: np.ndarray
    level: np.ndarray
    percent: int

    def prefix(self, found: np.ndarray, order: int) -> np.ndarray:
        """The first tokens of a set, one more than a similar set may lack."""
        length = len(found) - (self.percent * len(found) + 99) // 100 + 1
        mixed = found * np.uint64(ORDERS[order])
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, found), len(self.tokens) - 1)
            level = np.where(self.tokens[at] == found, self.level[at], 0)
            return found[np.lexsort((mixed, level))[:length]]
        return found[np.argsort(mixed)[:length]]


def token_orders(docs: DataFrame, n: int, percent: int) -> TokenOrders:
    """Count shingles over all texts and keep the most frequent ones.

    A task adds up its own texts first and reports the shingles that it has met more than once.
    """

    def report(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(held)
        held.clear()
        tokens.sort()
        starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        counts = np.diff(starts, append=len(tokens))
        return pa.RecordBatch.from_arrays([pa.array(x[counts > 1]) for x in (tokens[starts].view(np.int64), counts)], ["token", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (p for batch in batches for p in parts(batch)):
            for text in part["text"].to_pylist():
                held.append(shingles(text, n))
                size += len(held[-1])
                if size > TALLY_TOKENS:
                    yield report(held)
                    size = 0
        if size:
            yield report(held)

    counts = docs.select("text").mapInArrow(tally, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = staged(counts.withColumn("class", F.floor(F.log2("n") * 4)), "shingle_counts")
    least, room = None, FREQUENT
    for r in counts.groupBy("class").count().orderBy(F.desc("class")).collect():  # at most 256 classes
        if r["count"] > room:
            break
        least, room = r["class"], room - r["count"]
    top = counts.where(F.col("class") >= F.lit(least).cast("long")).toPandas()
    discard(counts)
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    by = np.argsort(tokens)
    level = 1 + np.log2(np.maximum(top["n"].to_numpy(np.float64), 1)).astype(np.int16)
    return TokenOrders(tokens[by], level[by], percent)


def _sets(docs: DataFrame, orders: TokenOrders, n: int) -> DataFrame:
    """Size, fingerprint and first prefix of every text's set."""

    def describe(part: pa.RecordBatch) -> list[list]:
        sets = [shingles(t, n) for t in part["text"].to_pylist()]
        prefixes = [orders.prefix(s, 0).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], prefixes]

    return add_columns(docs.select("doc_id", "text"), "n long, print binary, prefix array<long>", describe, drop=("text",))


def _possible(percent: int) -> Column:
    """Whether sets x and y, whose first common token stands at ``pos``, can be similar enough."""
    sizes = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    common = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    return sizes & (common * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)


def _verified(pairs: DataFrame, docs: DataFrame, orders: TokenOrders, n: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough.

    Both sides of the join read the same texts by id, so Spark shuffles these once.
    """
    pairs = staged(pairs, "near_copy_pairs")
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    texts = may_contain(docs.select("doc_id", "text"), ids, "doc_id").where("_maybe AND doc_id IS NOT NULL")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=512)
        def of(text: str) -> tuple[np.ndarray, list[np.ndarray]]:
            found = shingles(text, n)
            return found, [orders.prefix(found, k) for k in range(1, len(ORDERS))]

        def similar(x: str, y: str) -> bool:
            (a, a_prefixes), (b, b_prefixes) = of(x), of(y)
            if not all(np.isin(p, q).any() for p, q in zip(a_prefixes, b_prefixes, strict=True)):
                return False
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= orders.percent * (len(a) + len(b) - common)

        for part in (p for batch in batches for p in parts(batch, "text_a")):
            keep = list(map(similar, part["text_a"].to_pylist(), part["text_b"].to_pylist()))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _distinct_sets(sets: DataFrame, prints: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``prefix`` of one text for each fingerprint, that with the smallest id.

    Only sets whose fingerprint (in ``prints``, with its number of ``rows``) may occur again are brought together.
    """
    marked = may_contain(sets.where("n > 0 AND doc_id IS NOT NULL"), prints.where("rows > 1").select("print"), "print")
    again = marked.where("_maybe").groupBy("print").agg(F.min(F.struct("doc_id", "n", "prefix")).alias("s")).select("s.*")
    return marked.where("NOT _maybe").select("doc_id", "n", "prefix").union(again)


def near_copy_groups(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable through similar texts) of all rows.

    ``docs`` has an integer ``doc_id`` and ``text``. Texts are linked when their sets of ``n``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. A text without words, or NULL, is linked with nothing. Rows that repeat
    an id are taken as one document.
    """
    orders = token_orders(docs, n, percent)
    described = staged(_sets(docs, orders, n), "near_copy_prefixes")
    sets = staged(described.select("doc_id", "n", "print"), "near_copy_sets")
    prints = sets.where("n > 0 AND doc_id IS NOT NULL").groupBy("print")
    prints = staged(prints.agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")), "near_copy_prints")
    entries = _distinct_sets(described, prints).select("doc_id", "n", F.posexplode("prefix").alias("pos", "token"))
    entries = entries.repartition("token")  # the leaders are found, and joined, where the tokens already are
    leaders = entries.groupBy("token").agg(
        F.count(F.lit(1)).alias("sharing"), F.min(F.struct("pos", "n", "doc_id")).alias("y")
    )
    shared = staged(
        entries.join(leaders.where("sharing > 1"), "token").select("token", F.struct("pos", "n", "doc_id").alias("x"), "y"),
        "near_copy_shared",
    )
    discard(described)
    pair = (F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    led = shared.where((F.col("x.doc_id") != F.col("y.doc_id")) & _possible(percent)).select(*pair).distinct()
    links = staged(_verified(led, docs, orders, n), "near_copy_links")

    known = connected_components(links)
    labelled = shared.select("token", "x").join(known, F.col("x.doc_id") == F.col("node"), "left")
    labelled = staged(
        labelled.select("token", "x", F.coalesce("component", "x.doc_id").alias("group")), "near_copy_groups"
    )
    discard(shared)
    open_tokens = labelled.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    larger = staged(labelled.join(open_tokens.select("token"), "token"), "near_copy_open")
    discard(labelled)
    # the smaller set of a pair must have the token early enough for the smallest pair that it can be in
    early = (F.col("x.n") - F.col("x.pos")) * (100 + percent) >= F.col("x.n") * (2 * percent)
    smaller = larger.where(early).select("token", F.col("x").alias("y"), F.col("group").alias("other"))
    ordered = F.struct("x.n", "x.doc_id") > F.struct("y.n", "y.doc_id")
    rest = larger.join(smaller, "token").where((F.col("group") != F.col("other")) & ordered & _possible(percent))
    rest = rest.select(*pair).distinct()
    found = connected_components(links.union(_verified(rest, docs, orders, n)))
    discard(larger)

    named = prints.join(found, F.col("first") == F.col("node"), "left")
    named = named.select("print", F.coalesce("component", "first").alias("component_id"))
    return sets.join(named, "print", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, n: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Of rows that repeat an id and a text, one stays. Texts without words, and rows without an id, all stay.
    """
    rows, restore = set_apart(docs, "doc_id", "text")
    groups = near_copy_groups(rows, n, percent).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
    groups = staged(groups.agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("first")), "near_copies")
    doubtful = groups.where("rows > 1 OR _id != first").select("_id", (F.col("_id") != F.col("first")).alias("_copy"))
    marked = may_contain(rows, doubtful.select("_id"), "doc_id")
    asked = marked.where("_maybe AND doc_id IS NOT NULL").join(doubtful, F.col("doc_id") == F.col("_id"), "left")
    once = asked.where("_copy IS NULL OR NOT _copy").dropDuplicates(["doc_id", "text"])
    return restore(marked.where("NOT _maybe OR doc_id IS NULL").select(*rows.columns).union(once.select(*rows.columns)))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents that share at least 85 % of their four-word shingles."""
    return near_copy_groups(table(spark, folder, "documents"), n=4, percent=85)
