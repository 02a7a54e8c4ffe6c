"""Mixing sources by temperature: weights are source token shares raised to one exponent.

1. Count the tokens of every source, split into blocks by a hash of the row. Hot sources are spread over their blocks.
2. Bisect the exponent between 1 (natural shares) and 0 (equal shares) until the weights reach a target entropy,
   or until no source is repeated more often than a limit.
3. Give every source its budget as passes over its blocks in a shuffled order: whole passes first, then the
   blocks at the front of the order until the budget is met. The last block is cut by a hash of its rows.

The driver sees a histogram of source sizes with a fixed number of bins, never a row for every source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.common import staged, table

BLOCKS = 256


def _weights(sizes: list[tuple[float, int]], exponent: float) -> tuple[list[float], float, float]:
    """Weight of one source in each bin, their entropy as a share of the greatest possible, and the sum of powers."""
    powers = [size**exponent for size, _ in sizes]
    total = sum(p * n for p, (_, n) in zip(powers, sizes, strict=True))
    weights = [p / total for p in powers]
    entropy = -sum(n * w * math.log(w) for w, (_, n) in zip(weights, sizes, strict=True) if w)
    most = math.log(sum(n for _, n in sizes))
    return weights, entropy / most if most else 1.0, total


def fit_exponent(
    sizes: list[tuple[float, int]], target_entropy: float | None = None, max_repeats: float | None = None,
    budget: float | None = None,
) -> tuple[float, float]:
    """The exponent, and the budget in tokens that goes with it, for ``(tokens of a source, sources of that size)``.

    The exponent is the smallest that respects ``max_repeats``, or the largest that reaches ``target_entropy``
    (a share of the greatest entropy). With both, the limit on repeats wins. Without a budget, the mixture is
    just large enough for every source to be used in full once.
    """

    def spent(exponent: float) -> float:
        weights = _weights(sizes, exponent)[0]
        return budget or max(size / w for w, (size, _) in zip(weights, sizes, strict=True))

    def repeats(exponent: float) -> float:
        weights = _weights(sizes, exponent)[0]
        return spent(exponent) * max(w / size for w, (size, _) in zip(weights, sizes, strict=True))

    def bisect(flat_enough) -> float:
        """The largest exponent at which ``flat_enough`` holds, if it holds at 0."""
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if flat_enough(middle) else (low, middle)
        return low

    exponent = 1.0
    if target_entropy is not None and _weights(sizes, 1.0)[1] < target_entropy:
        exponent = bisect(lambda e: _weights(sizes, e)[1] >= target_entropy)
    elif target_entropy is None and max_repeats is not None:
        exponent = 0.0
    if max_repeats is not None and repeats(exponent) > max_repeats:
        exponent = max(exponent, bisect(lambda e: repeats(e) > max_repeats))
    return exponent, spent(exponent)


def mix_sources(
    docs: DataFrame, source: str = "source", tokens: Column | None = None, target_entropy: float | None = None,
    max_repeats: float | None = None, budget: float | str | None = None, seed: int = 0,
) -> DataFrame:
    """The mixture: rows of ``docs``, repeated or left out as the budget of their source asks.

    Adds ``epoch`` (0 for a row's first use) and ``position`` (0 to 1; sorting by it interleaves the sources in
    their target shares). ``tokens`` is the count of a row, by default its words. ``budget`` is a number of tokens,
    ``"corpus"`` for as many as ``docs`` has, or None to use every source at least once. NULL is a source of its own.
    A source without any token is passed on once. Existing columns ``epoch`` and ``position`` are replaced.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit("[^\\t-\\r ]+")), F.lit(0)) if tokens is None else tokens
    columns = [c for c in docs.columns if c not in ("epoch", "position")]
    own_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    keyed = docs.select(
        *columns,
        F.col(source).alias("_key"),
        F.pmod(own_hash, F.lit(BLOCKS)).alias("_block"),
        (F.pmod(F.shiftright(own_hash, 20), F.lit(1 << 30)) / (1 << 30)).alias("_place"),
    )
    sized = staged(keyed.groupBy("_key", "_block").agg(F.sum(tokens).cast("double").alias("_tokens")), "mixing_sizes")
    per_source = sized.groupBy("_key").agg(F.sum("_tokens").alias("t")).where("t > 0")
    histogram = per_source.groupBy(F.round(F.log2("t"), 3)).agg(F.avg("t").alias("t"), F.count(F.lit(1)).alias("n"))
    sizes = sorted((r["t"], r["n"]) for r in histogram.collect()) or [(1.0, 1)]
    if budget == "corpus":
        budget = sum(t * n for t, n in sizes)
    # a bin of the histogram stands for sources of nearly one size; without a budget, the larger ones are used in full, too
    least_passes = 1.0 if budget is None else 0.0
    exponent, budget = fit_exponent(sizes, target_entropy, max_repeats, budget)
    powers = _weights(sizes, exponent)[2]

    order = Window.partitionBy("_key").orderBy(F.xxhash64(F.lit(seed + 1), "_key", "_block"), "_block")
    whole = Window.partitionBy("_key")
    total = F.sum("_tokens").over(whole)
    passes = F.lit(budget / powers) * F.pow(total, F.lit(exponent)) / total
    blocks = sized.select(
        "_key",
        "_block",
        F.when(total > 0, (F.sum("_tokens").over(order) - F.col("_tokens")) / total).otherwise(0.0).alias("_start"),
        F.when(total > 0, F.col("_tokens") / total).otherwise(0.0).alias("_share"),
        # rounding must not cost a source that is used exactly once its last rows
        F.when(total > 0, F.greatest(F.round(passes, 9), F.lit(least_passes))).otherwise(1.0).alias("_passes"),
    )
    blocks = staged(blocks, "mixing_blocks").withColumnsRenamed({"_key": "_of", "_block": "_at"})
    joined = keyed.join(blocks, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at")))
    # a last block without tokens starts at 1, where a single pass would not reach it
    place = F.least(F.col("_start") + F.col("_place") * F.col("_share"), F.lit(1 - 2.0**-40))
    uses = F.ceil(F.col("_passes") - place).cast("int")
    return joined.where(uses > 0).select(
        *columns, F.explode(F.sequence(F.lit(0), uses - 1)).alias("epoch"), place.alias("_place"), "_passes"
    ).select(*columns, "epoch", ((F.col("epoch") + F.col("_place")) / F.col("_passes")).alias("position"))


def document_mixture(spark: SparkSession, folder: str, target_entropy: float = 0.95) -> DataFrame:
    """Which stored documents a training run of the corpus' size reads, how often and in which order.

    Languages are the sources here: one of them has most of the text, and the mixture brings their weights closer together.
    """
    docs = table(spark, folder, "documents")
    tokens = F.coalesce(F.regexp_count("text", F.lit("[^\\t-\\r ]+")), F.lit(0)).alias("n_tokens")
    return mix_sources(
        docs.select("doc_id", "lang", tokens), source="lang", tokens=F.col("n_tokens"), target_entropy=target_entropy,
        budget="corpus",
    )
