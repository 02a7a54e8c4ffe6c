"""From raw documents to training shards: five stages, each written as a table before the next one starts.

``run(spark, folder)`` applies them to the table ``documents`` of ``folder`` and returns the last stage's rows.
All columns of the documents are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import discard, set_apart, staged, table
from pagemill.llm.decontaminate import remove_benchmark_phrases
from pagemill.llm.language import fit_languages, predict_language
from pagemill.llm.mixing import mix_sources
from pagemill.llm.near_copies import drop_near_copies
from pagemill.llm.sharding import ring_shards

SHARDS = 24
#: A source may be read at most so many times to raise its share; none is cut.
MAX_REPEATS = 1.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts far from every labelled language."""
    rows, restore = set_apart(docs, "text", "lang")
    return restore(predict_language(rows, fit_languages(rows)).where("NOT rejected"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the stored ``benchmark`` out of the texts."""
    return remove_benchmark_phrases(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less."""
    rows, restore = set_apart(docs, "text", "source")
    return restore(mix_sources(rows, max_repeats=MAX_REPEATS))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its ``shard``; shards hold nearly the same number of bytes.

    If the documents have such a column, the new one is called ``shard_2``, or the next number that is free.
    """
    taken, name, k = {c.lower() for c in docs.columns}, "shard", 2
    while name in taken:
        name, k = f"shard_{k}", k + 1
    rows, restore = set_apart(docs, "doc_id", "text")
    return restore(ring_shards(rows, SHARDS), F.col("shard").alias(name))


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, folder, "documents")
    for k, (name, stage) in enumerate(STAGES):
        before, docs = docs, staged(stage(spark, docs, folder), f"corpus_{name}")
        if k:
            discard(before)
    return docs
