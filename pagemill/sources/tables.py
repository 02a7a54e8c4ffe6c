"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Where table ``name`` is stored in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema.

    A declared schema keeps jobs stable when files carry extra columns and
    lets Spark skip footer-based schema merging; column pruning and filter
    pushdown still reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the stored tables of one folder: ``Tables(spark, base).item_fetches``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


#: Stored bytes that a stream takes into one micro-batch, however many files hold them.
BATCH_BYTES = 512 << 20


def read_stream(spark: SparkSession, base: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` of ``base`` as a streaming source, in micro-batches of whole files up to ``batch_bytes``.

    Every micro-batch has a fixed cost, so a table of many small files must not take one for each file.
    The file source reads folders or glob patterns; a table stored as a single
    file is given as a one-character class glob that matches only that file.
    """
    path = table_path(base, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
