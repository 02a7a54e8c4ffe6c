"""Publish a DataFrame as a Parquet table and continue from the written copy.

Parquet has no UPDATE or MERGE, so every changed table is written as a new
snapshot folder. Reading the snapshot back cuts the lineage: later stages and
retried tasks start from the stored files instead of recomputing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: str) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder), with ``options`` of the Parquet writer, and return the table read back."""
    writer = df.write.mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Reading with the known schema skips footer-based schema inference, which for a table
    # split into many partition folders would open one footer per file.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
