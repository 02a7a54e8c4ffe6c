"""Dense sequence numbers in a total order, without funnelling an unbounded row set through one task.

The rows to number are first checkpointed into the shared folder, so their
(often expensive) upstream, such as parsing pages, runs exactly once and a retried
task reads the same rows. They are then range-partitioned on the order columns and
sorted within each partition. Each row's index inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows per partition), and a
running total of the per-partition counts gives each partition its offset. The count
table has one row per partition, so it is broadcast under a known bound. The
partitioned rows are checkpointed as well, so the partition ids seen by the counts
and by the rows are the same physical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import shared_dir

_PART, _IDX = "_seq_part", "_seq_idx"


def number_rows(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "seq_no",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... following ``order_by`` (which must be unique per row)."""
    spark = df.sparkSession
    shared_dir(spark)
    staged = df.checkpoint(eager=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        staged.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    within = F.col(_IDX) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.lit(start) + F.col("_off") + within + 1).cast("long"))
        .drop(_PART, _IDX, "_off")
    )


def max_or_zero(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 for an empty table): the base for appended sequence numbers."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
