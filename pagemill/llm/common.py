"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.session import run_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import remove_written

#: Splits at ASCII white space; every other character belongs to a word.
SPACES = "[\\t-\\r ]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps, and tasks that run again after an executor was lost, start from the files. ``options`` are those of the
    Parquet writer.
    """
    path = f"{run_dir(df.sparkSession, job)}/part"
    found = publish(df, path, **options)
    _written[found] = path
    return found


#: Where the tables of ``staged`` are, for as long as someone holds them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``staged`` that nothing reads any more."""
    for df in tables:
        remove_written(df.sparkSession, _written.pop(df))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


#: Bytes of text that a Python worker handles at a time.
PART_BYTES = 4 << 20


def parts(batch: pa.RecordBatch, text: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch with about ``size`` bytes of text each, so that memory does not follow the batch's size."""
    return slices(batch, pc.fill_null(pc.binary_length(batch[text]), 0), size)


def slices(batch: pa.RecordBatch, weights: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch whose rows' ``weights`` add up to about ``size`` each."""
    ends = np.cumsum(weights.to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for begin, end in pairwise([0, *cuts.tolist(), len(ends)]):
        if begin < end:
            yield batch.slice(begin, end - begin)


def add_columns(
    docs: DataFrame, made: str, compute: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = (), text: str = "text"
) -> DataFrame:
    """``docs`` with the columns ``made`` (names and types), which ``compute`` gives for slices of rows.

    All other columns but those of ``drop`` stay in the Arrow batch that brought them, so no value is changed on the way through
    Python. A column with the name of a made one is replaced.
    """
    fields = StructType.fromDDL(made)
    new = to_arrow_schema(fields)
    keep = [f for f in docs.schema if f.name not in {*fields.names, *drop}]
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch, text)):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(part), new, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *arrays], [*names, *new.names])

    return docs.mapInArrow(run, StructType([*keep, *fields]))


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with neutral names for all columns but ``used``, and a function that gives a result its old names back.

    In between, operators can add columns of any name. The function returns the columns of ``docs``, and others if it is given any.
    """
    names = [c if c in used else f"_column_{k}" for k, c in enumerate(docs.columns)]

    def restore(result: DataFrame, *more: Column) -> DataFrame:
        return result.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)], *more)

    return docs.toDF(*names), restore


#: Bits of the fixed-size filter in ``may_contain``; 32,768 of them make one broadcast row of 4 KB.
FILTER_BITS = 1 << 23


def may_contain(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``df`` with the boolean ``_maybe``: false only if ``key`` is surely not in the single column of ``ids``.

    The ids are hashed into a bitmap of one megabyte, whatever their number, so ``df`` is told apart where it is
    read and only the rows in question need a join.
    """
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    bits = ids.select(spot(F.col(ids.columns[0])).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_bucket"))
    bits = staged(bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_bits")), "id_filter")
    at = F.bitmap_bit_position(spot(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(spot(F.col(key)))).join(F.broadcast(bits), "_bucket", "left")
    return marked.withColumn("_maybe", found).drop("_bucket", "_bits")
