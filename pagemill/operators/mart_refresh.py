"""Keep the mart of top categories current while registry lines are added and withdrawn.

The store keeps every valid record, the places of withdrawn lines, and the changes to the number of stores per neighbourhood
and category. A delivery only looks at the stores it touches: the difference between the records that counted for them before
and after gives the changed counts, and only neighbourhoods with a changed count are ranked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import warehouse as wh
from pagemill.session import run_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore, remove_written

RECORDS, WITHDRAWN, COUNTS, MART = "records", "withdrawn", "counts", "mart"
PLACE_SCHEMA = "file_name string, line_no long"
RECORD_SCHEMA = f"{PLACE_SCHEMA}, smb_id string, addr3 string, cate3_nm string"
MART_SCHEMA = "addr3 string, cate3_nm string, store_count long"


def _total(counts: DataFrame) -> DataFrame:
    """The sum of all changes to each count, without those that are back at zero."""
    return counts.groupBy("addr3", "cate3_nm").agg(F.sum("store_count").alias("store_count")).where("store_count != 0")


def mart_store(spark: SparkSession, folder: str) -> TableStore:
    """The tables of the mart in ``folder``."""
    return TableStore(spark, folder, merged={COUNTS: _total})


def _place(df: DataFrame) -> DataFrame:
    """Where a line stands, as one value that is equal to another also if the file has no name."""
    return df.withColumn("place", F.struct("file_name", F.col("line_no").cast("long").alias("line_no")))


def _without(df: DataFrame, lines: DataFrame) -> DataFrame:
    return df.join(_place(lines).select("place"), "place", "left_anti")


def _counting(records: DataFrame) -> DataFrame:
    """The one record of each store that counts: the first by file name and line."""
    first = F.min(F.struct("place", "addr3", "cate3_nm")).alias("first")
    return records.groupBy("smb_id").agg(first).select("first.addr3", "first.cate3_nm")


def refresh_mart(store: TableStore, added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Apply one delivery and return the mart: addr3, cate3_nm, store_count.

    ``added`` has mapped and validated records, of which the valid ones count; ``withdrawn`` has ``file_name`` and ``line_no``.
    A line that was delivered before is not added again, and a withdrawn line stays withdrawn, so repeating a delivery changes
    nothing.
    """
    work = run_dir(store.spark, "mart_refresh")
    known, gone = _place(store.read(RECORDS, RECORD_SCHEMA)), store.read(WITHDRAWN, PLACE_SCHEMA)
    fresh = _place(added.where("valid")).select("place", "smb_id", "addr3", "cate3_nm")
    fresh = publish(_without(fresh, known).select("place.*", "smb_id", "addr3", "cate3_nm"), f"{work}/fresh")
    leaving = publish(_without(_place(withdrawn).select("place").distinct(), gone).select("place.*"), f"{work}/leaving")

    delivered = known.unionByName(_place(fresh))
    left = delivered.join(_place(leaving).select("place"), "place", "left_semi")
    touched = publish(fresh.select("smb_id").union(left.select("smb_id")).distinct(), f"{work}/touched")
    own = lambda records: _without(records.join(touched, "smb_id", "left_semi"), gone)
    before, after = _counting(own(known)), _counting(_without(own(delivered), leaving))
    changes = after.withColumn("store_count", F.lit(1)).union(before.withColumn("store_count", F.lit(-1)))
    changes = publish(_total(changes), f"{work}/changes")

    places = changes.select("addr3").distinct()
    counts = store.read(COUNTS, MART_SCHEMA).join(places, "addr3", "left_semi").unionByName(changes)
    kept = store.read(MART, MART_SCHEMA).join(places, "addr3", "left_anti")
    store.commit(
        replace={MART: kept.unionByName(wh.top_category(_total(counts)))},
        append={RECORDS: fresh, WITHDRAWN: leaving, COUNTS: changes},
    )
    remove_written(store.spark, work)
    return store.read(MART, MART_SCHEMA)


def compare_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per neighbourhood of either mart, with both top categories and whether they differ."""
    was = old.withColumnsRenamed({"cate3_nm": "old_cate3_nm", "store_count": "old_store_count"})
    same = F.col("cate3_nm").eqNullSafe(F.col("old_cate3_nm")) & F.col("store_count").eqNullSafe(F.col("old_store_count"))
    return new.join(was, "addr3", "full").withColumn("changed", ~same)
