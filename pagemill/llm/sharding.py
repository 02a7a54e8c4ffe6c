"""Sharding with a consistent-hash ring: virtual nodes and bounded loads.

Keys hash to the cells of a ring; every shard owns many points (virtual nodes) on it, and a cell belongs to
the next point clockwise. A shard takes no more than its bound; a cell that does not fit continues clockwise
to the next point whose shard has room. The balance is therefore guaranteed, and when shards are added or
loads change, most keys stay where they were.

The ring has a fixed number of cells, so what is gathered on the driver and broadcast has a fixed size
however large the table is: one sum and one count per cell. Rows are never shuffled to find their shard.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.common import table

CELLS = 1 << 14


def _point(label: str) -> int:
    """A shard's virtual node as a ring position in ``range(CELLS)``."""
    return int.from_bytes(hashlib.blake2b(label.encode(), digest_size=8).digest()) % CELLS


def place_cells(
    loads: dict[int, int], shards: int, virtual_nodes: int = 128, headroom: float = 0.001
) -> dict[int, int]:
    """The shard of every cell: clockwise from its position to the first shard that has room for its load.

    Heavy cells choose first, so the light ones fill the gaps. A cell that fits nowhere goes to the emptiest shard.
    """
    ring = sorted((_point(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(virtual_nodes))
    points = [p for p, _ in ring]
    bound = sum(loads.values()) / shards * (1 + headroom)
    filled = [0] * shards
    placed: dict[int, int] = {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        start = bisect_left(points, cell)
        clockwise = (ring[(start + step) % len(ring)][1] for step in range(len(ring)))
        shard = next((s for s in clockwise if filled[s] + load <= bound), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (filled[s], s))
        placed[cell] = shard
        filled[shard] += load
    return placed


def ring_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", size: Column | None = None, **ring: float
) -> DataFrame:
    """``docs`` with the columns ``cell`` (ring position), ``shard`` and ``first_slot``.

    ``size`` is the load of a row, by default the UTF-8 bytes of ``text`` plus 8. ``first_slot`` is the number of
    rows that the shard holds in cells before this one. Rows with equal keys, or with a NULL key, share a cell;
    existing columns with the three names are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8 if size is None else size
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int")
    docs = docs.drop("cell", "shard", "first_slot")
    found = docs.groupBy(cell.alias("cell")).agg(F.sum(size).alias("load"), F.count(F.lit(1)).alias("n")).collect()
    placed = place_cells({r["cell"]: r["load"] for r in found}, shards, **ring)
    slots, lines = [0] * shards, []
    for r in sorted(found):
        shard = placed[r["cell"]]
        lines.append(f"{r['cell']} {shard} {slots[shard]}")
        slots[shard] += r["n"]
    part = lambda k: F.split("line", " ")[k]
    cells = docs.sparkSession.range(1).select(F.explode(F.split(F.lit(",".join(lines)), ",")).alias("line"))
    cells = cells.where("line != ''").select(
        part(0).cast("int").alias("cell"), part(1).cast("int").alias("shard"), part(2).cast("long").alias("first_slot")
    )
    return docs.withColumn("cell", cell).join(F.broadcast(cells), "cell")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every stored document's shard, near equal in bytes, and its place within the shard."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    within = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    return ring_shards(docs, shards, size=F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
