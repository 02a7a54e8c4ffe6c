"""The mart of top categories, kept current delivery by delivery, against a full build after each."""

from __future__ import annotations

import random
from collections import Counter

from pagemill.operators.mart_refresh import mart_store, refresh_mart

COLUMNS = "file_name string, line_no int, smb_id string, addr3 string, cate3_nm string, valid boolean"


def _full_build(lines):
    counting = {}
    for file_name, line_no, store, place, kind, valid in sorted(lines, key=lambda r: (r[0] or "", r[1])):
        if valid:
            counting.setdefault(store, (place, kind))
    counts = Counter(counting.values())
    return {(p, *min((-n, kind) for (q, kind), n in counts.items() if q == p)) for p in {p for p, _ in counts}}


def test_deliveries_equal_a_full_build(spark, tmp_path):
    rng = random.Random(3)
    # made-up records; one file has no name, and one store has a third of all lines
    lines = [
        (rng.choice([None, "a", "b"]), n, "hot" if n % 3 == 0 else f"s{rng.randint(0, 25)}", f"p{rng.randint(0, 4)}", rng.choice("xyz"), n % 11 > 0)
        for n in range(2, 162)
    ]
    rng.shuffle(lines)
    delivered, withdrawn = [], set()
    for begin in (0, 60, 60, 120, 160):  # the second delivery comes twice, and the last one only withdraws lines
        added = lines[begin : begin + 60]
        delivered += [r for r in added if r not in delivered]
        gone = rng.sample(delivered, 25) if begin != 60 else delivered[5:50]
        withdrawn |= {r[:2] for r in gone}
        mart = refresh_mart(
            mart_store(spark, str(tmp_path)), spark.createDataFrame(added, COLUMNS),
            spark.createDataFrame([r[:2] for r in gone], "file_name string, line_no int"),
        )
        got = {(r.addr3, -r.store_count, r.cate3_nm) for r in mart.collect()}
        assert got == _full_build([r for r in delivered if r[:2] not in withdrawn])
