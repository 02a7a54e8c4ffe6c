"""Ridership jobs against their DuckDB statements, plus edge lines built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck, duck_rows, normalise, rows

from pagemill.operators import reports
from pagemill.plans import ridership

CASES = [
    ("ridership_load", ridership.RIDERSHIP_LOAD_SQL),
    ("ride_month_parse", ridership.RIDE_MONTH_PARSE_SQL),
    ("line_year_total", ridership.LINE_YEAR_TOTAL_SQL),
    ("monthly_line_totals", ridership.MONTHLY_LINE_TOTALS_SQL),
    ("peak_month", ridership.PEAK_MONTH_SQL),
    ("trough_month", ridership.TROUGH_MONTH_SQL),
    ("ridership_yearly_report", ridership.RIDERSHIP_YEARLY_REPORT_SQL),
    ("ridership_usage_patterns", ridership.RIDERSHIP_USAGE_PATTERNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    got = [tuple(normalise(v) for v in r) for r in rows(getattr(ridership, name)(spark, base))]
    want = [tuple(normalise(v) for v in r) for r in duck_rows(duck(base), sql)]
    assert got == want


def test_edge_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "a.csv", 1, "순번,호선명,사용년월,승차총승객수"),
            (2, "a.csv", 2, 'S1,"2호선","201801",100'),
            (3, "a.csv", 3, 'S2,"A ""x"", B",201813,5'),
            (4, "a.csv", 4, "S3,2호선,2018-01,7"),
            (5, "a.csv", 5, "S4,2호선,201801 ,N/A"),
            (6, "a.csv", 6, "S5,2호선,201802,-1"),
            (7, "a.csv", 7, "S6,2호선,201802,"),
        ],
        "line_id long, file_name string, line_no long, line string",
    )
    got = [tuple(r) for r in reports.rides_from_lines(lines).orderBy("seq_no").collect()]
    assert got == [
        (1, "2호선", dt.date(2018, 1, 1), 100),
        (2, 'A "x", B', None, 5),
        (3, "2호선", None, 7),
        (4, "2호선", None, None),
        (5, "2호선", dt.date(2018, 2, 1), -1),
        (6, "2호선", dt.date(2018, 2, 1), None),
    ]
    rides = reports.rides_from_lines(lines, False)
    assert reports.line_year_total(rides, "2호선", 2018).first()[0] == "99"
    assert reports.line_year_total(rides, "9호선", 2018).first()[0] is None
    report = {(r.t_type, r.year): r for r in reports.yearly_report(rides).collect()}
    assert report[("2호선", 2018)].peak_months == [1]
    assert report[("2호선", 2018)].trough_months == [2]
