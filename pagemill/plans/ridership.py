"""Ridership jobs over the stored CSV lines of ``ride_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import reports
from pagemill.session import run_dir, table_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore
from pagemill.sources.tables import read_table

LINE = "2호선"  # the line of the yearly-total report ("Line 2")
YEAR = 2018


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ride_csv")


def ridership_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the CSV lines into the typed table ``rides`` of the store in ``folder``, replacing its rows, and return them."""
    rides = reports.rides_from_lines(_lines(spark, base))
    store = TableStore(spark, folder or table_dir(spark, "ridership"))
    store.commit(replace={"rides": rides})
    return store.read("rides", rides.schema)


def ride_month_parse(spark: SparkSession, base: str) -> DataFrame:
    """The month field of every ridership line as text, date, year and month."""
    return reports.ride_month_parse(_lines(spark, base))


def line_year_total(spark: SparkSession, base: str) -> DataFrame:
    """Riders on line 2 in 2018, with thousands separators."""
    return reports.line_year_total(reports.rides_from_lines(_lines(spark, base), False), LINE, YEAR)


def monthly_line_totals(spark: SparkSession, base: str) -> DataFrame:
    """Riders per line and month in 2018."""
    return reports.monthly_line_totals(reports.rides_from_lines(_lines(spark, base), False), YEAR)


def peak_month(spark: SparkSession, base: str) -> DataFrame:
    """Busiest month of each line in 2018, ties kept."""
    return reports.peak_month(reports.rides_from_lines(_lines(spark, base), False), YEAR)


def trough_month(spark: SparkSession, base: str) -> DataFrame:
    """Quietest month of each line in 2018, ties kept."""
    return reports.trough_month(reports.rides_from_lines(_lines(spark, base), False), YEAR)


def ridership_usage_patterns(spark: SparkSession, base: str) -> DataFrame:
    """How each line is used over time: its share of riders, its change from last year and its seasons."""
    return reports.usage_patterns(reports.rides_from_lines(_lines(spark, base), with_sequence=False))


def ridership_yearly_report(spark: SparkSession, base: str) -> DataFrame:
    """Parse the files, write the typed rides table, then write and return the yearly report."""
    out = run_dir(spark, "ridership_yearly_report")
    rides = publish(reports.rides_from_lines(_lines(spark, base)), f"{out}/rides")
    return publish(reports.yearly_report(rides), f"{out}/report")


# DuckDB statements over the stored tables (views named after them) that state
# what the ridership jobs return; the tests compare each job with its statement.
RIDES_SQL = r"""
WITH split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM ride_csv WHERE line_no > 1
), rides AS (
  SELECT file_name, line_no, f[2] AS t_type, f[3] AS month_text,
         CASE WHEN regexp_full_match(f[3], '[0-9]{6}') AND CAST(f[3][5:6] AS INT) BETWEEN 1 AND 12
                   AND f[3][1:4] <> '0000'
              THEN make_date(CAST(f[3][1:4] AS INT), CAST(f[3][5:6] AS INT), 1) END AS t_date,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INT) END AS t_count
  FROM split
), monthly AS (
  SELECT t_type, CAST(month(t_date) AS INT) AS month, CAST(sum(t_count) AS BIGINT) AS total
  FROM rides WHERE t_date >= DATE '2018-01-01' AND t_date < DATE '2019-01-01'
  GROUP BY 1, 2
)
"""

RIDERSHIP_LOAD_SQL = RIDES_SQL + """
SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq_no, t_type, t_date, t_count FROM rides
"""

RIDE_MONTH_PARSE_SQL = RIDES_SQL.replace("SELECT file_name, line_no,\n", "SELECT line_id, file_name, line_no,\n", 1).replace(
    "SELECT file_name, line_no, f[2]", "SELECT line_id, file_name, line_no, f[2]", 1
) + """
SELECT line_id, month_text, t_date, CAST(year(t_date) AS INT) AS year, CAST(month(t_date) AS INT) AS month FROM rides
"""

LINE_YEAR_TOTAL_SQL = RIDES_SQL + """
SELECT CASE WHEN sum(t_count) IS NULL THEN NULL ELSE format('{:,}', sum(t_count)) END AS total
FROM rides WHERE t_type = '2호선' AND t_date >= DATE '2018-01-01' AND t_date < DATE '2019-01-01'
"""

MONTHLY_LINE_TOTALS_SQL = RIDES_SQL + "SELECT t_type, month, total FROM monthly"

PEAK_MONTH_SQL = RIDES_SQL + """
SELECT t_type, month, CASE WHEN total IS NULL THEN NULL ELSE format('{:,}', total) END AS total
FROM (SELECT *, rank() OVER (PARTITION BY t_type ORDER BY total DESC NULLS LAST) AS r FROM monthly) WHERE r = 1
"""

TROUGH_MONTH_SQL = RIDES_SQL + """
SELECT t_type, month, CASE WHEN total IS NULL THEN NULL ELSE format('{:,}', total) END AS total
FROM (SELECT *, rank() OVER (PARTITION BY t_type ORDER BY total ASC NULLS FIRST) AS r FROM monthly) WHERE r = 1
"""

RIDERSHIP_YEARLY_REPORT_SQL = RIDES_SQL + """
, by_month AS (
  SELECT t_type, CAST(year(t_date) AS INT) AS year, CAST(month(t_date) AS INT) AS month,
         CAST(sum(t_count) AS BIGINT) AS total
  FROM rides WHERE t_date IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY t_type, year ORDER BY total DESC NULLS LAST) AS pr,
            rank() OVER (PARTITION BY t_type, year ORDER BY total ASC NULLS FIRST) AS tr
  FROM by_month
)
SELECT t_type, year, CAST(sum(total) AS BIGINT) AS total,
       list_sort(list(month) FILTER (WHERE pr = 1)) AS peak_months,
       list_sort(list(month) FILTER (WHERE tr = 1)) AS trough_months
FROM ranked GROUP BY 1, 2
"""

RIDERSHIP_USAGE_PATTERNS_SQL = RIDES_SQL + """
, m AS (
  SELECT t_type, t_date AS month, CAST(sum(t_count) AS BIGINT) AS riders FROM rides WHERE t_date IS NOT NULL GROUP BY 1, 2
), per_month AS (SELECT month, sum(riders) AS riders FROM m GROUP BY 1
), per_line AS (SELECT t_type, avg(riders) AS riders FROM m GROUP BY 1
), per_season AS (SELECT t_type, month(month) AS month, avg(riders) AS riders FROM m GROUP BY 1, 2)
SELECT m.t_type, m.month, m.riders, m.riders / nullif(a.riders, 0) AS line_share,
       m.riders - y.riders AS year_change, s.riders / nullif(l.riders, 0) AS season
FROM m JOIN per_month a ON a.month = m.month
JOIN per_line l ON l.t_type IS NOT DISTINCT FROM m.t_type
JOIN per_season s ON s.t_type IS NOT DISTINCT FROM m.t_type AND s.month = month(m.month)
LEFT JOIN m y ON y.t_type IS NOT DISTINCT FROM m.t_type AND y.month = m.month - INTERVAL 1 YEAR
"""
