"""Ridership: typed rides from CSV lines, monthly totals and the peak / trough month reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.scalars import format_thousands, month_parse
from pagemill.operators.sequence import number_rows
from pagemill.sources.csv_lines import field, split_lines


def ride_month_parse(lines: DataFrame) -> DataFrame:
    """Month field (field 3) of every data line as text, date, year and month."""
    parsed = split_lines(lines, "line_id").select("line_id", field(F.col("fields"), 3).alias("month_text"))
    d = month_parse(F.col("month_text"))
    return parsed.select(
        "line_id", "month_text", d.alias("t_date"), F.year(d).alias("year"), F.month(d).alias("month")
    )


def rides_from_lines(lines: DataFrame, with_sequence: bool = True) -> DataFrame:
    """Typed rides: ``t_type`` (field 2), ``t_date`` (field 3 as a month), ``t_count`` (field 4).

    ``t_count`` is an optional ``-`` and ASCII digits within int range, else
    NULL. With ``with_sequence`` the rows get ``seq_no``, the 1-based rank of
    the line over all data lines by ``file_name`` then ``line_no``; repeated
    lines are kept.
    """
    f = F.col("fields")
    count_text = field(f, 4)
    rides = split_lines(lines, "file_name", "line_no").select(
        "file_name",
        "line_no",
        field(f, 2).alias("t_type"),
        month_parse(field(f, 3)).alias("t_date"),
        F.when(count_text.rlike(r"\A-?[0-9]+\z"), count_text.try_cast("int")).alias("t_count"),
    )
    if not with_sequence:
        return rides.drop("file_name", "line_no")
    return number_rows(rides, ["file_name", "line_no"]).select("seq_no", "t_type", "t_date", "t_count")


def _in_year(date_col: Column, year: int) -> Column:
    # A date range rather than year(d) = y, so the predicate can be pushed to a stored rides table.
    return (date_col >= F.lit(dt.date(year, 1, 1))) & (date_col < F.lit(dt.date(year + 1, 1, 1)))


def monthly_line_totals(rides: DataFrame, year: int) -> DataFrame:
    """Riders per line and month of ``year``; NULL counts are ignored, an all-NULL month totals NULL."""
    return (
        rides.where(_in_year(F.col("t_date"), year))
        .groupBy("t_type", F.month("t_date").alias("month"))
        .agg(F.sum("t_count").cast("bigint").alias("total"))
    )


def line_year_total(rides: DataFrame, line: str, year: int) -> DataFrame:
    """One row: riders on ``line`` in ``year`` with thousands separators, NULL when nothing matches."""
    return (
        rides.where((F.col("t_type") == line) & _in_year(F.col("t_date"), year))
        .agg(format_thousands(F.sum("t_count")).alias("total"))
    )


def _extreme_month(rides: DataFrame, year: int, order: Column) -> DataFrame:
    monthly = monthly_line_totals(rides, year)
    w = Window.partitionBy("t_type").orderBy(order)
    return (
        monthly.withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .select("t_type", "month", format_thousands("total").alias("total"))
        .orderBy(F.col("t_type").asc_nulls_first(), "month")
    )


def peak_month(rides: DataFrame, year: int) -> DataFrame:
    """Busiest month(s) of each line in ``year``, ties kept; NULL totals rank after every number."""
    return _extreme_month(rides, year, F.col("total").desc_nulls_last())


def trough_month(rides: DataFrame, year: int) -> DataFrame:
    """Quietest month(s) of each line in ``year``, ties kept; a NULL total sorts first and wins."""
    return _extreme_month(rides, year, F.col("total").asc_nulls_first())


def yearly_report(rides: DataFrame) -> DataFrame:
    """Per line and year: total riders with the peak and trough months as ascending arrays.

    Monthly totals are aggregated first, so the per-year step collects at most
    twelve ``(month, total)`` pairs per group.
    """
    monthly = (
        rides.where(F.col("t_date").isNotNull())
        .groupBy("t_type", F.year("t_date").alias("year"), F.month("t_date").alias("month"))
        .agg(F.sum("t_count").cast("bigint").alias("total"))
    )
    per_year = monthly.groupBy("t_type", "year").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.max("total").alias("_max"),
        F.min("total").alias("_min"),
        F.count_if(F.col("total").isNull()).alias("_nulls"),
        F.collect_list(F.struct("month", "total")).alias("_months"),
    )
    months = F.col("_months")
    peak = F.when(
        F.col("_max").isNull(), F.transform(months, lambda m: m["month"])
    ).otherwise(F.transform(F.filter(months, lambda m: m["total"] == F.col("_max")), lambda m: m["month"]))
    trough = F.when(
        F.col("_nulls") > 0, F.transform(F.filter(months, lambda m: m["total"].isNull()), lambda m: m["month"])
    ).otherwise(F.transform(F.filter(months, lambda m: m["total"] == F.col("_min")), lambda m: m["month"]))
    return per_year.select(
        "t_type", "year", "total", F.array_sort(peak).alias("peak_months"), F.array_sort(trough).alias("trough_months")
    )


def usage_patterns(rides: DataFrame) -> DataFrame:
    """Riders per line and month with the line's share, its change from a year before and its seasonal factor.

    ``season`` is the line's mean in this calendar month over its mean in all months. NULL counts are ignored; a
    ratio whose divisor is 0 or NULL is NULL. Only monthly totals are compared, so no window holds single rides.
    """
    monthly = (
        rides.where(F.col("t_date").isNotNull())
        .groupBy("t_type", F.col("t_date").alias("month"))
        .agg(F.sum("t_count").cast("bigint").alias("riders"))
    )
    line = Window.partitionBy("t_type")
    year_before = line.orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    mean = lambda window: F.avg("riders").over(window)
    return monthly.select(
        "t_type",
        "month",
        "riders",
        F.try_divide("riders", F.sum("riders").over(Window.partitionBy("month"))).alias("line_share"),
        (F.col("riders") - F.first("riders").over(year_before)).alias("year_change"),
        F.try_divide(mean(Window.partitionBy("t_type", F.month("month"))), mean(line)).alias("season"),
    )
