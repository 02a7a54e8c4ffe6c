"""Store registry warehouse: raw (ODS), fact and mart layers with validation and quality checks.

The raw layer keeps every CSV field as text by position; the fact layer
renames, types, validates and de-duplicates; the mart ranks categories per
neighbourhood. Every step is a native expression or an aggregate that
combines map-side, which matters because one neighbourhood holds a large
share of the stores and categories are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.functions.scalars import unicode_trim
from pagemill.sources.csv_lines import field, split_lines

N_FIELDS = 39

# Per-column defaults for blank raw values: an unknown store name ("unknown"), an empty
# branch, and a zero coordinate.
BLANK_DEFAULTS = {"col2": "미상", "col3": "", "col38": "0", "col39": "0"}

# Raw positions of the fact columns.
FACT_MAPPING = {
    "smb_id": "col1", "smb_name": "col2", "addr1": "col13", "addr2": "col15", "addr3": "col17",
    "cate3_cd": "col8", "cate3_nm": "col9",
}
COORDINATES = {"lon": "col38", "lat": "col39"}
COORD_TYPE = "decimal(16,12)"
FACT_COLUMNS = ["line_id", "smb_id", "smb_name", "addr1", "addr2", "addr3", "cate3_cd", "cate3_nm", "lon", "lat"]

# Validation rules in reporting order.
RULES = ["fields", "id", "name", "place", "category"]

# Metric names of the quality report: "total records" and "valid coordinate share".
METRIC_TOTAL, METRIC_VALID_COORDS = "전체 건수", "유효 좌표 비율"


def ods_land(lines: DataFrame, n_cols: int = N_FIELDS) -> DataFrame:
    """Raw layer: line_id, field_count, col1..col39 as text, plus file_name and line_no for ordering."""
    parsed = split_lines(lines, "line_id", "file_name", "line_no")
    return parsed.select(
        "line_id",
        F.size("fields").cast("int").alias("field_count"),
        *[field(F.col("fields"), i).alias(f"col{i}") for i in range(1, n_cols + 1)],
        "file_name",
        "line_no",
    )


def is_blank(c: Column) -> Column:
    """NULL, empty, or only Unicode white space."""
    return c.isNull() | (unicode_trim(c) == "")


def fill_blank_defaults(df: DataFrame, defaults: dict[str, str] = BLANK_DEFAULTS) -> DataFrame:
    """Replace blank values of the listed columns by their defaults; other values stay exactly as they are."""
    return df.withColumns({c: F.when(is_blank(F.col(c)), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()})


def ods_to_fact(ods: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type: text columns kept exactly; coordinates trimmed and read as decimal(16,12), else NULL (plus ``keep``)."""
    return ods.select(
        "line_id",
        "field_count",
        *[F.col(src).alias(name) for name, src in FACT_MAPPING.items()],
        *[unicode_trim(F.col(src)).try_cast(COORD_TYPE).alias(name) for name, src in COORDINATES.items()],
        "file_name",
        "line_no",
        *keep,
    )


def broken_rules(fact: DataFrame) -> Column:
    """Names of the rules a record breaks, in rule order; a rule that meets a NULL is broken."""
    checks = {
        "fields": F.coalesce(F.col("field_count") == N_FIELDS, F.lit(False)),
        "id": F.coalesce(F.col("smb_id").rlike(r"\AMA[0-9]{18}\z"), F.lit(False)),
        "name": ~is_blank(F.col("smb_name")),
        "place": ~(is_blank(F.col("addr1")) | is_blank(F.col("addr2")) | is_blank(F.col("addr3"))),
        "category": ~is_blank(F.col("cate3_nm")),
    }
    return F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]), lambda x: x.isNotNull()
    )


def validate(fact: DataFrame) -> DataFrame:
    """Adds ``broken`` (array of rule names) and ``valid``."""
    return fact.withColumn("broken", broken_rules(fact)).withColumn("valid", F.size("broken") == 0)


def dedupe_first_seen(valid: DataFrame, keep_file: bool = False) -> DataFrame:
    """One row per store id: the record whose line comes first by file name, then line number.

    With ``keep_file`` the rows also name the file of that line.

    A ``min`` over a struct led by the line position, so the choice combines
    map-side and a store id with many lines never gathers in one task.
    """
    payload = [c for c in FACT_COLUMNS if c != "smb_id"]
    first = valid.groupBy("smb_id").agg(F.min(F.struct("file_name", "line_no", *payload)).alias("_r"))
    columns = [*FACT_COLUMNS, "file_name"] if keep_file else FACT_COLUMNS
    return first.select(*[F.col("smb_id") if c == "smb_id" else F.col(f"_r.{c}").alias(c) for c in columns])


def category_counts(fact: DataFrame, keys: tuple[str, ...] = ("addr3",)) -> DataFrame:
    """Stores per district key and small category, compared as exact text."""
    return fact.groupBy(*keys, "cate3_nm").agg(F.count(F.lit(1)).alias("store_count"))


def top_category(counts: DataFrame, keys: tuple[str, ...] = ("addr3",)) -> DataFrame:
    """Exactly one category per district: the largest count, ties to the smallest name (code point order)."""
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("store_count")).alias("_neg"), "cate3_nm")).alias("_b"))
    return best.select(*keys, F.col("_b.cate3_nm").alias("cate3_nm"), (-F.col("_b._neg")).alias("store_count"))


def quality_metrics(fact: DataFrame) -> DataFrame:
    """Two rows: the record count, and the share with a non-zero coordinate as ``NN.NN%`` (NULL when empty).

    One aggregate pass; the share is computed in decimal and rounded half up.
    """
    agg = fact.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("lon").isNotNull() & (F.col("lon") != 0)).alias("_ok"),
    )
    share = F.round(F.try_divide(F.col("_ok").cast("decimal(20,0)") * F.lit(100), F.col("_n").cast("decimal(20,0)")), 2)
    pct = F.when(F.col("_n") > 0, F.concat(share.cast("decimal(20,2)").cast("string"), F.lit("%")))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(METRIC_TOTAL).alias("metric"), F.col("_n").cast("string").alias("value")),
                F.struct(F.lit(METRIC_VALID_COORDS).alias("metric"), pct.alias("value")),
            )
        )
    )


def category_win_counts(mart: DataFrame) -> DataFrame:
    """In how many districts each category ranks first."""
    return (
        mart.groupBy("cate3_nm")
        .agg(F.count(F.lit(1)).alias("districts"))
        .orderBy(F.col("districts").desc(), F.col("cate3_nm").asc())
    )


def busiest_districts(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (province, district, neighbourhood) groups with the most stores, ranked 1..n."""
    order = [F.col("store_count").desc(), F.col("addr1").asc(), F.col("addr2").asc(), F.col("addr3").asc()]
    top = fact.groupBy("addr1", "addr2", "addr3").agg(F.count(F.lit(1)).alias("store_count")).orderBy(*order).limit(n)
    # At most n rows remain, so an unpartitioned window here is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def province_distribution(fact: DataFrame) -> DataFrame:
    """Count and share of each category within each province; shares of a province sum to 1."""
    counts = fact.groupBy("addr1", "cate3_nm").agg(F.count(F.lit(1)).alias("store_count"))
    totals = counts.groupBy("addr1").agg(F.sum("store_count").alias("_total"))
    joined = counts.join(totals, counts["addr1"].eqNullSafe(totals["addr1"])).drop(totals["addr1"])
    return joined.select("addr1", "cate3_nm", "store_count", (F.col("store_count") / F.col("_total")).cast("double").alias("share"))


def layer_row_counts(ods: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """One ``(layer, records)`` row for each of the raw, fact and mart layers."""
    parts = [ods.agg(F.lit("ODS").alias("layer"), F.count(F.lit(1)).alias("records"))]
    parts.append(fact.agg(F.lit("FACT").alias("layer"), F.count(F.lit(1)).alias("records")))
    parts.append(mart.agg(F.lit("MART").alias("layer"), F.count(F.lit(1)).alias("records")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
