"""Store registry warehouse jobs over the stored CSV lines of ``store_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import warehouse as wh
from pagemill.operators.load_counts import FileCounts
from pagemill.operators.mart_refresh import compare_marts, mart_store, refresh_mart
from pagemill.operators.nearby import count_neighbours
from pagemill.plans.common import tables
from pagemill.session import run_dir, table_dir
from pagemill.sources.snapshots import publish
from pagemill.sources.store import TableStore

ODS_COLUMNS = ["line_id", "field_count", *[f"col{i}" for i in range(1, wh.N_FIELDS + 1)]]
FACT_MAP_COLUMNS = ["line_id", "field_count", *wh.FACT_MAPPING, *wh.COORDINATES]
BUSIEST_N = 10
NEAR_METRES = 1000.0
LOAD_REPORT = (
    "file_name string, landed bigint, invalid bigint, repeated bigint, kept bigint, located bigint, located_share double"
)


def _ods(spark: SparkSession, base: str) -> DataFrame:
    return wh.ods_land(tables(spark, base).store_csv)


def _mapped(spark: SparkSession, base: str) -> DataFrame:
    return wh.ods_to_fact(wh.fill_blank_defaults(_ods(spark, base)))


def _fact_of(ods: DataFrame, keep_file: bool = False) -> DataFrame:
    return wh.dedupe_first_seen(wh.validate(wh.ods_to_fact(wh.fill_blank_defaults(ods))).where(F.col("valid")), keep_file)


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return _fact_of(_ods(spark, base))


def _mart(spark: SparkSession, base: str) -> DataFrame:
    return wh.top_category(wh.category_counts(_fact(spark, base)))


def store_ods_land(spark: SparkSession, base: str) -> DataFrame:
    """Land the CSV lines as the raw layer, write it, and return the written rows."""
    return publish(_ods(spark, base).select(*ODS_COLUMNS), f"{run_dir(spark, 'store_ods_land')}/ods")


def store_blank_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Raw store values with blanks replaced by their column defaults."""
    return wh.fill_blank_defaults(_ods(spark, base)).select("line_id", *wh.BLANK_DEFAULTS)


def store_fact_map(spark: SparkSession, base: str) -> DataFrame:
    """Raw store columns renamed and typed into the fact columns."""
    return _mapped(spark, base).select(*FACT_MAP_COLUMNS)


def store_record_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validate every mapped record, write the invalid ones to a quarantine table, return all verdicts."""
    out = run_dir(spark, "store_record_validation")
    checked = publish(wh.validate(_mapped(spark, base)), f"{out}/checked")
    publish(checked.where(~F.col("valid")), f"{out}/quarantine")
    return checked.select("line_id", "smb_id", "valid", "broken")


def store_dedupe_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """The fact layer: the first valid record per store id, written and returned."""
    return publish(_fact(spark, base), f"{run_dir(spark, 'store_dedupe_first_seen')}/fact")


def store_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stores per neighbourhood and small category."""
    return wh.category_counts(_fact(spark, base))


def top_category_per_district(spark: SparkSession, base: str) -> DataFrame:
    """The mart: one top category per neighbourhood, written and returned."""
    return publish(_mart(spark, base), f"{run_dir(spark, 'top_category_per_district')}/mart")


def store_quality_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Record count and valid-coordinate share of the fact layer."""
    return wh.quality_metrics(_fact(spark, base))


def category_win_counts(spark: SparkSession, base: str) -> DataFrame:
    """In how many neighbourhoods each category is the top one."""
    return wh.category_win_counts(_mart(spark, base))


def busiest_districts(spark: SparkSession, base: str) -> DataFrame:
    """The ten neighbourhoods with the most stores."""
    return wh.busiest_districts(_fact(spark, base), BUSIEST_N)


def province_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each category within each province."""
    return wh.province_distribution(_fact(spark, base))


def store_area_competition(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours, competitors and the nearest competitor within one kilometre of every store with a valid place."""
    stores = _fact(spark, base).select(
        "smb_id", "cate3_cd", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"),
        F.when(~wh.is_blank(F.col("cate3_cd")), F.col("cate3_cd")).alias("kind"),
    )
    stores = stores.where("lon != 0 AND lat != 0 AND abs(lon) <= 180 AND abs(lat) <= 90")
    near = count_neighbours(stores, NEAR_METRES).withColumnsRenamed({"lon": "_lon", "lat": "_lat", "kind": "_kind"})
    same = (F.col("lon") == F.col("_lon")) & (F.col("lat") == F.col("_lat")) & F.col("kind").eqNullSafe(F.col("_kind"))
    return stores.join(near, same).select("smb_id", "cate3_cd", "neighbours", "competitors", "nearest_m")


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the raw, fact and mart layers; each layer is written once and the next one built from it."""
    out = run_dir(spark, "layer_row_counts")
    ods = publish(_ods(spark, base), f"{out}/ods")
    fact = publish(_fact_of(ods), f"{out}/fact")
    return wh.layer_row_counts(ods, fact, wh.top_category(wh.category_counts(fact)))


def observed_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the raw and the fact layer, and report for each file what became of its records.

    ``landed`` records are ``invalid``, ``repeated`` (an earlier valid line has the same store id) or ``kept``; ``located``
    ones are kept and have a coordinate. All are counted while the layers are written. The layers replace
    those of the last load in the store in ``folder``. A file with only a header has a row of zeros.
    """
    store = TableStore(spark, folder or table_dir(spark, "store_load"))
    lines = tables(spark, base).store_csv
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    ods = wh.ods_land(lines)
    whole = ods.withColumn("raw", F.struct(*ods.columns))
    checked = wh.validate(wh.ods_to_fact(wh.fill_blank_defaults(whole), keep=("raw",)))
    raw = FileCounts(checked, files, landed=F.lit(True), invalid=~F.col("valid"))
    store.commit(replace={"ods": raw.rows.select("raw.*")})
    located = F.col("lon").isNotNull() & (F.col("lon") != 0)
    fact = FileCounts(_fact_of(store.read("ods", ods.schema), keep_file=True), files, kept=F.lit(True), located=located)
    store.commit(replace={"fact": fact.rows.select(*wh.FACT_COLUMNS)})

    def report(file: str) -> tuple:
        landed, invalid, kept, placed = raw.of("landed", file), raw.of("invalid", file), fact.of("kept", file), fact.of("located", file)
        return file, landed, invalid, landed - invalid - kept, kept, placed, placed / kept if kept else None

    return spark.createDataFrame([report(f) for f in files], LOAD_REPORT)


def store_warehouse_build(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Raw CSV to raw layer, fact layer (with quarantine) and mart, with quality metrics and layer counts.

    The layers are tables of the store in ``folder``. Each is written once and the next one reads the written copy;
    the mart and its reports replace the last run's when everything before them is in place.
    """
    store = TableStore(spark, folder or table_dir(spark, "store_warehouse"))

    def replaced(**layers: DataFrame) -> list[DataFrame]:
        store.commit(replace=layers)
        return [store.read(name, rows.schema) for name, rows in layers.items()]

    (ods,) = replaced(ods=_ods(spark, base))
    (checked,) = replaced(checked=wh.validate(wh.ods_to_fact(wh.fill_blank_defaults(ods))))
    fact, _ = replaced(fact=wh.dedupe_first_seen(checked.where(F.col("valid"))), quarantine=checked.where(~F.col("valid")))
    (mart,) = replaced(mart=wh.top_category(wh.category_counts(fact)))
    replaced(quality_metrics=wh.quality_metrics(fact), layer_row_counts=wh.layer_row_counts(ods, fact, mart))
    return mart


def mart_delta_refresh(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """What a second delivery of registry lines changes in the mart of top categories.

    The first delivery has the lines with an odd number. The second adds the others and withdraws every tenth line, from
    the fifth on. Each delivery starts from the tables that the one before it left in ``folder``.
    """
    folder = folder or run_dir(spark, "mart_delta_refresh")
    lines = tables(spark, base).store_csv
    checked = lambda part: wh.validate(wh.ods_to_fact(wh.fill_blank_defaults(wh.ods_land(part))))
    old = refresh_mart(mart_store(spark, folder), checked(lines.where("line_no % 2 = 1")), lines.limit(0))
    new = refresh_mart(mart_store(spark, folder), checked(lines.where("line_no % 2 = 0")), lines.where("line_no % 10 = 5"))
    return compare_marts(old, new)


# DuckDB statements over the stored tables (views named after them) that state
# what the warehouse jobs return; the tests compare each job with its statement.
_BLANK = r"(v IS NULL OR regexp_full_match(v, '[\s\p{Z}]*'))"


def _blank(column: str) -> str:
    return _BLANK.replace("v", column)


def _trimmed(column: str) -> str:
    return rf"regexp_replace({column}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


_ODS_COLS = ", ".join(f"f[{i}] AS col{i}" for i in range(1, wh.N_FIELDS + 1))
STORE_SQL = rf"""
WITH split AS (
  SELECT line_id, file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM store_csv WHERE line_no > 1
), ods AS (
  SELECT line_id, file_name, line_no, CAST(len(f) AS INT) AS field_count, {_ODS_COLS} FROM split
), filled AS (
  SELECT * REPLACE (
    CASE WHEN {_blank('col2')} THEN '미상' ELSE col2 END AS col2,
    CASE WHEN {_blank('col3')} THEN '' ELSE col3 END AS col3,
    CASE WHEN {_blank('col38')} THEN '0' ELSE col38 END AS col38,
    CASE WHEN {_blank('col39')} THEN '0' ELSE col39 END AS col39)
  FROM ods
), mapped AS (
  SELECT line_id, file_name, line_no, field_count, col1 AS smb_id, col2 AS smb_name, col13 AS addr1,
         col15 AS addr2, col17 AS addr3, col8 AS cate3_cd, col9 AS cate3_nm,
         TRY_CAST({_trimmed('col38')} AS DECIMAL(16,12)) AS lon,
         TRY_CAST({_trimmed('col39')} AS DECIMAL(16,12)) AS lat
  FROM filled
), checked AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(field_count = 39, false) THEN 'fields' END,
      CASE WHEN NOT coalesce(regexp_full_match(smb_id, 'MA[0-9]{{18}}'), false) THEN 'id' END,
      CASE WHEN {_blank('smb_name')} THEN 'name' END,
      CASE WHEN {_blank('addr1')} OR {_blank('addr2')} OR {_blank('addr3')} THEN 'place' END,
      CASE WHEN {_blank('cate3_nm')} THEN 'category' END], lambda x: x IS NOT NULL) AS broken
  FROM mapped
), fact AS (
  SELECT line_id, smb_id, smb_name, addr1, addr2, addr3, cate3_cd, cate3_nm, lon, lat FROM (
    SELECT *, row_number() OVER (PARTITION BY smb_id ORDER BY file_name, line_no) AS r
    FROM checked WHERE len(broken) = 0) WHERE r = 1
), counts AS (
  SELECT addr3, cate3_nm, count(*) AS store_count FROM fact GROUP BY addr3, cate3_nm
), mart AS (
  SELECT addr3, cate3_nm, store_count FROM (
    SELECT *, row_number() OVER (PARTITION BY addr3 ORDER BY store_count DESC, cate3_nm) AS r FROM counts)
  WHERE r = 1
)
"""

STORE_ODS_LAND_SQL = STORE_SQL + "SELECT line_id, field_count, " + ", ".join(
    f"col{i}" for i in range(1, wh.N_FIELDS + 1)
) + " FROM ods"
STORE_BLANK_DEFAULTS_SQL = STORE_SQL + "SELECT line_id, col2, col3, col38, col39 FROM filled"
STORE_FACT_MAP_SQL = STORE_SQL + """
SELECT line_id, field_count, smb_id, smb_name, addr1, addr2, addr3, cate3_cd, cate3_nm, lon, lat FROM mapped
"""
STORE_RECORD_VALIDATION_SQL = STORE_SQL + "SELECT line_id, smb_id, len(broken) = 0 AS valid, broken FROM checked"
STORE_DEDUPE_FIRST_SEEN_SQL = STORE_SQL + "SELECT * FROM fact"
STORE_CATEGORY_COUNTS_SQL = STORE_SQL + "SELECT * FROM counts"
TOP_CATEGORY_PER_DISTRICT_SQL = STORE_SQL + "SELECT * FROM mart"
STORE_WAREHOUSE_BUILD_SQL = TOP_CATEGORY_PER_DISTRICT_SQL
STORE_QUALITY_METRICS_SQL = STORE_SQL + """
SELECT '전체 건수' AS metric, CAST(count(*) AS VARCHAR) AS value FROM fact
UNION ALL
SELECT '유효 좌표 비율',
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(CAST(round(CAST(count(*) FILTER (WHERE lon IS NOT NULL AND lon <> 0) AS DECIMAL(38, 10)) * 100
                                 / count(*), 2) AS DECIMAL(18, 2)) AS VARCHAR) || '%' END
FROM fact
"""
CATEGORY_WIN_COUNTS_SQL = STORE_SQL + "SELECT cate3_nm, count(*) AS districts FROM mart GROUP BY cate3_nm"
BUSIEST_DISTRICTS_SQL = STORE_SQL + """
SELECT addr1, addr2, addr3, store_count,
       CAST(row_number() OVER (ORDER BY store_count DESC, addr1, addr2, addr3) AS INT) AS rank
FROM (SELECT addr1, addr2, addr3, count(*) AS store_count FROM fact GROUP BY addr1, addr2, addr3)
ORDER BY store_count DESC, addr1, addr2, addr3 LIMIT 10
"""
PROVINCE_DISTRIBUTION_SQL = STORE_SQL + """
SELECT addr1, cate3_nm, store_count, CAST(store_count AS DOUBLE) / sum(store_count) OVER (PARTITION BY addr1) AS share
FROM (SELECT addr1, cate3_nm, count(*) AS store_count FROM fact GROUP BY addr1, cate3_nm)
"""
LAYER_ROW_COUNTS_SQL = STORE_SQL + """
SELECT 'ODS' AS layer, count(*) AS records FROM ods
UNION ALL SELECT 'FACT', count(*) FROM fact
UNION ALL SELECT 'MART', count(*) FROM mart
"""
OBSERVED_LOAD_SQL = STORE_SQL + """
SELECT file_name, coalesce(landed, 0) AS landed, coalesce(invalid, 0) AS invalid,
       coalesce(landed - invalid, 0) - coalesce(kept, 0) AS repeated, coalesce(kept, 0) AS kept,
       coalesce(located, 0) AS located, CASE WHEN kept > 0 THEN located / kept END AS located_share
FROM (SELECT DISTINCT file_name FROM store_csv)
LEFT JOIN (SELECT file_name, count(*) AS landed, count(*) FILTER (WHERE len(broken) > 0) AS invalid
           FROM checked GROUP BY file_name) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS kept, count(*) FILTER (WHERE lon <> 0) AS located
           FROM fact JOIN (SELECT line_id, file_name FROM store_csv) USING (line_id) GROUP BY file_name) USING (file_name)
"""
# A store counts with its first line among those delivered so far and not withdrawn.
MART_DELTA_REFRESH_SQL = STORE_SQL + """
, delivered AS (
  SELECT 1 AS delivery, * FROM checked WHERE len(broken) = 0 AND line_no % 2 = 1
  UNION ALL SELECT 2, * FROM checked WHERE len(broken) = 0 AND line_no % 10 <> 5
), firsts AS (
  SELECT delivery, addr3, cate3_nm FROM delivered
  QUALIFY row_number() OVER (PARTITION BY delivery, smb_id ORDER BY file_name, line_no) = 1
), tops AS (
  SELECT delivery, addr3, cate3_nm, count(*) AS store_count FROM firsts GROUP BY delivery, addr3, cate3_nm
  QUALIFY row_number() OVER (PARTITION BY delivery, addr3 ORDER BY count(*) DESC, cate3_nm) = 1
)
SELECT addr3, n.cate3_nm, n.store_count, o.cate3_nm AS old_cate3_nm, o.store_count AS old_store_count,
       (n.cate3_nm, n.store_count) IS DISTINCT FROM (o.cate3_nm, o.store_count) AS changed
FROM (FROM tops WHERE delivery = 2) n FULL JOIN (FROM tops WHERE delivery = 1) o USING (addr3)
"""
