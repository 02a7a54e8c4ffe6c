"""License scans: MinHash retrieves the notices that a stretch of text may hold, exact shingles decide.

Texts are seen through overlapping windows. Notices are grouped by length, and each group has windows half as long
again as its longest notice, starting every third of a window, so that some window holds any notice whole and at
least a quarter of its shingles belong to it. ``BANDS`` minimum hashes of one row each then miss a notice in less than
one case in a thousand. A retrieved notice counts if the window contains enough of its shingles.

Only windows that hold enough shingles of notices are hashed: the others contain nothing to verify.
Some notices differ in a few words, such as those of the GPL and the LGPL. One of them counts only if the window also
contains most of what sets it apart from the other.
The notices are constants of ``license_notices``, so their bands are broadcast. Texts are never shuffled.

SPDX tags name their license themselves and are read as they stand, whatever the license.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.common import let, table
from pagemill.llm.license_notices import NOTICES

SHINGLE = 3
BANDS = 32
CONTAINED = 0.8
#: Notices that lack less than this share of another's shingles are told apart by what they lack.
ALIKE = 0.4
SPDX = "SPDX-License-Identifier"
_SPDX_NAME = "\\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\\)*"
SPDX_TAG = f"(?i){SPDX}:[ \\t]*({_SPDX_NAME}(?:[ \\t]+(?:AND|OR|WITH)[ \\t]+{_SPDX_NAME})*)"


def _tokens(text: Column) -> Column:
    """Lower-case words; ASCII marks and white space separate them."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+"), "")


def _shingles(tokens: Column) -> Column:
    count = F.size(tokens) - (SHINGLE - 1)
    hashed = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(tokens, i, SHINGLE)))
    return F.when(count > 0, hashed).otherwise(F.array().cast("array<bigint>"))


def _bands(shingles: Column) -> Column:
    """One minimum hash for each band."""
    seeds = F.array(*[F.lit(k) for k in range(BANDS)])
    return F.transform(seeds, lambda k: F.xxhash64(k, F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, k)))))


def _notices(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Notices of ``SHINGLE`` words or more with their group and distinct shingles.

    The group is the least power of two, from 4, that is not below the number of words.
    """
    rows = F.array(*[F.struct(F.lit(a).alias("license"), F.lit(b).alias("notice")) for a, b in notices])
    found = spark.range(1).select(F.inline(rows)).withColumn("tokens", _tokens(F.col("notice")))
    return found.where(F.size("tokens") >= SHINGLE).select(
        "license", "notice", F.pow(F.lit(2), F.length(F.bin(F.size("tokens") - 1))).cast("int").alias("group"),
        F.array_distinct(_shingles(F.col("tokens"))).alias("wanted"),
    )


def _told_apart(wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``own``: for each similar notice of another license, the shingles which that one lacks."""
    others = wanted.select(F.col("license").alias("other"), F.col("wanted").alias("theirs"))
    lacking = wanted.crossJoin(F.broadcast(others)).where("license != other").select(
        "license", "notice", "wanted", F.array_except("wanted", "theirs").alias("lacking")
    )
    lacking = lacking.where((F.size("lacking") > 0) & (F.size("lacking") < ALIKE * F.size("wanted")))
    own = lacking.groupBy("license", "notice").agg(F.collect_set("lacking").alias("own"))
    return wanted.join(F.broadcast(own), ["license", "notice"], "left")


def _group_windows(tokens: Column, hits: Column, group: int, least: int) -> Column:
    """The windows of one group in which ``least`` of the known shingles, at the words ``hits``, begin."""
    step = group // 2
    steps_back = F.array(F.lit(0), F.lit(1), F.lit(2))
    near = F.flatten(F.transform(hits, lambda i: F.transform(steps_back, lambda k: F.floor(i / step) - k)))
    # each hit names its windows, so a window stands in the sorted list as often as it has hits
    full = let(F.sort_array(near), lambda s: F.filter(s, lambda j, at: (j >= 0) & (F.get(s, at + (least - 1)) == j)))
    return F.transform(
        F.array_distinct(full),
        lambda j: F.struct(
            F.lit(group).alias("group"),
            (j * step).cast("int").alias("first_word"),
            F.slice(tokens, (j * step + 1).cast("int"), 3 * step).alias("words"),
        ),
    )


def _windows(tokens: Column, known: list[int], groups: dict[int, int]) -> Column:
    """The windows of all ``groups`` (with the least number of shingles) that may hold a notice: group, first word, words."""

    def around(hits: Column) -> Column:
        return F.concat(*[_group_windows(tokens, hits, group, least) for group, least in groups.items()])

    places = F.sequence(F.lit(0), F.size(tokens) - SHINGLE)
    hits = F.filter(places, lambda i: F.xxhash64(F.slice(tokens, i + 1, SHINGLE)).isin(known))
    return let(F.when(F.size(tokens) >= SHINGLE, hits).otherwise(F.array().cast("array<int>")), around)


def spdx_tags(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and different SPDX tag, in the columns of ``scan_licenses``."""
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(SPDX_TAG), 0))
    found = docs.select(key, "text", F.explode(tags).alias("tag"))
    first = F.size(_tokens(F.call_function("substring_index", F.col("text"), F.col("tag"), F.lit(1))))
    return found.groupBy(key, F.regexp_extract("tag", SPDX_TAG, 1).alias("license"), F.lit(SPDX).alias("notice")).agg(
        F.min(first).alias("first_word"), F.lit(1.0).alias("contained")
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row for each document and notice found: ``license``, ``notice``, ``first_word`` of the best window, ``contained``.

    ``contained`` is the share of the notice's distinct shingles in that window. Texts without a notice, NULL included,
    give no row. Notices may have any length from a shingle on. SPDX tags are found whatever the ``notices``.
    """
    wanted = _notices(docs.sparkSession, notices)
    known, groups = set(), {}
    for r in wanted.select("group", "wanted").collect():
        known.update(r["wanted"])
        groups[r["group"]] = min(groups.get(r["group"], len(r["wanted"])), math.ceil(CONTAINED * len(r["wanted"])))
    tags = spdx_tags(docs, key)
    if not groups:
        return tags
    bands = _told_apart(wanted).select("*", F.explode(_bands(F.col("wanted"))).alias("band"))
    windows = docs.select(
        F.col(key), F.inline(let(_tokens(F.col("text")), lambda t: _windows(t, sorted(known), groups)))
    ).withColumn("shingles", _shingles(F.col("words")))
    hashed = windows.where("size(shingles) > 0").select(
        key, "group", "first_word", "shingles", F.explode(F.array_distinct(_bands(F.col("shingles")))).alias("band")
    )
    contained = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    found = hashed.join(F.broadcast(bands), ["group", "band"]).withColumn("contained", contained)
    apart = F.forall("own", lambda own: F.size(F.array_intersect(own, F.col("shingles"))) * 2 > F.size(own))
    best = F.max(F.struct("contained", (-F.col("first_word")).alias("first"))).alias("best")
    found = found.where((F.col("contained") >= CONTAINED) & F.coalesce(apart, F.lit(True)))
    return found.groupBy(key, "license", "notice").agg(best).select(
        key, "license", "notice", (-F.col("best.first")).alias("first_word"), "best.contained"
    ).unionByName(tags)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all stored documents."""
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
