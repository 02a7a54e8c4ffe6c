"""Scalar Column functions for crawl records, reports and audit columns.

Every function builds a native Spark expression, so it runs inside
whole-stage code generation over whole tables; none of them needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "unicode_trim", "url_absolutize", "topic_id_extract", "comment_count_parse", "pub_date_normalize",
    "relative_age_extract", "int_or_zero", "info_with_domain", "text_preview", "month_parse",
    "format_thousands", "audit_timestamp", "first_chars",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def url_absolutize(href: str | Column, base: str, mode: str = "list") -> Column:
    """Resolve a link found on a page against the site ``base`` (no trailing slash).

    ``list`` mode: ``/topic?id=…`` and ``topic?id=…`` are prefixed, absolute
    topic URLs of the site are kept, anything else is NULL. ``comment`` mode:
    anything starting with ``/`` is prefixed, anything else is unchanged.
    Query strings and fragments are kept in both modes.
    """
    h = _col(href)
    if mode == "list":
        return (
            F.when(h.startswith("/topic?id="), F.concat(F.lit(base), h))
            .when(h.startswith("topic?id="), F.concat(F.lit(base + "/"), h))
            .when(h.startswith(base + "/topic?id="), h)
        )
    if mode == "comment":
        return F.when(h.startswith("/"), F.concat(F.lit(base), h)).otherwise(h)
    raise ValueError(f"unknown mode {mode!r}")


def topic_id_extract(url: str | Column) -> Column:
    """ASCII digits directly after the first ``topic?id=``; NULL when absent or not followed by a digit."""
    return F.nullif(F.regexp_extract(_col(url), r"(?s)^.*?topic\?id=([0-9]*)", 1), F.lit(""))


def comment_count_parse(label: str | Column) -> Column:
    """``댓글 12개`` ("12 comments") gives 12; other labels, or a non-numeric count, give 0.

    ``label`` is already trimmed. The prefix ``댓글 `` and every ``개`` are removed
    and the rest trimmed again; only plain ASCII digits count as a number.
    """
    lab = _col(label)
    rest = unicode_trim(F.replace(F.replace(lab, F.lit("댓글 "), F.lit("")), F.lit("개"), F.lit("")))
    number = F.when(rest.rlike(r"\A[0-9]+\z"), rest.try_cast("int"))
    return F.when(lab.startswith("댓글 "), F.coalesce(number, F.lit(0))).otherwise(F.lit(0))


def pub_date_normalize(text: str | Column) -> Column:
    """Remove every ``". "`` then turn ``.`` into ``-``: ``2025.08.11. 오후 3:05`` gives ``2025-08-11오후 3:05``."""
    return F.replace(F.replace(_col(text), F.lit(". "), F.lit("")), F.lit("."), F.lit("-"))


def relative_age_extract(text: str | Column) -> Column:
    """First ``<digits>분전`` / ``시간전`` / ``일전`` (minutes, hours, days ago), else ``''``."""
    return F.regexp_extract(_col(text), r"([0-9]+(?:분전|시간전|일전))", 1)


def int_or_zero(text: str | Column) -> Column:
    """A decimal integer with optional sign; missing, out of range or anything else gives 0."""
    t = _col(text)
    return F.coalesce(F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int")), F.lit(0))


def info_with_domain(info: str | Column, domain: str | Column) -> Column:
    """Append ``" | 도메인: <domain>"`` ("domain") when the domain is not empty."""
    i, d = _col(info), _col(domain)
    return F.when(d != "", F.concat(i, F.lit(" | 도메인: "), d)).otherwise(i)


def first_chars(text: str | Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(text), 1, n)


def text_preview(text: str | Column, n: int = 50, suffix: str = "...") -> Column:
    """First ``n`` characters plus ``suffix`` (even for short text); ``''`` when missing."""
    return F.coalesce(F.concat(first_chars(text, n), F.lit(suffix)), F.lit(""))


def month_parse(text: str | Column) -> Column:
    """``yyyyMM`` (exactly six ASCII digits, month 01-12) as the first day of that month, else NULL."""
    t = _col(text)
    year, month = t.substr(1, 4).try_cast("int"), t.substr(5, 2).try_cast("int")
    valid = t.rlike(r"\A[0-9]{6}\z") & month.between(1, 12) & (year >= 1)
    return F.when(valid, F.try_to_date(F.concat(t, F.lit("01")), "yyyyMMdd"))


def format_thousands(n: str | Column) -> Column:
    """``1234567`` gives ``1,234,567``; NULL stays NULL."""
    return F.format_number(_col(n), 0)


def audit_timestamp(ts: str | Column) -> Column:
    """Audit times as the 19-character text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
