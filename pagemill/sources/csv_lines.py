"""CSV files stored one line per row: split lines into fields with native expressions.

Each row holds one line of a file (``file_name``, ``line_no``, ``line``). Fields
are separated by ``,``; a field may be enclosed in ``"``, inside which ``,`` is
literal and ``""`` stands for one ``"``. Nothing is trimmed. Splitting is a
single ``regexp_extract_all`` plus a ``transform``, so it stays inside
whole-stage code generation and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One separator followed by one field: either a quoted run (with "" escapes) or an
# unquoted run without commas. The line is matched with a leading "," added, so every
# field, including an empty first or last one, is exactly one match. The quantifiers never
# give characters back, so a field may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn each doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """``array<string>`` of the unquoted fields of one CSV line."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1), unquote)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header: line 1 of every file. The filter is pushed into the Parquet scan."""
    return lines.where(F.col("line_no") > 1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based), NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def split_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """The data lines' ``keep`` columns and ``fields``, the array of their unquoted fields.

    The array goes through ``explode``, which filters are not pushed through: a line is split once,
    not again for every condition and column that uses its fields.
    """
    return data_lines(lines).select(*keep, F.explode(F.array(csv_fields(F.col("line")))).alias("fields"))
