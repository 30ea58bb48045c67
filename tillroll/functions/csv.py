"""Splitting one CSV line into fields, with RFC 4180 quoting, on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: either a quoted field, whose inner quotes are doubled,
# or any run of characters other than a comma. Possessive repeats neither step back
# nor use stack space, so a field can be of any length.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed; an empty line has one empty field."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)


def plain_fields(line: Column) -> Column:
    """ARRAY<STRING> of a line split on every comma, for files written without quoting."""
    return F.split(line, ",", -1)


def field_named(fields: Column, header: Column, name: str) -> Column:
    """The field under header column ``name`` (exact match), NULL when absent or past the line end."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)
