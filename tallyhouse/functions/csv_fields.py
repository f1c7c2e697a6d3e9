"""Strict RFC 4180 field parsing and type casting.

Spark's ``from_csv`` is too permissive for a load that must reject malformed records: it accepts unclosed quotes,
parses ``12,50`` as 1250 and cannot distinguish ``""`` from a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Matches one field and its delimiter, anchored at the end of the previous match. Possessive quantifiers prevent
# backtracking, so a field of any length is matched in a single pass with constant stack depth.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^{delimiter}"]*+){delimiter}'

# Accepted format for each type, ignoring surrounding spaces. The cast then rejects overflows and invalid dates.
_TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]++",
    LongType: r"[+-]?[0-9]++",
    DecimalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_raw_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into raw fields, preserving quotes and stopping at the first malformed field."""
    escaped = rf"\x{{{ord(delimiter):x}}}"
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)),
        F.lit(_NEXT_FIELD.format(delimiter=escaped)),
        1,
    )
    simple_split = F.split(line, "," if delimiter == "," else escaped)
    return F.when(line.contains('"'), matches).otherwise(simple_split)


def is_fully_parsed(line: Column, fields: Column, delimiter: str = ",") -> Column:
    """Check that the ``fields`` from :func:`split_raw_fields` reconstruct the entire line.

    A line with invalid UTF-8 also fails, since splitting it replaces the invalid bytes.
    """
    return F.array_join(fields, delimiter) == line


def unquote_field(raw: Column) -> Column:
    """Unquote a raw field, preserving its content exactly. An empty, unquoted field becomes null."""
    content = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(
        raw.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(raw != "", raw)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is invalid. Decimals round half away from zero."""
    if isinstance(data_type, StringType):
        return text
    pattern = _TYPE_PATTERNS.get(type(data_type))
    if pattern is None:
        raise TypeError(f"CSV fields cannot be loaded as {data_type.simpleString()}.")
    return F.when(text.rlike(rf"\A *+{pattern} *+\z"), text.try_cast(data_type))
