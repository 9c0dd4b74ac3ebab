"""Column expressions for parsing and formatting the CSV dialect of feed files.

Each file has its own header, so a batch of archives has no common schema to pass to Spark's
CSV reader. These expressions read and write individual records instead.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in addition to the empty string. These match the pandas defaults.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_FIELD_PATTERN = r'\G((?:"[^"]*+")*+[^,]*+),'

# Parse a quoted field as consecutive quoted segments; each boundary between two is an escaped quote.
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*+)"(?=("?))'

_TYPE_PATTERNS = {
    "int": r"\A *[+-]?[0-9]+ *\z",
    "double": r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)? *\z",
    "date": r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z",
}


def split_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Quotes are literal unless the field starts with one."""
    inner_text = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(F.regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2"))
    )


def is_null_marker(column: str) -> Column:
    return F.expr(f"{column} IN ({_NULL_MARKERS_SQL})")


def null_if_missing(column: str) -> Column:
    """Replace empty strings and null markers with null."""
    return F.expr(f"if({column} IN ('', {_NULL_MARKERS_SQL}), NULL, {column})")


def is_finite(number: Column) -> Column:
    """Return false for infinity, NaN and null, and true for any other number."""
    return (F.abs(number.cast("double")) <= sys.float_info.max).eqNullSafe(True)


def parse(text: Column, data_type: str) -> Column:
    """Cast text to `string`, `int`, `double` or `date` (YYYYMMDD), returning null on failure."""
    if data_type == "date":
        text = F.regexp_replace(text, _TYPE_PATTERNS[data_type], "$1-$2-$3")
    return text.try_cast(data_type)


def is_well_formed(text: Column, data_type: str) -> Column:
    """Check for a plain, finite number or a valid date. A cast alone would also accept `43.5d`."""
    value = parse(text, data_type)
    return text.rlike(_TYPE_PATTERNS[data_type]) & (
        is_finite(value) if data_type == "double" else value.isNotNull()
    )


def format_value(value: Column, data_type: str) -> Column:
    """Format a value as a string that `parse` can read back. Infinity and NaN become null."""
    if data_type == "date":
        return F.replace(value.cast("string"), F.lit("-"))
    return (F.when(is_finite(value), value) if data_type == "double" else value).cast(
        "string"
    )


def join_record(values: Sequence[Column]) -> Column:
    """Build a CSV record, writing nulls as empty fields and quoting only where needed."""

    def needs_quotes(text: Column) -> Column:
        return reduce(or_, map(text.contains, '",\r\n'))

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quotes(text), quoted).otherwise(text)

    fields = [F.coalesce(value.cast("string"), F.lit("")) for value in values]
    return F.concat_ws(",", *map(quote_if_needed, fields))
