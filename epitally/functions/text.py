"""Strict parsing of raw input text.

Spark's built-in casts accept padding, fractions and partial dates. These parsers are stricter, so
a malformed field becomes null instead of a plausible but incorrect number.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

# The only formats accepted for each type.
TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# RFC 4180 fields. Possessive quantifiers keep matching linear on lines of any length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_OPEN_RECORD = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"[^"]*+(?:""[^"]*+)*+\z'


def parse(text: Column, data_type: str) -> Column:
    """Strictly parse ``text`` as ``bigint``, ``double``, ``date`` or ``string``; null on error."""
    if data_type == "string":
        return text
    return when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote in a CSV line opens, closes or is escaped in a quoted field."""
    return ~line.contains('"') | line.rlike(_RECORD)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line ends inside a quoted field. A mid-field quote doesn't start one."""
    return line.rlike(_OPEN_RECORD)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of all its fields, unquoted and untrimmed.

    Unlike ``from_csv``, this needs no schema and preserves the field count. A field with malformed
    quoting ends at the next comma.
    """

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw, unquote)).otherwise(split(line, ","))


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))
