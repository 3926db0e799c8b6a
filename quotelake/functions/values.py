"""Typed conversion of JSON values and stored text to contract types.

All of it is column expressions, so conversion stays inside whole-stage
code generation. JSON values arrive as VARIANT (from ``from_json`` into
``map<string,variant>``), which keeps the JSON kind of each value: a JSON
integer, a number with a fraction and a string are told apart, and decimal
text keeps all its digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# The very end of a text ("$" also matches before a last newline), without a backslash, which SQL strings would drop.
END = "(?![^.]|[.])"
INTEGER_TEXT = "^-?[0-9]+" + END
NUMBER_TEXT = "^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?" + END
# yyyy-MM-dd, optionally followed by HH:mm:ss and a fraction of a second.
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?" + END

_VARIANT_INTEGERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGRAL_TYPES = (LongType, IntegerType, ShortType, ByteType)


def variant_kind(v: Column) -> Column:
    """The variant's type name: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID and so on."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """True when a key exists and its JSON value is not null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_VARIANT_INTEGERS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


TIMESTAMP_PATTERN = "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS]]"


def timestamp_from_text(s: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.fff]]`` in the session zone (UTC in the lake).

    Null unless the text is a real calendar time.
    """
    return F.when(s.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(s, F.lit(TIMESTAMP_PATTERN)))


_INTEGER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_NUMBER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT')"


def variant_sql(v: str, dtype: DataType, kind: str | None = None) -> str:
    """SQL converting the JSON value ``v`` (a VARIANT expression) to ``dtype``.

    bigint takes a JSON integer or a string of an optional '-' and digits,
    within 64 bits. Decimals and doubles take a JSON number or a string
    holding one, decimals rounded half up from the decimal text. Timestamps
    take a ``yyyy-MM-dd HH:mm:ss`` string (date only or fractional seconds
    too) that is a real time. Strings take a JSON string only. Absent, null
    and unconvertible values give null. ``kind`` is the value's
    ``schema_of_variant`` if already computed.
    """
    kind = kind or f"schema_of_variant({v})"
    text = f"(CASE WHEN {kind} = 'STRING' THEN try_variant_get({v}, '$', 'string') END)"
    name = dtype.simpleString()
    if isinstance(dtype, _INTEGRAL_TYPES):
        return (
            f"CASE WHEN {kind} IN {_INTEGER_KINDS} THEN try_variant_get({v}, '$', '{name}') "
            f"WHEN {text} RLIKE '{INTEGER_TEXT}' THEN try_cast({text} AS {name}) END"
        )
    if isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return (
            f"CASE WHEN {kind} IN {_NUMBER_KINDS} OR startswith({kind}, 'DECIMAL') THEN try_cast({v} AS {name}) "
            f"WHEN {text} RLIKE '{NUMBER_TEXT}' THEN try_cast({text} AS {name}) END"
        )
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        parsed = f"CASE WHEN {text} RLIKE '{TIMESTAMP_TEXT}' THEN try_to_timestamp({text}, '{TIMESTAMP_PATTERN}') END"
        return parsed if isinstance(dtype, TimestampType) else f"CAST({parsed} AS timestamp_ntz)"
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') END"
    return f"try_variant_get({v}, '$', '{name}')"


def from_variant(v: str, dtype: DataType, kind: str | None = None) -> Column:
    """Column form of :func:`variant_sql`; ``v`` and ``kind`` are SQL expressions."""
    return F.expr(variant_sql(v, dtype, kind))


def text_sql(s: str, dtype: DataType) -> str:
    """SQL converting stored text ``s`` (as the current-state store keeps it) to ``dtype``."""
    name = dtype.simpleString()
    if isinstance(dtype, _INTEGRAL_TYPES):
        return f"CASE WHEN {s} RLIKE '{INTEGER_TEXT}' THEN try_cast({s} AS {name}) END"
    if isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return f"CASE WHEN {s} RLIKE '{NUMBER_TEXT}' THEN try_cast({s} AS {name}) END"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        parsed = f"CASE WHEN {s} RLIKE '{TIMESTAMP_TEXT}' THEN try_to_timestamp({s}, '{TIMESTAMP_PATTERN}') END"
        return parsed if isinstance(dtype, TimestampType) else f"CAST({parsed} AS timestamp_ntz)"
    if isinstance(dtype, StringType):
        return s
    return f"try_cast({s} AS {name})"


def from_text(s: str, dtype: DataType) -> Column:
    """Column form of :func:`text_sql`; ``s`` is an SQL expression."""
    return F.expr(text_sql(s, dtype))


def to_utc_text(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts)
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
