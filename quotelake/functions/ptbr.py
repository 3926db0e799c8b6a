"""pt-BR text to typed values, as the quote site writes them.

Thousands separators are dots, the decimal separator is a comma, dates are
day/month/year and a lone dash means no value. Each rule is one SQL
expression (the ``*_sql`` functions take the SQL of the text and return the
SQL of the typed value); a value that does not fit its rule is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.values import END

SENTINEL = "-"
_DMY = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + END
_INTEGER = "^-?[0-9]+" + END
_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + END


def _sql(c: str) -> str:
    return f"`{c}`"


def null_sentinel_sql(text: str) -> str:
    """SQL: null when the text is exactly the dash sentinel."""
    return f"nullif({text}, '{SENTINEL}')"


def parse_date_sql(text: str) -> str:
    """SQL: day/month/year text to a midnight timestamp, null unless a real date."""
    return f"CASE WHEN {text} RLIKE '{_DMY}' THEN try_to_timestamp({text}, 'd/M/yyyy') END"


def parse_integer_sql(text: str) -> str:
    """SQL: dots deleted, then an optional minus and digits as a bigint."""
    t = f"translate({text}, '.', '')"
    return f"CASE WHEN {t} RLIKE '{_INTEGER}' THEN try_cast({t} AS bigint) END"


def parse_decimal_sql(text: str, dtype: str = "decimal(10,2)") -> str:
    """SQL: dots and percent signs deleted, comma as decimal point, rounded half up."""
    t = f"translate(translate({text}, '.%', ''), ',', '.')"
    return f"CASE WHEN {t} RLIKE '{_NUMBER}' THEN try_cast({t} AS {dtype}) END"


def null_sentinel(c: Column | str) -> Column:
    """Null when the text is exactly '-'; every other text unchanged."""
    return F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(SENTINEL))


def parse_date(name: str) -> Column:
    """d/M/yyyy (one or two digit day and month) to midnight; impossible dates null."""
    return F.expr(parse_date_sql(_sql(name)))


def parse_integer(name: str) -> Column:
    """Delete dots, then an optional '-' and digits as a 64-bit integer."""
    return F.expr(parse_integer_sql(_sql(name)))


def parse_decimal(name: str, dtype: str = "decimal(10,2)") -> Column:
    """Delete dots and '%', read ',' as the decimal point, round half up.

    Percentages stay in points ('12,5%' is 12.50); text that is not a number
    or does not fit the type is null.
    """
    return F.expr(parse_decimal_sql(_sql(name), dtype))
