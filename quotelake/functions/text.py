"""Text cleaning of scraped labels and values.

Label normalisation and cell cleaning are JVM column expressions. Accent
folding needs Unicode compatibility decomposition, which Spark SQL lacks, so
it is a vectorised pandas UDF over Arrow batches that folds each distinct
text of a batch once.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode white space (with the separators U+001C to U+001F) at either end of a text.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


@lru_cache(maxsize=65536)
def fold_text(text: str) -> str:
    """NFKD, drop characters with a non-zero combining class, delete every '.'."""
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(c for c in decomposed if not unicodedata.combining(c))
    return kept.replace(".", "")


def clean_text(text: str) -> str | None:
    """Python form of :func:`clean_cell_text`, for code already running in Python."""
    cleaned = text.replace("\n", "").strip()
    return cleaned or None


@pandas_udf(StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else fold_text(t))


def fold_accents(c: Column | str) -> Column:
    """Strip accents by compatibility decomposition and delete every dot."""
    return _fold_udf(F.col(c) if isinstance(c, str) else c)


def normalize_label(c: Column | str) -> Column:
    """Folded label to field name: drop '$', '/', '(' and ')', spaces to '_',
    one left-to-right '__' to '_' pass, then lower case. No trimming."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.replace(F.translate(c, " $/()", "_"), F.lit("__"), F.lit("_")))


def clean_cell_text(c: Column | str) -> Column:
    """Delete newlines, trim Unicode white space at both ends; empty is null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(F.regexp_replace(c, "\n", ""), _EDGE_SPACE, "")
    return F.nullif(trimmed, F.lit(""))
