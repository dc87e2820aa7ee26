"""Season keys and Unicode text cleaning.

Season names are written ``2023/2024`` in some feeds and ``2023-2024`` in
others; the canonical key uses the dash and the start year is its sort key.

Spark SQL has no Unicode normalisation function, so accent removal and NFC
composition run in a vectorised pandas UDF over Arrow batches. The helpers are
tiny per-value calls into the standard ``unicodedata`` module; all grouping,
joining and writing stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def season_key(name: str | Column) -> Column:
    """'2023/2024' -> '2023-2024'; dashes are kept."""
    return F.translate(F.col(name) if isinstance(name, str) else name, "/", "-")


def start_year(name: str | Column) -> Column:
    """Integer before the first '-' (or '/') of a season name; null if not a number."""
    key = season_key(name)
    part = F.split_part(key, F.lit("-"), F.lit(1))
    return F.when(part.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(part).cast("int"))


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


@pandas_udf(T.StringType())
def strip_accents_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _strip_marks(v) if isinstance(v, str) else None)


@pandas_udf(T.StringType())
def nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def strip_accents(col: str | Column) -> Column:
    """NFD-decompose and drop combining marks (category Mn); nulls stay null.

    Plain-ASCII values skip the Python helper entirely.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), c).otherwise(strip_accents_udf(c))


def compose_nfc(col: str | Column) -> Column:
    """Unicode NFC composition; plain-ASCII values pass through in the JVM."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), c).otherwise(nfc_udf(c))


def first_non_empty(*cols: Column) -> Column:
    """First argument that is neither null nor an empty/blank string."""
    return F.coalesce(*[F.when(F.length(F.trim(c)) > 0, c) for c in cols])
