"""Course-title cleaning.

Spark has no built-in Unicode normalisation, so the clean form is computed by a small
Arrow-batched pandas UDF: NFC composition, white space trimmed at both ends and every inner
run of white space made one space. Case folding for searches uses Unicode full case folding
(``ß`` matches ``ss``), which ``lower`` does not give.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _title_udfs():
    """The cleaning and folding UDFs, built as closures so that they travel to the Python
    workers by value and need no package installed there."""

    def clean_one(title):
        if title is None:
            return None
        return " ".join(unicodedata.normalize("NFC", title).split())

    def fold_one(title):
        if title is None:
            return None
        return unicodedata.normalize("NFC", clean_one(title).casefold())

    def clean(titles: pd.Series) -> pd.Series:
        return titles.map(clean_one, na_action="ignore")

    def fold(titles: pd.Series) -> pd.Series:
        return titles.map(fold_one, na_action="ignore")

    return F.pandas_udf(clean, StringType()), F.pandas_udf(fold, StringType())


_clean_udf, _fold_udf = _title_udfs()


def clean_title(title: Column) -> Column:
    """NFC, trimmed, inner white-space runs collapsed to one space; case and quotes kept."""
    return _clean_udf(title)


def folded_title(title: Column) -> Column:
    """The clean title, case-folded for case-insensitive matching."""
    return _fold_udf(title)


def collapse_blanks(title: Column) -> Column:
    """Trim and collapse white space with a built-in expression (no normalisation)."""
    return F.regexp_replace(F.regexp_replace(title, r"(?U)\s+", " "), r"^ | \z", "")
