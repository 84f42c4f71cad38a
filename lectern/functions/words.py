"""Word tokens of subtitle and corpus text.

A word is a maximal run of Unicode letters in the lower-cased text; everything else
(digits, punctuation, blanks, apostrophes, tags, music signs) separates words. Lower-casing
follows Unicode rules (Java's locale-independent ``toLowerCase``), and the pattern uses the
Unicode letter class so that accented, Greek and Cyrillic words stay whole.

All of it runs as built-in JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word: one or more Unicode letters.
WORD_PATTERN = r"\p{L}+"


def words(text: Column | str) -> Column:
    """Array of the words of ``text`` in order (empty for text without letters)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def explode_words(df: DataFrame, text_col: str = "line", word_col: str = "word",
                  keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return df.select(*keep, F.explode(words(text_col)).alias(word_col))


def bigrams(text: Column | str) -> Column:
    """Array of ``struct(first, second)`` for each pair of consecutive words of ``text``."""
    w = words(text)
    pairs = F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    return F.filter(pairs, lambda p: p["second"].isNotNull())
