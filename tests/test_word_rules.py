"""Word tokens on generated text against Python's ``regex`` module: lower-case, then
maximal runs of Unicode letters."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.functions.words import words

LETTERS = regex.compile(r"\p{L}+")

# Made-up text pieces: ASCII, accented, Greek and Cyrillic letters, digits, apostrophes,
# tags and punctuation (capital sigma and dotted capital I, whose lower case is left open,
# are not used).
piece = st.sampled_from(["The", "cat", "ÉTÉ", "école", "ΚΑΛΗ", "μέρα", "Привет", "don't",
                         "x2", "<i>", "</i>", "♪", "[music]", " ", "  ", ",", ".", "-", "ß",
                         "Ǆ", "ﬁ", "123", "\t"])
texts = st.lists(piece, min_size=0, max_size=15).map("".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=200, max_size=200))
def test_words_match_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.w for r in df.select(words("t").alias("w")).collect()]
    assert got == [LETTERS.findall(t.lower()) for t in batch]
