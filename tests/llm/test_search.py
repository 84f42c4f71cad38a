"""Ranked search against a plain version of its formula. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lectern.llm.search import search
from lectern.llm.words import slices

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [a + b for a in "ba ce di fo gu ka lo mi é 中".split() for b in "nar tel vis pod rum 7".split()]


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // total if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 22, 700])
def test_search_equals_the_plain_formula(spark, monkeypatch, block_bytes):
    rng = random.Random(5)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, weights, k=rng.randint(1, 80)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,!"), (303, docs[7][1]), (304, docs[7][1].upper()), (7, docs[7][1]), (None, docs[8][1]), (305, "banar " * 5000)]
    items = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(40)]
    items += [(40, "banar banar BANAR bacel"), (41, None), (42, "unseen"), (None, "lo7 é7"), (43, docs[7][1])]
    monkeypatch.setattr("lectern.llm.postings.slices", lambda texts, size: slices(texts, min(size, block_bytes)))
    clash = "rank string, score string"
    d = spark.createDataFrame([(*r, "x", "y") for r in docs], f"doc_id long, text string, {clash}")
    b = spark.createDataFrame([(*r, "x", "y") for r in [*items, items[0]]], f"item_id long, text string, {clash}")
    found = search(d, b).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, plain_search(docs, items, 10)))
    assert search(d.limit(0), b).count() == 0 and search(d, b.limit(0)).count() == 0
