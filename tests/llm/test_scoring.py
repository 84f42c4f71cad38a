"""Document probabilities against plain sums, and the recurrent model against numeric gradients.

All texts are made up.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import recurrent
from lectern.llm.recurrent import CLASSES, CLASS_WORDS, ENDINGS, HIDDEN, LISTED, Network, _gradients, _output, new_network, score_documents
from lectern.llm.scoring import score_texts, training_rounds

HALVES = [[a + b for a in "ba ce di fo gu".split() for b in ends.split()] for ends in ("nar tel vis", "pod rum zé")]


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def plain_scores(rows):
    counts = Counter(t for i, text in rows if i is not None and i % 10 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return [(i, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n,
             sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(text))) for i, text in rows]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    made = [(i, " ".join(rng.choices(HALVES[i // 2 % 2], k=rng.randint(1, 120)))) for i in range(400)]
    return [*made, (400, None), (401, ""), (402, " \n"), (403, "Unseen WORDS here"), (410, "never heard é"), (404, made[3][1]),
            (3, made[3][1]), (3, "another text"), (None, made[5][1]), (405, "banar " * 4000)]


def test_scores_equal_plain_sums_and_the_model_beats_them(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, row_key string, score double")
    learn = F.coalesce(F.col("doc_id") % 10 != 0, F.lit(False))
    found = score_texts(docs, learn).collect()
    expected = plain_scores(rows)
    order = [sorted(x, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[4])) for x in (found, expected)]
    assert [tuple(r)[:4] for r in order[0]] == [r[:4] for r in order[1]]
    assert np.allclose([r.base_score for r in order[0]], [r[4] for r in order[1]])
    held = [r for r in found if r.doc_id is not None and r.doc_id % 10 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 2
    assert all(r.score < 0 for r in found)
    assert score_texts(docs.limit(0), learn).count() == 0
    untaught = score_texts(docs, F.lit(False)).collect()
    assert len(untaught) == len(rows) and all(r.n_known == 0 and r.base_score == 0 for r in untaught)


def test_training_reads_every_document_once(spark, rows):
    rounds = [Counter(r.text for r in part.collect()) for part in training_rounds(spark.createDataFrame(rows, "doc_id long, text string"))]
    assert sum(rounds, Counter()) == Counter(text for _, text in rows) and all(rounds)


def random_network(seed):
    rng = np.random.default_rng(seed)
    return Network(*(rng.normal(0, 0.3, shape) for shape in Network.shapes()))


def test_probabilities_of_all_words_add_up_to_one():
    net, state = random_network(1), np.random.default_rng(2).normal(size=(1, HIDDEN))
    found, _ = _output(net, np.repeat(state, LISTED + ENDINGS, axis=0), np.arange(LISTED + ENDINGS))
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-6)


def test_gradients_equal_differences():
    rng = np.random.default_rng(4)
    words, starts = rng.choice([0, 1, 40, LISTED, LISTED + 3], (6, 3)), np.zeros((6, 3), bool)
    starts[0], starts[3, 1] = True, True
    net, state = random_network(3), np.zeros((3, HIDDEN))
    _, grads, _ = _gradients(net, state, words, starts)
    for part, grad in zip(net.parts(), grads.parts()):
        for place in [np.unravel_index(np.abs(grad).argmax(), grad.shape), *(tuple(rng.integers(0, n) for n in grad.shape) for _ in range(4))]:
            before = part[place]
            losses = []
            for shift in (1e-4, -1e-4):
                part[place] = before + shift
                losses.append(_gradients(net, state, words, starts)[2])
            part[place] = before
            assert math.isclose((losses[0] - losses[1]) / 2e-4, grad[place], rel_tol=1e-3, abs_tol=1e-4)


def test_gradients_do_not_depend_on_blocks(monkeypatch):
    rng = np.random.default_rng(8)
    words, starts, net, state = rng.integers(0, LISTED + ENDINGS, (5, 40)) // 9, rng.random((5, 40)) < 0.1, random_network(6), np.zeros((40, HIDDEN))
    whole = _gradients(net, state, words, starts)
    monkeypatch.setattr(recurrent, "BLOCK", 7)
    parts = _gradients(net, state, words, starts)
    assert np.allclose(parts[0], whole[0]) and math.isclose(parts[2], whole[2])
    assert all(np.allclose(a, b) for a, b in zip(parts[1].parts(), whole[1].parts()))


def test_state_is_carried_over_windows(monkeypatch):
    net, rng = random_network(5), np.random.default_rng(6)
    sizes = [1, 900, 0, 17, 300]
    words, offsets = rng.integers(0, LISTED + ENDINGS, sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    whole = score_documents(net, words, offsets)
    monkeypatch.setattr(recurrent, "WINDOW", 50)
    monkeypatch.setattr(recurrent, "LANES", 2)
    assert np.allclose(score_documents(net, words, offsets), whole, rtol=1e-5)
    alone = [score_documents(net, words[a:b], np.array([0, b - a]))[0] for a, b in zip(offsets[:-1], offsets[1:])]
    assert np.allclose(alone, whole, rtol=1e-5) and whole[2] == 0


def test_a_new_network_gives_each_word_its_share():
    counts = np.arange(LISTED + ENDINGS, dtype=float)
    words = np.array([5, CLASS_WORDS * (CLASSES - 1), LISTED + 7])
    found, _ = _output(new_network(counts), np.random.default_rng(1).normal(size=(3, HIDDEN)).astype(np.float32), words)
    assert np.allclose(np.exp(found), counts[words] / counts.sum(), rtol=1e-3)
