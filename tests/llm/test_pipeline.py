"""Every stage of the corpus pipeline on odd rows whose other columns have clashing names.

The documents and the credential are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline
from lectern.sources.tables import read_table

COLUMNS = "doc_id long, text string, source string, n_chars long, row_key string, score string, spans string, leaked_id string"
SECRET = "password: hunter2hunter2"


def test_each_stage_keeps_clean_rows_and_their_columns(spark, sf001):
    good = [r.text for r in read_table(spark, sf001, "documents").join(read_table(spark, sf001, "labels").where("quality = 1 AND toxic = 0"), "doc_id")
            .orderBy("doc_id").limit(6).collect()]
    item = read_table(spark, sf001, "benchmark").first().text
    words = random.Random(2).sample(good[0].split(), min(60, len(good[0].split())))
    texts = [*good[:3], good[0], f"{good[3]} {SECRET} {good[4]}", f"{good[5]} {item}", None, "", " ".join(words)]
    rows = [(i, t, f"s{i}", len(t or ""), "a", "b", "c", "d") for i, t in enumerate(texts)]
    rows += [(None, f"{item} {good[5]}", "s", 0, "a", "b", "c", "d"), (None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        kept[name] = out.collect()
        assert {tuple(r)[4:] for r in kept[name]} <= {("a", "b", "c", "d"), (None,) * 4}
        assert stage(spark, docs.limit(0), sf001).count() == 0
    ids = {name: [r.doc_id for r in found] for name, found in kept.items()}
    assert {0, 1, 2} <= set(ids["quality"])
    assert 3 not in ids["near-duplicates"] and {0, 1, 2, 6, 7} <= set(ids["near-duplicates"])
    assert 5 not in ids["benchmark leaks"] and None not in ids["benchmark leaks"] and {0, 1, 2, 3, 4, 6, 7} <= set(ids["benchmark leaks"])
    clean = {r.doc_id: r for r in kept["secrets"]}
    assert len(kept["secrets"]) == len(rows) and SECRET not in clean[4].text and clean[4].n_chars == len(clean[4].text)
    assert all(clean[i].text == texts[i] and clean[i].n_chars == len(texts[i] or "") for i in (0, 1, 2, 6, 7))
    pieces = stages["packing"](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == 10 and stages["packing"](spark, docs.limit(0), sf001).count() == 0


def test_run_returns_packed_pieces_of_documents_that_every_stage_kept(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    every = {r.doc_id for r in read_table(spark, sf001, "documents").select("doc_id").collect()}
    assert ids < every and len(ids) > len(every) / 3
