"""Edge cases of parsing, scanning, words, subtitle cues and titles, on small made-up rows."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from lectern.functions.words import words
from lectern.operators import catalog as cat
from lectern.operators import subtitles as st
from lectern.operators import words as wd
from lectern.sources.inline import pairs_source, values_source


def _write(path: str, content: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(content)


def test_keep_and_drop_split_words(spark):
    stop = spark.createDataFrame([("the",), ("and",), ("the",), ("",)], "word string")
    words_df = spark.createDataFrame(
        [("the",), ("the",), ("The",), ("the ",), ("spark",), ("",), ("and",), (None,)],
        "word string")
    kept = sorted(r.word for r in wd.keep_stopwords(words_df, stop).collect())
    dropped = [r.word for r in wd.drop_stopwords(words_df, stop).collect()]
    assert kept == ["", "and", "the", "the"]
    assert sorted(dropped, key=lambda w: (w is None, w)) == ["The", "spark", "the ", None]


def test_tokenizer_and_stopword_derivation(spark):
    lines = spark.createDataFrame(
        [(1, "The cat, the hat"), (2, "the café"), (None, "ignored")],
        "course_id bigint, line string")
    counts = {r.word: r.n for r in wd.word_count(lines.where("course_id IS NOT NULL")).collect()}
    assert counts == {"the": 3, "cat": 1, "hat": 1, "café": 1}
    assert [r.word for r in wd.derive_stopwords(lines).collect()] == ["the"]
    more = lines.unionByName(spark.createDataFrame([(3, "123")], "course_id bigint, line string"))
    assert wd.derive_stopwords(more).count() == 0
    one = spark.createDataFrame([(1, "b a"), (1, "a")], "course_id bigint, line string")
    assert sorted(r.word for r in wd.derive_stopwords(one).collect()) == ["a", "b"]


def test_words_follow_unicode_rules(spark):
    df = spark.createDataFrame([("ÉCOLE d'été, ΚΑΛΗ μέρα x2 Привет!",)], "t string")
    got = df.select(words("t").alias("w")).first().w
    assert got[:4] == ["école", "d", "été", "καλη"]
    assert got[-3:] == ["μέρα", "x", "привет"]


def test_bigrams_stay_within_lines(spark):
    lines = spark.createDataFrame([(1, "a b c"), (1, "c a"), (1, "solo"), (1, "")],
                                  "course_id bigint, line string")
    got = sorted((r.first, r.second, r.n) for r in wd.course_bigram_counts(lines).collect())
    assert got == [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]


SRT = [
    "﻿1", "00:00:01,000 --> 00:00:02,500", "Hello <i>there</i>", "",
    "2", "00:00:03,000 --> 00:00:04,000", "No blank after this cue",
    "3", "00:00:05,000 --> 00:00:07,000", "", "stray after blank",
    "4", "00:00:08.000 -> 00:00:09,000", "broken timing text",
    "5", "00:00:10,000 --> 00:00:11,000", "first", "second", "",
    "5", "00:00:10,000 --> 00:00:11,000", "first", "second",
]


def _srt_lines(spark, lines, name="course-1/chapter-9.srt", course=1, chapter=9):
    rows = [(name, course, chapter, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, course_id bigint, chapter_id bigint, "
                                       "line_no int, line string")


def test_cue_parsing(spark):
    cues, stray = st.parse_cues(_srt_lines(spark, SRT))
    got = sorted((r.start_line, r.cue_no, r.start_ms, r.end_ms, r.text) for r in cues.collect())
    assert got == [
        (1, 1, 1000, 2500, "Hello <i>there</i>"),
        (5, 2, 3000, 4000, "No blank after this cue"),
        (8, 3, 5000, 7000, ""),
        (15, 5, 10000, 11000, "first\nsecond"),
        (20, 5, 10000, 11000, "first\nsecond"),
    ]
    assert sorted(r.line for r in stray.collect()) == [
        "00:00:08.000 -> 00:00:09,000", "4", "broken timing text", "stray after blank"]


def test_file_report(spark):
    report = st.subtitle_file_report(_srt_lines(spark, SRT)).first()
    assert (report.lines, report.cues, report.stray_lines, report.has_bom,
            report.repeated_cues) == (len(SRT), 5, 4, True, 1)


def test_speaking_rate_without_speech_time(spark):
    lines = _srt_lines(spark, ["1", "00:00:01,000 --> 00:00:01,000", "two words"])
    row = st.chapter_speaking_rate(lines).first()
    assert (row.cues, row.words, row.speech_ms, row.wpm) == (1, 2, 0, None)


def test_title_cleaning(spark):
    composed = unicodedata.normalize("NFD", "Café")
    courses = spark.createDataFrame(
        [(1, f"  {composed}\tfor  Teams "), (1, f"  {composed}\tfor  Teams "), (2, "STRASSE for"),
         (3, None), (4, "Straße Basics"), (5, "Other")], "course_id bigint, title string")
    clean = {r.course_id: r.clean for r in cat.title_normalize(courses).collect()}
    assert clean[1] == "Café for Teams"
    assert unicodedata.is_normalized("NFC", clean[1])
    found = sorted(r.course_id for r in cat.title_search(courses, "FOR").collect())
    assert found == [1, 2]
    assert sorted(r.course_id for r in cat.title_search(courses, "strasse").collect()) == [2, 4]


def test_title_conflicts_count_null_as_value(spark):
    courses = spark.createDataFrame([(1, "A"), (1, None), (2, "B"), (2, "B"), (3, "x"), (3, "X")],
                                    "course_id bigint, title string")
    got = {r.course_id: (list(r.titles), r.has_null) for r in cat.title_conflicts(courses).collect()}
    assert got == {1: (["A"], True), 3: (["X", "x"], False)}


def test_inline_sources_keep_everything(spark):
    values = [1.5, None, float("nan"), float("inf"), -0.0, 1.5]
    got = [r.value for r in values_source(spark, values).collect()]
    assert len(got) == 6 and got.count(None) == 1 and got.count(1.5) == 2
    pairs = [(14, 96), (13, 96), (13, 96), (None, 1)]
    rows = sorted((tuple(r) for r in pairs_source(spark, pairs).collect()),
                  key=lambda t: (t[0] is None, t))
    assert rows == [(13, 96), (13, 96), (14, 96), (None, 1)]


def test_sessions_chain_across_days_and_ties(spark):
    import datetime as dt

    from lectern.operators.viewing import user_sessions

    base = dt.datetime(2026, 3, 1, 22, 0, tzinfo=dt.timezone.utc)
    # Made-up views: user 1 views every 20 minutes for 30 hours (one session over two
    # midnights), then again after a 31-minute pause; user 2 has ties and an exact 30-minute gap.
    rows = [(1, 10 + i % 3, base + dt.timedelta(minutes=20 * i)) for i in range(91)]
    rows.append((1, 99, base + dt.timedelta(minutes=20 * 90 + 31)))
    t2 = dt.datetime(2026, 3, 2, 23, 50, tzinfo=dt.timezone.utc)
    rows += [(2, 1, t2), (2, 2, t2), (2, 3, t2 + dt.timedelta(minutes=30)),
             (2, 3, t2 + dt.timedelta(minutes=61))]
    df = spark.createDataFrame([(u, c, t, t) for u, c, t in rows],
                               "user_id bigint, chapter_id bigint, viewed_at timestamp, "
                               "received_at timestamp")
    got = sorted((r.user_id, r.session_start, r.session_end, r.views, r.chapters)
                 for r in user_sessions(df).collect())
    hot = sorted((r.user_id, r.session_start, r.session_end, r.views, r.chapters)
                 for r in user_sessions(df).collect())
    assert hot == got
    naive_base, naive_t2 = base.replace(tzinfo=None), t2.replace(tzinfo=None)
    assert [(g[0], g[3], g[4]) for g in got] == [(1, 91, 3), (1, 1, 1), (2, 3, 3), (2, 1, 1)]
    assert got[0][1] == naive_base and got[0][2] == naive_base + dt.timedelta(minutes=20 * 90)
    assert got[2][1] == naive_t2 and got[2][2] == naive_t2 + dt.timedelta(minutes=30)


@pytest.mark.parametrize("block", [2, 3, 5, 4096])
def test_cue_parsing_is_independent_of_blocks(spark, block):
    lines = _srt_lines(spark, SRT)
    got = sorted(tuple(r) for r in st.classify_lines(lines, block_lines=block)
                 .select("line_no", "role", "cue_line", "cue_no", "start_ms", "end_ms").collect())
    want = sorted(tuple(r) for r in st.classify_lines(lines, block_lines=10_000)
                  .select("line_no", "role", "cue_line", "cue_no", "start_ms", "end_ms").collect())
    assert got == want
    roles = dict((r[0], r[1]) for r in got)
    assert roles[1] == "number" and roles[2] == "timing" and roles[3] == "text"
    assert roles[15] == "number" and roles[17] == "text" and roles[18] == "text"


@pytest.mark.parametrize("bucket", [60, 3600, 86400, 7 * 86400])
def test_sessions_do_not_depend_on_buckets(spark, sf001, bucket):
    from lectern.operators.viewing import user_sessions
    from lectern.sources.tables import views

    got = sorted(tuple(r) for r in user_sessions(views(spark, sf001), bucket_seconds=bucket).collect())
    want = sorted(tuple(r) for r in user_sessions(views(spark, sf001)).collect())
    assert got == want


def test_calendar_parts_ignore_the_session_time_zone(spark):
    import datetime as dt

    from lectern.functions.time import (utc_date, utc_hour, utc_hour_start, utc_month,
                                        utc_week_start, utc_weekday)

    # Made-up instants around UTC midnight, a month end and a Sunday/Monday boundary.
    instants = [dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc),
                dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    cols = [utc_date("ts"), utc_hour("ts"), utc_weekday("ts"), utc_week_start("ts"),
            utc_month("ts"), utc_hour_start("ts")]
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r)[:5] for r in df.select(*cols).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == (dt.date(2026, 3, 1), 23, 7, dt.date(2026, 2, 23), "2026_03")
    assert results[0][1] == (dt.date(2026, 3, 2), 0, 1, dt.date(2026, 3, 2), "2026_03")
    assert results[0][2] == (dt.date(1969, 12, 31), 23, 3, dt.date(1969, 12, 29), "1969_12")


def test_global_rank_spans_partitions(spark):
    from pyspark.sql import functions as F

    from lectern.operators.common import global_rank

    # Made-up scores with ties broken by id, spread over several partitions.
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(500)], "id bigint, score int") \
        .repartition(7)
    got = {r.id: r.rank for r in global_rank(df, [F.col("score").desc(), F.col("id").asc()])
           .collect()}
    expected = sorted(range(500), key=lambda i: (-((i * 37) % 11), i))
    assert got == {i: pos + 1 for pos, i in enumerate(expected)}


@pytest.mark.parametrize("chunk", [1, 3, 4096])
def test_repeat_rows_across_chunks(spark, chunk):
    from lectern.operators.common import repeat_rows

    counts = [0, 1, 2, 3, 4, 7, 10]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "id int, n bigint")
    got = {}
    for r in repeat_rows(df, "n", chunk=chunk).collect():
        got[r.id] = got.get(r.id, 0) + 1
    assert got == {i: c for i, c in enumerate(counts) if c > 0}
