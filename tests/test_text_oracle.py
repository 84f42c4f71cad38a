"""Word and subtitle jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from lectern.plans import text as pt
from tests.sqlcheck import assert_same

CASES = [
    (pt.word_count, pt.WORD_COUNT_SQL),
    (pt.course_word_counts, pt.COURSE_WORD_COUNTS_SQL),
    (pt.keep_stopwords, pt.KEEP_STOPWORDS_SQL),
    (pt.drop_stopwords, pt.DROP_STOPWORDS_SQL),
    (pt.derive_stopwords, pt.DERIVE_STOPWORDS_SQL),
    (pt.boring_words_build, pt.BORING_WORDS_BUILD_SQL),
    (pt.boring_share_per_course, pt.BORING_SHARE_PER_COURSE_SQL),
    (pt.course_keyword_ranking, pt.COURSE_KEYWORD_RANKING_SQL),
    (pt.keyword_tfidf, pt.KEYWORD_TFIDF_SQL),
    (pt.course_bigram_counts, pt.COURSE_BIGRAM_COUNTS_SQL),
    (pt.course_keyword_index, pt.COURSE_KEYWORD_INDEX_SQL),
    (pt.word_course_frequency, pt.WORD_COURSE_FREQUENCY_SQL),
    (pt.subtitle_text_lines, pt.SUBTITLE_TEXT_LINES_SQL),
    (pt.subtitle_cue_parse, pt.SUBTITLE_CUE_PARSE_SQL),
    (pt.chapter_speaking_rate, pt.CHAPTER_SPEAKING_RATE_SQL),
    (pt.course_watch_time, pt.COURSE_WATCH_TIME_SQL),
    (pt.subtitle_file_report, pt.SUBTITLE_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
