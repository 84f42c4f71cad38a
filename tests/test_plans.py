"""Physical plan checks: filters and column pruning reach the scan, small sides are
broadcast, and hot paths stay inside the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from lectern.plans import text as pt
from lectern.plans import viewing as pv


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JVM_ONLY = [pv.course_view_counts, pv.chapter_view_counts, pv.daily_course_views,
            pv.user_sessions, pv.course_view_scores, pv.view_log_validation, pt.word_count,
            pt.course_keyword_ranking, pt.keyword_tfidf, pt.subtitle_text_lines]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_hot_paths(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_view_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(pv.course_view_counts(spark, sf001))
    scan = next(block for block in plan.split("\n\n") if "chapter_views.parquet" in block)
    assert "IsNotNull(chapter_id)" in scan
    assert "received_at" not in scan and "viewed_at" not in scan


def test_stopword_list_is_broadcast(spark, sf001):
    plan = plan_of(pt.drop_stopwords(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    plan = plan_of(pt.keep_stopwords(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf001):
    plan = plan_of(pv.course_view_counts(spark, sf001))
    assert plan.count("HashAggregate") >= 4
    assert "partial_count" in plan
