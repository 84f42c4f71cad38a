"""Sessions on generated view events against a brute-force Python sessioniser, through
both the per-user path and the bucketed path for busy accounts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.operators.viewing import user_sessions

BASE = dt.datetime(2026, 3, 1, 22, 0)
GAP = dt.timedelta(minutes=30)


def brute_force(rows):
    """Sessions of distinct rows: a view more than the gap after the previous one starts a
    new session; equal times never split."""
    sessions = []
    by_user = {}
    for user, chapter, t in sorted(set(rows)):
        by_user.setdefault(user, []).append((t, chapter))
    for user, views in by_user.items():
        views.sort()
        current = [views[0]]
        for prev, view in zip(views, views[1:]):
            if view[0] - prev[0] > GAP:
                sessions.append((user, current))
                current = []
            current.append(view)
        sessions.append((user, current))
    return sorted((u, v[0][0], v[-1][0], len(v), len({c for _, c in v})) for u, v in sessions)


# Made-up events: minute offsets chosen so that exact 30-minute gaps, ties and midnight
# crossings are common.
offsets = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4),
                             st.sampled_from([0, 0, 10, 29, 30, 31, 45, 60, 120, 1439])),
                   min_size=1, max_size=60)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(offsets)
def test_sessions_match_brute_force(spark, steps):
    rows, clock = [], {}
    for user, chapter, minutes in steps:
        clock[user] = clock.get(user, 0) + minutes
        rows.append((user, chapter, BASE + dt.timedelta(minutes=clock[user])))
    df = spark.createDataFrame([(u, c, t, t) for u, c, t in rows],
                               "user_id bigint, chapter_id bigint, viewed_at timestamp_ntz, "
                               "received_at timestamp_ntz").selectExpr(
        "user_id", "chapter_id", "CAST(viewed_at AS TIMESTAMP) AS viewed_at",
        "CAST(received_at AS TIMESTAMP) AS received_at")
    expected = brute_force(rows)
    for bucket_seconds in (3600, 500):
        got = sorted((r.user_id, r.session_start, r.session_end, r.views, r.chapters)
                     for r in user_sessions(df, bucket_seconds=bucket_seconds).collect())
        assert got == expected
