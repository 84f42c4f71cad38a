"""Jobs about learners and accounts: reference SQL, brute force on made-up rows, and quality."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.operators.accounts import course_royalties, erase_accounts
from lectern.operators.churn import churn_risk
from lectern.operators.search import search_subtitles
from lectern.operators.sittings import frequent_paths, peak_viewers
from lectern.plans import learners as pl
from lectern.sources import tables as tb
from tests.sqlcheck import assert_same

CASES = [(pl.subtitle_search, pl.SUBTITLE_SEARCH_SQL), (pl.course_royalties, pl.COURSE_ROYALTIES_SQL),
         (pl.erase_closed_accounts, pl.ERASE_CLOSED_ACCOUNTS_SQL), (pl.peak_concurrent_viewers, pl.PEAK_CONCURRENT_VIEWERS_SQL)]
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_search_equals_the_formula_and_takes_either_sigma(spark):
    lines = [(1, "b", 1, "Ο ΔΡΟΜΟΣ"), (1, "a", 2, "δρομος, ΔΡΟΜΟΣ σας"), (1, "a", 3, "ΣΑΣ δρομοσ"), (2, "c", 1, "σας"), (3, "d", 1, "123 ..."),
             (4, "e", 1, "nothing"), (5, "f", 1, None)]
    found = search_subtitles(spark.createDataFrame(lines, "chapter_id long, file_name string, line_no int, line string"), "δρόμο Σας ΔΡΟΜΟΣ σας")
    said = {c: Counter(w for k, _, _, t in lines if k == c for w in re.findall(r"[^\W\d_]+", (t or "").lower().replace("ς", "σ"))) for c in range(1, 6)}
    held = {c: n for c, n in said.items() if n}
    mean = sum(sum(n.values()) for n in held.values()) / len(held)

    def score(n):
        out = 0
        for term in ("δρόμο", "σασ", "δρομοσ"):
            df = sum(other[term] > 0 for other in held.values())
            out += math.log(1 + (len(held) - df + 0.5) / (df + 0.5)) * 2.2 * n[term] / (n[term] + 1.2 * (0.25 + 0.75 * sum(n.values()) / mean))
        return out

    rows = {r.chapter_id: r for r in found.collect()}
    assert set(rows) == {1, 2}
    assert all(math.isclose(r.score, score(held[c])) for c, r in rows.items())
    assert (rows[1].matched, rows[1].file_name, rows[1].line_no) == (2, "a", 2)
    assert search_subtitles(spark.createDataFrame(lines, "chapter_id long, file_name string, line_no int, line string"), "42!").count() == 0


def test_royalties_of_a_month_add_up_to_its_fees(spark):
    at = dt.datetime(2026, 3, 31, 23, 59, tzinfo=UTC)
    rows = [(1, 7, at, 10.0), (1, 7, at, 10.0), (1, 8, at, 1e-9), (1, 9, at, math.inf), (1, 9, at, math.nan), (1, 9, at, -1.0), (1, None, at, 5.0),
            (2, 7, at, 3.3), (2, 8, at + dt.timedelta(minutes=1), 4.0), (3, 7, at, 5.0), (4, 7, at, None)]
    sittings = spark.createDataFrame(rows, "user_id long, course_id long, started_at timestamp, minutes double")
    users = spark.createDataFrame([(1, "monthly"), (2, "yearly"), (3, None), (4, "monthly"), (5, "monthly")], "user_id long, plan string")
    paid = {(str(r.month), r.course_id): r for r in course_royalties(sittings, users).collect()}
    assert set(paid) == {("2026-03-01", 7), ("2026-03-01", 8), ("2026-04-01", 8)}
    assert math.isclose(sum(r.payout for k, r in paid.items() if k[0] == "2026-03-01"), 35)
    assert (paid["2026-03-01", 7].payers, paid["2026-04-01", 8].payout) == (2, 15)


def test_erased_accounts_leave_no_row_and_all_others_stay(spark, scratch_dir):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    users = spark.createDataFrame([(12, at), (3, None), (123, None)], "user_id long, closed_at timestamp")
    lines = ["12,7", " 12 ;x", "x12", "123,12", "012,5", "", "no digits", "3,12", "12"]
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)] + [("f", 99, None)], "file_name string, line_no long, line string")
    views = spark.createDataFrame([(12, 1), (12, 1), (3, 1), (3, 1)], "user_id long, chapter_id long")
    counts = {r.table_name: (r.erased, r.kept) for r in erase_accounts({"users": users, "views": views, "lines": raw}, scratch_dir).collect()}
    assert counts == {"users": (1, 2), "views": (2, 2), "lines": (4, 6)}
    left = [r.line for r in spark.read.parquet(os.path.join(scratch_dir, "lines")).orderBy("line_no").collect()]
    assert left == ["123,12", "012,5", "", "no digits", "3,12", None]


def test_churn_risk_ranks_and_is_calibrated(spark):
    sittings = tb.sittings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    newest = sittings.agg(F.max("started_at")).first()[0]
    as_of = newest - dt.timedelta(days=30)
    risks = churn_risk(sittings, as_of).collect()
    back = {r.user_id for r in sittings.where(F.col("started_at") > F.lit(as_of)).select("user_id").distinct().collect()}
    rows = sorted((r.risk, r.user_id not in back) for r in risks)
    gone, stayed = sum(away for _, away in rows), sum(not away for _, away in rows)
    ranks = Counter(risk for risk, _ in rows)
    below, wins = 0, 0.0
    for risk in sorted(ranks):
        away = sum(a for r, a in rows if r == risk) if ranks[risk] > 1 else next(a for r, a in rows if r == risk)
        wins += away * (below + (ranks[risk] - away) / 2)
        below += ranks[risk] - away
    share = gone / len(rows)
    error = sum((risk - away) ** 2 for risk, away in rows) / len(rows)
    print("pairs in order", wins / gone / stayed, "error against the share's", error / (share * (1 - share)))
    assert wins / gone / stayed >= 0.8 and error <= 0.75 * share * (1 - share)
    before = churn_risk(sittings.where(F.col("started_at") <= F.lit(as_of)), as_of).collect()
    assert {r.user_id: round(r.risk, 6) for r in before} == {r.user_id: round(r.risk, 6) for r in risks}


def test_churn_risk_without_a_past(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = spark.createDataFrame([(1, 7, at, 1.0), (2, None, at, None)], "user_id long, course_id long, started_at timestamp, minutes double")
    assert sorted((r.user_id, r.risk) for r in churn_risk(rows).collect()) == [(1, 0.5), (2, 0.5)]
    assert churn_risk(rows.limit(0)).count() == 0


SITTINGS = "user_id long, course_id long, started_at timestamp, minutes double"


def test_peaks_count_users_once_and_end_before_the_next_start(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)

    rows = [(1, 1, at(1, 10), 60.0), (2, 1, at(1, 11), 60.0), (2, 2, at(1, 11, 30), 60.0), (3, None, at(1, 12, 15), 5.0), (3, None, at(1, 12, 15), 5.0),
            (4, 1, at(1, 23), 3000.0), (5, 1, at(6, 8), math.inf), (6, 1, at(7, 0), 1.0)]
    found = {r.day.day: (r.peak, r.peak_from.day, r.peak_from.hour, r.peak_from.minute) for r in peak_viewers(spark.createDataFrame(rows, SITTINGS)).collect()}
    assert found == {1: (2, 1, 12, 15), 2: (1, 2, 0, 0), 3: (1, 3, 0, 0), 4: (1, 4, 0, 0), 7: (1, 7, 0, 0)}
    assert peak_viewers(spark.createDataFrame([], SITTINGS)).count() == 0


def test_frequent_paths_equal_enumeration(spark):
    rng = random.Random(8)
    first = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for user in range(60):
        courses = sorted(rng.sample(range(9), rng.randint(1, 5)), key=lambda c: c + rng.random() * 4)
        rows += [(user, c, first + dt.timedelta(hours=i // 2), 5.0) for i, c in enumerate(courses)]
    rows += [(99, c, first + dt.timedelta(days=c), 5.0) for c in range(40)]  # an account that took every course
    rows += [(0, None, first, 1.0), rows[3], (rows[3][0], rows[3][1], first + dt.timedelta(days=9), 1.0)]
    taken = {}
    for user, course, start, _ in rows:
        if course is not None:
            taken.setdefault(user, {}).setdefault(course, []).append(start)
    orders = [sorted(courses, key=lambda c: (min(courses[c]), c)) for courses in taken.values()]
    common = {c for c, n in Counter(c for order in orders for c in order).items() if n >= 0.08 * len(orders)}
    counts = Counter(path for order in orders for n in range(1, 10) for path in itertools.combinations([c for c in order if c in common], n))
    expected = {path: (len(path), n, n / counts[path[:-1]]) for path, n in counts.items() if len(path) > 1 and n >= 0.08 * len(orders)}
    found = frequent_paths(spark.createDataFrame(rows, SITTINGS), 0.08).collect()
    assert {tuple(r.path): (r.length, r.users, r.continued) for r in found} == expected and len(found) == len(expected)
    assert max(len(path) for path in expected) > 2
    assert frequent_paths(spark.createDataFrame([], SITTINGS)).count() == 0
