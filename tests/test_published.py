"""Tables and reports that are replaced by later runs. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from lectern.operators.report import publish_viewing_report, read_viewing_report
from lectern.operators.tables import merge_latest_views, write_views_by_date
from lectern.streaming.views import VIEW_SCHEMA

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, tzinfo=UTC)


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_a_rerun_leaves_the_same_table_and_a_day_can_be_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by-date")
    rows = [(1, 5, at(1), at(1)), (1, 5, at(1), at(1)), (2, 6, at(2), at(2)), (3, None, None, at(2))]
    views = spark.createDataFrame(rows, VIEW_SCHEMA)
    first = rows_of(write_views_by_date(views, path))
    assert len(first) == 4
    assert rows_of(write_views_by_date(views, path)) == first
    corrected = spark.createDataFrame([(9, 9, at(2), at(3))], VIEW_SCHEMA)
    assert rows_of(write_views_by_date(corrected, path).select("user_id")) == ["(1,)", "(1,)", "(3,)", "(9,)"]


def test_a_small_merge_leaves_other_buckets_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "latest")
    many = spark.createDataFrame([(u, c, at(1), at(1), 1) for u in range(60) for c in range(5)], "user_id long, chapter_id long, viewed_at timestamp, received_at timestamp, batch int")
    one = spark.createDataFrame([(7, 3, at(4), at(4), 2), (7, None, at(5), at(5), 2)], many.schema)
    assert merge_latest_views(many, path).count() == 300
    merged = merge_latest_views(many.union(one), path)
    assert rows_of(merged.where("views > 1")) == [repr((7, 3, at(4).replace(tzinfo=None), 2))] and merged.count() == 300
    versions = sorted(os.listdir(os.path.join(path, "data")))
    written = [sum(name.startswith("bucket=") for name in os.listdir(os.path.join(path, "data", v))) for v in versions]
    assert len(written) == 2 and written[0] > 50 and written[1] == 1
    assert rows_of(merge_latest_views(many.union(one), path)) == rows_of(merged)
    assert len(os.listdir(os.path.join(path, "data"))) == 2


def test_a_report_replaces_the_previous_one_and_reads_back_unchanged(spark, scratch_dir):
    shards, out = os.path.join(scratch_dir, "shards"), os.path.join(scratch_dir, "out")
    os.makedirs(shards)
    titles = {1: 'Knots, "bends" and hitches', 2: "", 3: None, 4: " two\nlines, é\\N "}

    def put(name, text):
        with open(os.path.join(shards, name), "w") as f:
            f.write(text)

    put("views-1.csv", "user_id,chapter_id\n7,10\n7,10\n7,20,x\n8,20,,\nbad\n")
    put("other.csv", "9,10\n")
    chapters = spark.createDataFrame([(c * 10, c) for c in titles], "chapter_id long, course_id long")
    courses = spark.createDataFrame(list(titles.items()), "course_id long, title string")
    report = publish_viewing_report(spark, shards, chapters, courses, out)
    assert [tuple(r) for r in report.orderBy("rank").collect()] == [(1, 2, "", 20, 2), (2, 1, titles[1], 10, 1)]
    put("views-2.csv", "1,30\n1,40\n2,40\n3,40\n")
    publish_viewing_report(spark, shards, chapters, courses, out)
    found = [tuple(r) for r in read_viewing_report(spark, out).orderBy("rank").collect()]
    assert found == [(1, 4, titles[4], 30, 3), (2, 2, "", 20, 2), (3, 1, titles[1], 10, 1), (4, 3, None, 10, 1)]
    runs = os.listdir(os.path.join(out, "runs"))
    bad = spark.read.parquet(*(os.path.join(out, "runs", run, "quarantine") for run in runs))
    assert {(r.file_name, r.line_no, r.reason) for r in bad.collect()} == {("views-1.csv", 1, "header"), ("views-1.csv", 6, "missing_field")}
