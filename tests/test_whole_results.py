"""Jobs keep every row that they are asked about (all rows here are made up)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from lectern.operators import numeric as nm
from lectern.operators import viewing as vw
from lectern.plans import numbers as pn

SAMPLES = "num_id long, real_value double, whole int"


def test_numbers_of_any_size_and_sign_count(spark, scratch_dir):
    root = f"{scratch_dir}/numbers"
    spark.createDataFrame([(1, 0.0, -4), (2, 0.0, 9), (3, 0.0, None), (4, 0.0, -2147483648)], SAMPLES) \
        .write.parquet(f"{root}/number_samples.parquet")
    assert pn.sum_reduce(spark, root).first().total == 5 - 2147483648
    lines = {r.line for r in pn.format_sqrt(spark, root).collect()}
    assert lines == {"Square root for -4 is NaN", "Square root for 9 is 3.0", "Square root for -2147483648 is NaN"}
    assert {r.line for r in pn.write_lines_roundtrip(spark, root).collect()} == lines


def test_decimal_total_rounds_once(spark):
    row = nm.decimal_exact_sum(spark.createDataFrame([(1, 4.999999999999999e-7, 0)], SAMPLES)).first()
    assert row.total == Decimal(0)


def test_course_without_view_times_stays_in_the_pivot(spark):
    views = spark.createDataFrame([(1, 10, datetime(2026, 3, 1, 12)), (1, 20, None)], "user_id long, chapter_id long, viewed_at timestamp")
    chapters = spark.createDataFrame([(10, 1), (20, 2)], "chapter_id long, course_id long")
    found = vw.monthly_course_views_pivot(views, chapters)
    assert found.columns == ["course_id", "m_2026_03"]
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 0)}


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    views, chapters = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("chapter_views", "chapters"))
    first = Counter(map(tuple, vw.sampled_course_views(views, chapters).collect()))
    other = Counter(map(tuple, vw.sampled_course_views(views.repartition(5), chapters).collect()))
    assert first and first == other
