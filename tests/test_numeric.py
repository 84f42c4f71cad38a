"""Numeric jobs: reference SQL, brute-force Python checks and edge rows."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from lectern.operators import numeric as nm
from lectern.plans import numbers as pn
from lectern.sources.inline import values_source
from tests.sqlcheck import assert_same

CASES = [
    (pn.numeric_totals, pn.NUMERIC_TOTALS_SQL),
    (pn.sum_reduce, pn.SUM_REDUCE_SQL),
    (pn.count_rows, pn.COUNT_ROWS_SQL),
    (pn.numeric_profile, pn.NUMERIC_PROFILE_SQL),
    (pn.value_histogram, pn.VALUE_HISTOGRAM_SQL),
    (pn.sqrt_map, pn.SQRT_MAP_SQL),
    (pn.with_sqrt, pn.WITH_SQRT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql, rel=1e-7)


def java_double_text(x: float) -> str:
    """Java's Double.toString, built from Python's shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    point = len(ds) + exp
    sci = point - 1
    neg = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{neg}0.{'0' * -point}{ds}"
        whole, frac = ds[:point].ljust(point, "0"), ds[point:]
        return f"{neg}{whole}.{frac or '0'}"
    return f"{neg}{ds[0]}.{ds[1:] or '0'}E{sci}"


def test_java_double_text_helper():
    assert java_double_text(3.0) == "3.0"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(0.0001) == "1.0E-4"
    assert java_double_text(123456.789) == "123456.789"
    assert java_double_text(5.916079783099616) == "5.916079783099616"


def test_square_root_lines_match_java_text(spark, sf01):
    got = pn.square_root_report(spark, sf01).toPandas()
    src = pd.read_parquet(os.path.join(sf01, "number_samples.parquet"))
    src = src[src.whole.notna()]
    assert len(got) == len(src)
    expected = {int(r.num_id): f"Square root for {int(r.whole)} is "
                f"{java_double_text(math.sqrt(r.whole) if r.whole >= 0 else float('nan'))}"
                for r in src.itertuples()}
    mismatched = [(r.num_id, r.line, expected[r.num_id]) for r in got.itertuples()
                  if expected[r.num_id] != r.line]
    assert not mismatched, mismatched[:5]


def test_square_root_edge_rows(spark):
    # Made-up samples covering zero, negatives, extremes and NULL.
    rows = [(1, 0), (2, -1), (3, 2147483647), (4, -2147483648), (5, None), (6, 100000000)]
    df = spark.createDataFrame(rows, "num_id bigint, whole int")
    got = {r.num_id: r.line for r in nm.square_root_report(df).collect()}
    assert got[1] == "Square root for 0 is 0.0"
    assert got[2] == "Square root for -1 is NaN"
    assert got[3] == "Square root for 2147483647 is 46340.950001051984"
    assert got[6] == "Square root for 100000000 is 10000.0"
    assert 5 not in got


def test_decimal_exact_sum_brute_force(spark, sf01):
    import pyarrow.parquet as pq

    got = pn.decimal_exact_sum(spark, sf01).collect()[0]
    values = pq.read_table(os.path.join(sf01, "number_samples.parquet")).column("real_value")
    total, summed, skipped = Decimal(0), 0, 0
    for v in values.to_pylist():
        if v is None:
            continue
        if math.isfinite(v) and abs(v) < 1e15:
            total += Decimal(repr(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            summed += 1
        else:
            skipped += 1
    assert got.total == total
    assert got.summed == summed
    assert got.skipped == skipped


def test_floating_total_rules(spark):
    inf, nan = float("inf"), float("nan")
    cases = [([1.0, None, 2.5], 3.5), ([None, None], None), ([1.0, nan], "nan"),
             ([inf, 1.0], inf), ([inf, -inf], "nan"), ([-0.0, 0.0], 0.0)]
    for values, expected in cases:
        df = values_source(spark, values).withColumnRenamed("value", "real_value")
        row = nm.numeric_totals(df).collect()[0]
        assert row.n == len(values)
        if expected == "nan":
            assert math.isnan(row.total)
        else:
            assert row.total == expected


def test_count_and_sum_on_empty(spark):
    empty = spark.createDataFrame([], "value double")
    assert nm.count_rows(empty).collect()[0].n == 0
    assert nm.sum_reduce(empty).collect()[0].total is None


def test_exact_sum_raises_on_non_finite(spark):
    df = values_source(spark, [1.0, float("nan")])
    with pytest.raises(Exception, match="non-finite"):
        nm.sum_reduce(df, "value", scale=6).collect()


def test_histogram_floors_negatives(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (-10,), (-11,), (None,)], "whole int")
    got = {r.bucket: r.n for r in nm.value_histogram(df).collect()}
    assert got == {-1: 2, 0: 2, 1: 1, -2: 1, None: 1}
