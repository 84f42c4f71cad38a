"""Numeric jobs over the sample table, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import numeric as nm
from lectern.session import fresh_dir
from lectern.sources import tables as tb
from lectern.sources.text import text_scan, write_lines


def numeric_totals(spark: SparkSession, root: str) -> DataFrame:
    return nm.numeric_totals(tb.number_samples(spark, root))


NUMERIC_TOTALS_SQL = "SELECT sum(real_value) AS total, count(*) AS n FROM number_samples"


def sum_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Exact total of all whole numbers."""
    return nm.sum_reduce(tb.number_samples(spark, root).select(F.col("whole").cast("double")), "whole", scale=0)


SUM_REDUCE_SQL = "SELECT CAST(sum(whole) AS DOUBLE) AS total FROM number_samples"


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return nm.count_rows(tb.number_samples(spark, root))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM number_samples"


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return nm.numeric_profile(tb.number_samples(spark, root))


NUMERIC_PROFILE_SQL = """
WITH f AS (SELECT CASE WHEN isfinite(real_value) THEN real_value + 0.0 END AS r FROM number_samples)
SELECT (SELECT count(*) FROM number_samples) AS rows,
       (SELECT count(*) FILTER (WHERE real_value IS NULL) FROM number_samples) AS real_nulls,
       (SELECT count(*) FILTER (WHERE isnan(real_value)) FROM number_samples) AS real_nans,
       (SELECT count(*) FILTER (WHERE isinf(real_value)) FROM number_samples) AS real_infinite,
       (SELECT min(r) FROM f) AS real_min, (SELECT max(r) FROM f) AS real_max,
       (SELECT avg(r) FROM f) AS real_mean,
       (SELECT count(*) FILTER (WHERE whole IS NULL) FROM number_samples) AS whole_nulls,
       (SELECT min(whole) FROM number_samples) AS whole_min,
       (SELECT max(whole) FROM number_samples) AS whole_max,
       (SELECT CAST(sum(whole) AS BIGINT) FROM number_samples) AS whole_sum
"""


def decimal_exact_sum(spark: SparkSession, root: str) -> DataFrame:
    return nm.decimal_exact_sum(tb.number_samples(spark, root))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return nm.value_histogram(tb.number_samples(spark, root))


VALUE_HISTOGRAM_SQL = """
SELECT CAST(floor(whole / 10) AS INTEGER) AS bucket, count(*) AS n FROM number_samples GROUP BY 1
"""


def sqrt_map(spark: SparkSession, root: str) -> DataFrame:
    return nm.sqrt_map(tb.number_samples(spark, root), "whole")


SQRT_MAP_SQL = "SELECT sqrt(whole) AS square_root FROM number_samples"


def with_sqrt(spark: SparkSession, root: str) -> DataFrame:
    return nm.with_sqrt(tb.number_samples(spark, root), "whole")


WITH_SQRT_SQL = "SELECT whole AS original_number, sqrt(whole) AS square_root FROM number_samples"


def format_sqrt(spark: SparkSession, root: str) -> DataFrame:
    """Formatted roots of all whole numbers (NaN for negative ones; nulls have no line)."""
    rows = tb.number_samples(spark, root).where(F.col("whole").isNotNull())
    return nm.format_sqrt(rows, "whole")


def square_root_report(spark: SparkSession, root: str) -> DataFrame:
    """Render every whole number with its root, write the lines as a text folder and return
    the report; the folder holds exactly the report's lines."""
    report = nm.square_root_report(tb.number_samples(spark, root))
    write_lines(report, fresh_dir(spark, "square-roots"), "line")
    return report


def write_lines_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the formatted roots as text and read the folder back as lines."""
    out = fresh_dir(spark, "lines")
    write_lines(format_sqrt(spark, root), out, "line")
    return text_scan(spark, out)
