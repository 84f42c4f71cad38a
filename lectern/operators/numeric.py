"""Numeric summaries of the sample table: totals, counts, square roots and profiles.

All of them are single-pass aggregations or narrow projections: partial aggregates are
combined inside each task, and only one row per task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.numbers import java_double_text


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sqrt_map(df: DataFrame, col: str = "value") -> DataFrame:
    """Each number replaced by its square root (NaN for negatives, NULL for NULL)."""
    return df.select(F.sqrt(_c(col).cast("double")).alias("square_root"))


def with_sqrt(df: DataFrame, col: str = "value") -> DataFrame:
    """Each integer with its square root, as (original_number, square_root)."""
    return df.select(_c(col).alias("original_number"),
                     F.sqrt(_c(col).cast("double")).alias("square_root"))


# Text of a square-root line: the number, then its root in Java's double text.
SQRT_LINE_FORMAT = "Square root for %s is %s"


def sqrt_line(number: Column, root: Column) -> Column:
    """``Square root for <n> is <root>`` with the root in Java's double text."""
    return F.when(number.isNotNull(),
                  F.format_string(SQRT_LINE_FORMAT, number.cast("string"), java_double_text(root)))


def format_sqrt(df: DataFrame, col: str = "value") -> DataFrame:
    """Each number rendered as ``Square root for <n> is <root>``."""
    return df.select(sqrt_line(_c(col), F.sqrt(_c(col).cast("double"))).alias("line"))


def square_root_report(samples: DataFrame) -> DataFrame:
    """(num_id, whole, root, line) for every sample with a whole number."""
    rows = samples.where(F.col("whole").isNotNull())
    root = F.sqrt(F.col("whole").cast("double"))
    return rows.select("num_id", "whole", root.alias("root"),
                       sqrt_line(F.col("whole"), root).alias("line"))


def sum_reduce(df: DataFrame, col: str = "value", scale: int | None = None) -> DataFrame:
    """Sum of a numeric column as one ``total`` row (NULL for no values).

    With ``scale``, values are added exactly as ``DECIMAL(38, scale)`` and cast back, which
    makes the result independent of the order of addition; non-finite values then raise,
    since a decimal cannot hold them.
    """
    c = _c(col)
    if scale is None:
        return df.agg(F.sum(c.cast("double")).alias("total"))
    finite = F.when(F.isnan(c) | (F.abs(c) == float("inf")),
                    F.raise_error(F.lit("non-finite value in an exact sum")).cast("double")) \
        .otherwise(c)
    return df.agg(F.sum(finite.cast(f"decimal(38,{scale})")).cast("double").alias("total"))


def count_rows(df: DataFrame) -> DataFrame:
    """Number of rows as one ``n`` row (0 for no rows, never wrapping)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def numeric_totals(samples: DataFrame) -> DataFrame:
    """Floating total of ``real_value`` (IEEE rules) and the row count."""
    return samples.agg(F.sum("real_value").alias("total"), F.count(F.lit(1)).alias("n"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def numeric_profile(samples: DataFrame) -> DataFrame:
    """One-row profile: NULL / NaN / infinite counts, extremes and mean of the finite reals,
    and NULL count, extremes and exact 64-bit sum of the whole numbers."""
    r, w = F.col("real_value"), F.col("whole")
    finite = F.when(_finite(r), r + F.lit(0.0))
    return samples.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("real_nulls"),
        F.count_if(F.isnan(r)).alias("real_nans"),
        F.count_if(F.abs(r) == float("inf")).alias("real_infinite"),
        F.min(finite).alias("real_min"),
        F.max(finite).alias("real_max"),
        F.avg(finite).alias("real_mean"),
        F.count_if(w.isNull()).alias("whole_nulls"),
        F.min(w).alias("whole_min"),
        F.max(w).alias("whole_max"),
        F.sum(w.cast("bigint")).alias("whole_sum"))


# Values at or above this magnitude are outside the exact six-decimal total.
EXACT_SUM_LIMIT = 1e15


def decimal_exact_sum(samples: DataFrame, col: str = "real_value", scale: int = 6) -> DataFrame:
    """Exact, order-independent total of the finite reals rounded half away from zero.

    A value qualifies when it is finite and below 10^15 in magnitude; it is taken at its
    shortest decimal form, rounded to ``scale`` decimals and added as DECIMAL(38, scale).
    ``skipped`` counts the non-NULL values that did not qualify.
    """
    c = F.col(col)
    ok = _finite(c) & (F.abs(c) < EXACT_SUM_LIMIT)
    exact = F.when(ok, c).cast(f"decimal(38,{scale})")
    return samples.agg(
        F.sum(exact).cast(f"decimal(38,{scale})").alias("total"),
        F.count_if(ok).alias("summed"),
        F.count_if(c.isNotNull() & ~ok).alias("skipped"))


def value_histogram(samples: DataFrame, col: str = "whole", width: int = 10) -> DataFrame:
    """Row counts per bucket ``floor(value / width)``; NULL values form a NULL bucket."""
    bucket = F.floor(F.col(col).cast("double") / width).cast("int")
    return samples.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
