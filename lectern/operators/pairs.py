"""Pair co-occurrence: in how many groups two items appear together.

A self-join on the group lists the pairs, and Spark adds them up inside the same stage
before anything is shuffled. Adaptive execution splits the join partition of a group that
holds most items (an automated account that touched every course).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """``(item_a, item_b, together)`` for item pairs ``item_a < item_b`` that share a group.

    ``together`` is the number of distinct groups holding both items. Items must be
    integers; null groups and items are left out.
    """
    members = (df.select(F.col(group_col).alias("_g"), F.col(item_col).cast("bigint").alias("item_a"))
               .where(F.col("_g").isNotNull() & F.col("item_a").isNotNull()).distinct())
    pairs = members.join(members.withColumnRenamed("item_a", "item_b"), "_g").where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
