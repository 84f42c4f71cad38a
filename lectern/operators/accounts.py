"""What follows from the users' accounts: paying course authors, and erasing closed accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.time import utc_date
from lectern.operators.common import stored
from lectern.operators.sittings import watched

FEES = {"monthly": 20.0, "yearly": 15.0}


def course_royalties(sittings: DataFrame, users: DataFrame, fees: dict[str, float] = FEES) -> DataFrame:
    """(month, course_id, payout, payers, minutes): each subscriber's monthly fee, split over the
    courses that they watched in the month in proportion to their minutes.

    Plans that ``fees`` doesn't name pay nothing. Sittings are added up by user, month and course
    before anything else, so a busy account adds no more rows than it has courses.
    """
    fee = sum((F.when(F.col("plan") == plan, F.lit(float(price))).otherwise(0.0) for plan, price in fees.items()), F.lit(0.0))
    payers = users.select("user_id", fee.alias("fee")).where("fee > 0")
    month = F.trunc(utc_date("started_at"), "month").alias("month")
    parts = (watched(sittings).where("course_id IS NOT NULL").groupBy("user_id", month, "course_id")
             .agg(F.sum("minutes").alias("minutes")).join(payers, "user_id"))
    share = F.col("minutes") / F.sum("minutes").over(Window.partitionBy("user_id", "month"))
    return (parts.withColumn("payout", F.col("fee") * share).groupBy("month", "course_id")
            .agg(F.sum("payout").alias("payout"), F.count("*").alias("payers"), F.sum("minutes").alias("minutes")))


def first_number(line: str) -> Column:
    """The first run of ASCII digits in a raw line, as written; '' if there is none."""
    return F.regexp_extract(line, "([0-9]+)", 1)


def erase_accounts(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a copy of each of ``tables`` without the rows of closed accounts, and count them.

    ``tables`` has ``users``, whose rows with a ``closed_at`` are the closed accounts, and any
    others; their rows belong to the account in ``user_id`` or, without such a column, to the one
    whose number comes first in ``line``, however malformed the line is. Copies go to
    ``out_dir/<name>``, sources stay as they are. Returns (table_name, erased, kept); the erased
    rows are counted in the source and the kept ones in the copy, so that their sum proves that
    no row got lost.
    """
    users = tables["users"]
    spark = users.sparkSession
    closed = stored(users.where("closed_at IS NOT NULL").select(F.col("user_id").cast("string").alias("account")).distinct(), "closed-accounts")
    counts = []
    for name, table in tables.items():
        owner = F.col("user_id").cast("string") if "user_id" in table.columns else first_number("line")
        table.join(closed, owner == closed["account"], "left_anti").write.parquet(f"{out_dir}/{name}")
        gone = table.select(owner.alias("owner")).join(closed, F.col("owner") == closed["account"], "left_semi")
        counts.append(gone.agg(F.lit(name).alias("table_name"), F.count("*").alias("erased"))
                      .join(spark.read.parquet(f"{out_dir}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("kept")), "table_name"))
    result = counts[0]
    for other in counts[1:]:
        result = result.union(other)
    return result
