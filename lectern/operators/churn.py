"""Which learners are about to stay away.

The past is the teacher: the sittings before earlier dates are set against whether the user
came back in the thirty days that followed, and a logistic regression learned from several
such dates scores today's learners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.common import stored

SPAN = 30  # days looked back for activity and ahead for a return
DATES = 4  # earlier dates that the model learns from, SPAN days apart
DAY = 86_400_000_000


def habits(sittings: DataFrame, last_date: Column, dates: int) -> DataFrame:
    """One row per user and date on which they were active: dates are ``last_date`` (age 0) and
    ``dates`` earlier ones, SPAN days apart; ``away`` says whether they had no sitting in the
    SPAN days after it. Nothing after ``last_date`` is read."""
    micros = F.unix_micros("started_at")
    rows = sittings.distinct().where(micros <= last_date).select(
        "user_id", "started_at", F.explode(F.sequence(F.lit(0), F.lit(dates))).alias("age"), ((last_date - micros) / DAY).alias("days"))
    ago = F.col("days") - F.col("age") * SPAN  # days before the row's own date; negative after it
    past = ago >= 0

    def recent(days: float) -> Column:
        return F.count_if(past & (ago < days))

    found = rows.where(ago >= -SPAN).groupBy("user_id", "age").agg(
        F.max(F.when(past, F.col("started_at"))).alias("last_sitting"), F.min(F.when(past, ago)).alias("since"),
        F.max(F.when(past, ago)).alias("tenure"), F.count_if(past).alias("sittings"), recent(7).alias("week"), recent(SPAN).alias("month"),
        F.count_distinct(F.when(past & (ago < SPAN), F.floor(ago))).alias("active_days"), (F.count_if(~past) == 0).cast("int").alias("away"))
    return found.where(F.col("since") < SPAN)


def signs(found: DataFrame) -> DataFrame:
    """``found`` with its vector of features."""
    pause = (F.col("tenure") - F.col("since")) / F.greatest(F.col("sittings") - 1, F.lit(1))  # the usual one between sittings
    columns = {"f_since": F.log1p("since"), "f_late": F.col("since") / SPAN, "f_pause": F.log1p(pause),
               "f_overdue": F.log1p(F.col("since") / (pause + 0.5)), "f_week": F.log1p("week"), "f_month": F.log1p("month"),
               "f_days": F.log1p("active_days"), "f_tenure": F.log1p("tenure"), "f_single": (F.col("sittings") == 1).cast("double")}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(found.withColumns(columns))


def churn_risk(sittings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """(user_id, last_sitting, risk) of every user with a sitting in the 30 days up to ``as_of``
    (by default the latest sitting): the probability that they have none in the 30 days after it.

    Sittings after ``as_of`` change nothing. Repeated rows count once. Without any earlier date to
    learn from, every risk is 0.5; where all came back or all stayed away, it is that share.
    """
    newest = F.unix_micros(F.lit(as_of)) if as_of else F.lit(sittings.select(F.max(F.unix_micros("started_at"))).first()[0])
    rows = signs(stored(habits(sittings, newest, DATES), "habits")).select("user_id", "age", "last_sitting", "away", "features")
    learned, today = rows.where("age > 0"), rows.where("age = 0")
    seen = learned.agg(F.count("*").alias("n"), F.avg("away").alias("away")).first()
    if not seen.n or seen.away in (0, 1):
        return today.select("user_id", "last_sitting", F.lit(seen.away if seen.n else 0.5).alias("risk"))
    model = LogisticRegression(labelCol="away", regParam=0.001, maxIter=50).fit(learned)
    return model.transform(today).select("user_id", "last_sitting", vector_to_array("probability")[1].alias("risk"))
