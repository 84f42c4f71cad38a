"""Maintained tables: the view log partitioned by date, and a keyed latest-view table merged
batch by batch. Both replace only the parts that a run changes (see ``sources.versions``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.functions.time import utc_date
from lectern.operators.common import stored
from lectern.sources.versions import read_log, read_parts, write_parts

VIEW_COLUMNS = ["user_id", "chapter_id", "viewed_at", "received_at"]
LATEST = "user_id bigint, chapter_id bigint, last_viewed_at timestamp, views bigint"
BUCKETS = 64


def write_views_by_date(views: DataFrame, path: str) -> DataFrame:
    """Write the log partitioned by ``view_date`` (UTC date of viewed_at; rows without a
    view time make the NULL partition) and return the table as read back.

    Dates in ``views`` replace those dates in the table at ``path``, all others stay: a rerun
    leaves the same table, and a corrected day can be written alone.
    """
    dated = views.select(*VIEW_COLUMNS, utc_date("viewed_at").alias("view_date"))
    write_parts(dated, path, "view_date")
    return read_parts(views.sparkSession, path, "view_date", dated.schema)


def bucket_of(*keys: str, buckets: int = BUCKETS) -> Column:
    """The bucket that a key is dealt to; one table must keep one number of buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def upsert(changed: DataFrame, table_dir: str, part: str, keys: list[str], combine: dict[str, Callable[[str], Column]],
           notes: DataFrame | None = None) -> None:
    """Merge ``changed`` into the keyed table under ``table_dir``, reading and rewriting only the
    parts (values of the column ``part``, which follows from the keys and is never null) that it
    has rows for.

    ``changed`` holds one row per key. ``combine`` names the other columns and how the old and the
    new value of one key become one of the same type, such as ``{"views": F.sum}`` for a bigint. ``changed`` is read twice, so it
    should be stored or persisted. ``notes`` enter the table's log together with the merge.
    """
    current = read_parts(changed.sparkSession, table_dir, part, changed.schema).join(changed.select(part).distinct(), part, "left_semi")
    merged = current.unionByName(changed).groupBy(part, *[k for k in keys if k != part]).agg(*[merge(c).alias(c) for c, merge in combine.items()])
    # A part's rows come together before the write, or every task would write a file for every part.
    write_parts(merged.select(*changed.columns).hint("rebalance", part), table_dir, part, notes)


def merge_latest_views(views: DataFrame, table_dir: str, batch_col: str = "batch") -> DataFrame:
    """Merge view batches into the (user_id, chapter_id) table under ``table_dir``.

    ``views`` carries a ``batch_col`` naming each row's batch. Batches already entered in the
    table's log are skipped, so re-merging changes nothing. The merged table holds, per key,
    ``last_viewed_at`` (greatest non-null view time) and ``views`` (rows merged). Rows without
    a chapter are skipped. Several new batches merge in one step; since the merge keeps a
    maximum and a sum, the result equals merging them one at a time in order. Keys are dealt
    over buckets, and only buckets with a changed key are read and written again. Returns the
    current table.
    """
    spark = views.sparkSession
    schema = StructType.fromDDL(f"{LATEST}, bucket int")
    log = read_log(spark, table_dir)
    fresh = views
    if log is not None:
        applied = log.where("NOT is_part").select(F.col("batch").alias("_old")).distinct()
        fresh = views.join(applied, F.col(batch_col).eqNullSafe(F.col("_old")), "left_anti")
    # Fixed before the merge: a batch that arrives meanwhile waits for the next one.
    new_batches = stored(fresh.select(F.col(batch_col).alias("batch")).distinct(), "new-batches")
    if not new_batches.isEmpty():
        fresh = fresh.join(new_batches.withColumnRenamed("batch", "_new"), F.col(batch_col).eqNullSafe(F.col("_new")), "left_semi")
        bucket = bucket_of("user_id", "chapter_id").alias("bucket")
        changed = stored(fresh.where(F.col("chapter_id").isNotNull()).groupBy("user_id", "chapter_id", bucket)
                         .agg(F.max("viewed_at").alias("last_viewed_at"), F.count("*").alias("views")), "changed-views")
        upsert(changed.select(*schema.names), table_dir, "bucket", ["user_id", "chapter_id"], {"last_viewed_at": F.max, "views": F.sum}, new_batches)
    return read_parts(spark, table_dir, "bucket", schema).drop("bucket")
