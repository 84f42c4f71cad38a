"""Structured Streaming jobs over the view event stream.

The stream is a folder of Parquet files of view events (``user_id, chapter_id, viewed_at,
received_at``) that keeps receiving new files. Every job checkpoints its progress and state
under the checkpoint folder it is given and runs until it has consumed all files present
at start; running it again resumes where it stopped, without losing or repeating rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, LongType, StructField, StructType, TimestampType

from lectern.functions.time import utc_date, utc_hour_start
from lectern.operators.common import chapters_per_course, course_pairs, course_titles, kept
from lectern.operators.tables import bucket_of
from lectern.operators.viewing import SCORE_BANDS
from lectern.sources.versions import read_parts
from lectern.streaming.sinks import epoch_writer, read_epochs, run_until_caught_up, upsert_writer

VIEW_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("chapter_id", LongType()),
    StructField("viewed_at", TimestampType()),
    StructField("received_at", TimestampType()),
])
VIEW_COLUMNS = VIEW_SCHEMA.names
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def view_stream(spark: SparkSession, source: str, files_per_batch: int = 4) -> DataFrame:
    """The view events arriving in the folder ``source``."""
    return (spark.readStream.schema(VIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def ingest_views(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Append every event once to ``table``, partitioned by ``ingest_date`` (UTC date of
    received_at). Returns the table as read back."""
    stream = view_stream(spark, source).withColumn("ingest_date", utc_date("received_at"))
    run_until_caught_up(stream.writeStream.format("parquet").option("path", table)
                        .partitionBy("ingest_date").outputMode("append"), checkpoint)
    return spark.read.parquet(table).select(*VIEW_COLUMNS, "ingest_date")


def dedup_views(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Pass each distinct event once, dropping replayed deliveries (rows equal in all four
    columns, nulls equal), however late a file lands.

    A replay repeats its original's arrival time. So each micro-batch is compared with the stored
    events of its own span of arrival times alone, which Parquet's statistics find without reading
    the rest of the table; nothing is kept in memory between batches. A micro-batch that is
    repeated after a failure replaces its own earlier output.
    """
    stored_schema = StructType([*VIEW_SCHEMA.fields, StructField("batch_id", LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch.distinct()) as events:
            first, last = events.agg(F.min("received_at"), F.max("received_at")).first()
            arrived = F.col("received_at")
            known = (read_epochs(spark, table, stored_schema)
                     .where((F.col("batch_id") < batch_id) & (arrived.isNull() | arrived.between(F.lit(first), F.lit(last)))))
            same = [events[c].eqNullSafe(known[c]) for c in VIEW_COLUMNS]
            events.join(known, same, "left_anti").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_until_caught_up(view_stream(spark, source).writeStream.foreachBatch(write), checkpoint)
    return read_epochs(spark, table, VIEW_SCHEMA)


def split_late_views(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     lateness_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """Route each event to ``out_dir/on_time`` or ``out_dir/late``.

    An event is late when its view time is unknown or it arrived more than
    ``lateness_seconds`` after it; the decision is per row, not by stream progress.
    Returns ``(on_time, late)`` as read back.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("viewed_at")
    late = F.col("viewed_at").isNull() | (delay > lateness_seconds * 1_000_000)
    writer = epoch_writer({
        f"{out_dir}/on_time": lambda b: b.where(~late),
        f"{out_dir}/late": lambda b: b.where(late),
    })
    run_until_caught_up(view_stream(spark, source).writeStream.foreachBatch(writer), checkpoint)
    return (read_epochs(spark, f"{out_dir}/on_time", VIEW_SCHEMA),
            read_epochs(spark, f"{out_dir}/late", VIEW_SCHEMA))


def course_view_counts(spark: SparkSession, source: str, chapters: DataFrame, table_dir: str,
                       checkpoint: str) -> DataFrame:
    """Running views and distinct viewers per course.

    The table under ``table_dir`` keeps one count per (course, user). Each micro-batch adds its
    own counts, rewriting only the buckets that hold them.
    """
    pairs = course_pairs(chapters)

    def counts(batch: DataFrame) -> DataFrame:
        per_user = (batch.where(F.col("chapter_id").isNotNull()).groupBy("user_id", "chapter_id").agg(F.count(F.lit(1)).alias("views"))
                    .join(pairs, "chapter_id").groupBy("course_id", "user_id").agg(F.sum("views").alias("views")))
        return per_user.select("course_id", "user_id", "views", bucket_of("course_id", "user_id").alias("bucket"))

    writer = upsert_writer(table_dir, "bucket", ["course_id", "user_id"], {"views": F.sum}, counts)
    run_until_caught_up(view_stream(spark, source).writeStream.foreachBatch(writer), checkpoint)
    state = read_parts(spark, table_dir, "bucket", StructType.fromDDL("course_id bigint, user_id bigint, views bigint, bucket int"))
    return state.groupBy("course_id").agg(F.sum("views").alias("views"),
                                          F.count(F.lit(1)).alias("viewers"))


def hourly_chapter_views(spark: SparkSession, source: str, table_dir: str,
                         checkpoint: str) -> DataFrame:
    """Views and distinct viewers per chapter and UTC hour of viewing.

    No event is dropped for lateness: a late event updates its hour whenever it arrives. The table
    under ``table_dir`` keeps one count per chapter, hour and user, by day, so a micro-batch reads
    and rewrites only the days that were watched on in it.
    """
    def counts(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("chapter_id").isNotNull() & F.col("viewed_at").isNotNull())
                .groupBy("chapter_id", utc_hour_start("viewed_at").alias("window_start"), "user_id")
                .agg(F.count(F.lit(1)).alias("views")).withColumn("day", utc_date("window_start")))

    writer = upsert_writer(table_dir, "day", ["chapter_id", "window_start", "user_id"], {"views": F.sum}, counts)
    run_until_caught_up(view_stream(spark, source).writeStream.foreachBatch(writer), checkpoint)
    state = read_parts(spark, table_dir, "day", StructType.fromDDL(
        "chapter_id bigint, window_start timestamp, user_id bigint, views bigint, day date"))
    return state.groupBy("chapter_id", "window_start").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"))


def user_progress(spark: SparkSession, source: str, chapters: DataFrame, table_dir: str,
                  checkpoint: str) -> DataFrame:
    """Keep the progress table, keyed by (user_id, course_id), current from the view stream.

    A row holds the chapters of the course that the user has seen. Each micro-batch adds the
    chapters it saw to the rows of its users, rewriting only the buckets that hold them; a chapter
    seen again changes nothing. Returns the number of chapters seen against those in the course.
    """
    pairs = course_pairs(chapters)

    def seen(batch: DataFrame) -> DataFrame:
        courses = (batch.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
                   .join(pairs, "chapter_id").groupBy("user_id", "course_id").agg(F.collect_set("chapter_id").alias("chapters")))
        return courses.select("user_id", "course_id", "chapters", bucket_of("user_id", "course_id").alias("bucket"))

    def both(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column)))

    writer = upsert_writer(table_dir, "bucket", ["user_id", "course_id"], {"chapters": both}, seen)
    run_until_caught_up(view_stream(spark, source).writeStream.foreachBatch(writer), checkpoint)
    progress = read_parts(spark, table_dir, "bucket", StructType.fromDDL("user_id bigint, course_id bigint, chapters array<bigint>, bucket int"))
    size = F.size("chapters").cast("bigint")
    return progress.join(chapters_per_course(pairs), "course_id").select(
        "user_id", "course_id", size.alias("chapters_seen"), "chapters_in_course",
        (size / F.col("chapters_in_course")).alias("completion"))


def windowed_course_views(spark: SparkSession, source: str, chapters: DataFrame, table: str,
                          checkpoint: str, watermark: str = "2 hours") -> DataFrame:
    """Hourly views per course by view time, emitted once per window when the watermark
    (latest view time seen minus ``watermark``) passes the window's end. Events behind
    the watermark are dropped."""
    counts = (view_stream(spark, source).where(F.col("chapter_id").isNotNull())
              .withWatermark("viewed_at", watermark)
              .join(course_pairs(chapters), "chapter_id")
              .groupBy("course_id", F.window("viewed_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("views"))
              .select("course_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "views"))
    run_until_caught_up(counts.writeStream.format("parquet").option("path", table)
                        .outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def session_windows(spark: SparkSession, source: str, table: str, checkpoint: str,
                    gap: str = "30 minutes", watermark: str = "2 hours") -> DataFrame:
    """Per-user viewing sessions closed by a ``gap`` of inactivity, emitted when the
    watermark passes their end.

    Each task joins its own events into sessions before they are shuffled. So an account that
    never pauses sends a session from every task, not all its events to a single one.
    """
    sessions = (view_stream(spark, source).where(F.col("viewed_at").isNotNull())
                .withWatermark("viewed_at", watermark)
                .groupBy("user_id", F.session_window("viewed_at", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("views"),
                     F.approx_count_distinct("chapter_id").alias("chapters"))
                .select("user_id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "views", "chapters"))
    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        run_until_caught_up(sessions.writeStream.format("parquet").option("path", table)
                            .outputMode("append"), checkpoint)
    finally:
        spark.conf.set(MERGE_FIRST, before)
    return spark.read.parquet(table)


SEEN = StructType([StructField("views", BinaryType())])
SEEN_COLUMNS = ["user_id", "course_id", "chapter_id"]
GROUPS = 1024  # of viewers by course; one checkpoint must keep one number


def _pack(seen: pd.DataFrame) -> bytes:
    """Sorted rows of whole numbers, column by column, which compress to a few bytes a row."""
    return zlib.compress(seen.sort_values(SEEN_COLUMNS).to_numpy("<i8").T.tobytes(), 1)


def _unpack(packed: bytes) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(zlib.decompress(packed), "<i8").reshape(len(SEEN_COLUMNS), -1).T, columns=SEEN_COLUMNS)


def _score_changes(bands: tuple[tuple[float, int], ...]):
    """Follow the chapters seen by a group of viewers; a row comes out only when a course's points change."""
    def points(seen: pd.Series, size: pd.Series) -> np.ndarray:
        return np.max([np.where(seen / size > limit, earned, 0) for limit, earned in bands], axis=0)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = _unpack(state.get[0]) if state.exists else pd.DataFrame(columns=SEEN_COLUMNS, dtype="int64")
        arrived = pd.concat([rows.drop_duplicates(SEEN_COLUMNS) for rows in batches])
        seen = pd.concat([known, arrived[SEEN_COLUMNS]]).drop_duplicates()
        if len(seen) > len(known):
            state.update((_pack(seen),))
        sizes = arrived.drop_duplicates("course_id").set_index("course_id")["chapters_in_course"]
        added = seen[len(known):].groupby(SEEN_COLUMNS[:2]).size()
        before = known.groupby(SEEN_COLUMNS[:2]).size().reindex(added.index, fill_value=0)
        courses = added.index.get_level_values("course_id")
        size = sizes.reindex(courses).to_numpy()
        changes = pd.DataFrame({"course_id": courses, "score": points(before + added, size) - points(before, size),
                                "viewers": (before == 0).to_numpy("int64")}).groupby("course_id", as_index=False).sum()
        yield changes[(changes["score"] != 0) | (changes["viewers"] != 0)]
    return run


def course_view_scores(spark: SparkSession, source: str, chapters: DataFrame, courses: DataFrame, log_dir: str, checkpoint: str,
                       bands: tuple[tuple[float, int], ...] = SCORE_BANDS) -> DataFrame:
    """Keep the course scores current from the view stream.

    The state holds the chapters that each user has seen. When a view takes them into a higher
    completion band of a course, or is their first of it, the change of the course's score and
    viewers goes to ``log_dir``; all other views write nothing. The scores are the sums of the
    changes. Replayed, repeated and late events change nothing. The catalog is taken as given
    when the job starts and must stay the same for one checkpoint.

    Users are followed in groups, each with one state, so that a batch costs by its views and not
    by its users. A group is dealt out by user and course: an account that watches everything is
    spread over all of them.
    """
    pairs = course_pairs(chapters)
    views = (view_stream(spark, source).where("user_id IS NOT NULL AND chapter_id IS NOT NULL").select("user_id", "chapter_id")
             .join(pairs.join(chapters_per_course(pairs), "course_id"), "chapter_id"))
    schema = StructType([StructField(name, LongType()) for name in ("course_id", "score", "viewers")])
    grouped = views.withColumn("viewers", bucket_of("user_id", "course_id", buckets=GROUPS)).groupBy("viewers")
    changes = grouped.applyInPandasWithState(_score_changes(bands), schema, SEEN, "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(epoch_writer({log_dir: lambda b: b.select(*schema.names)})), checkpoint)
    scores = read_epochs(spark, log_dir, schema).groupBy("course_id").agg(F.sum("score").alias("score"), F.sum("viewers").alias("viewers"))
    return scores.join(course_titles(courses), "course_id", "left").select("course_id", "title", "score", "viewers")
