"""Tables that are replaced part by part.

A part is one value of a partition column. Each write adds its parts under a version of its
own and then enters them in the table's log; readers take the newest version of every part. A
run therefore replaces exactly the parts that it writes, other parts' files stay untouched, a
reader never sees half a write, and a write that was cut off leaves only unlisted files.
Nothing is deleted here; files of replaced versions can be removed by whoever owns the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.utils import AnalysisException


def read_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The parts and notes entered so far; None before the first write."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(f"{table_dir}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_parts(df: DataFrame, table_dir: str, part: str, notes: DataFrame | None = None) -> None:
    """Replace the parts of the table that ``df`` has rows for. ``notes`` (any columns) enter the
    log in the same step, so they hold if and only if the write does."""
    spark = df.sparkSession
    log = read_log(spark, table_dir)
    last = log.agg(F.max("version")).first()[0] if log is not None else None
    version = f"v{int(last[1:9]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/data/version={version}"
    df.write.partitionBy(part).parquet(target)
    entries = spark.read.schema(df.schema).parquet(target).select(part).distinct().withColumn("is_part", F.lit(True))
    if notes is not None:
        entries = entries.unionByName(notes.withColumn("is_part", F.lit(False)), allowMissingColumns=True)
    entries.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


def read_parts(spark: SparkSession, table_dir: str, part: str, schema: StructType) -> DataFrame:
    """The newest version of every part; empty before the first write.

    Only folders of versions that are still the newest of some part are listed, so reading a table
    costs the same however often its parts were replaced.
    """
    log = read_log(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.where("is_part").groupBy(F.col(part).alias("_part")).agg(F.max("version").alias("_version"))
    versions = [row[0] for row in newest.select("_version").distinct().collect()]  # at most one for each part
    if not versions:
        return spark.createDataFrame([], schema)
    data = (spark.read.schema(StructType([*schema.fields]).add("version", StringType())).option("basePath", f"{table_dir}/data")
            .parquet(*[f"{table_dir}/data/version={version}" for version in versions]))
    return data.join(newest, (data["version"] == newest["_version"]) & data[part].eqNullSafe(newest["_part"])).select(*schema.names)
