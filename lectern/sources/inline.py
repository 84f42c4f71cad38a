"""Tables made from rows held by the caller.

Rows go through Arrow in batches rather than one pickled object at a time. The result is
a bag: duplicates, NULLs, NaN, infinities and ``-0.0`` are kept as given, and no order is
promised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NUMERIC = {"double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType()}


def values_source(spark: SparkSession, values: Iterable, dtype: str = "double",
                  name: str = "value") -> DataFrame:
    """A one-column table of ``values`` typed ``dtype`` (``double``, ``int`` or ``bigint``)."""
    spark_type = _NUMERIC[dtype]
    schema = T.StructType([T.StructField(name, spark_type, True)])
    arrow_type = {"double": pa.float64(), "int": pa.int32(), "bigint": pa.int64()}[dtype]
    # Built from Python objects (not pandas) so that NULL and NaN stay distinct.
    table = pa.table({name: pa.array(list(values), type=arrow_type)})
    return spark.createDataFrame(table, schema=schema)


def pairs_source(spark: SparkSession, pairs: Iterable[Sequence],
                 schema: str | T.StructType = "user_id bigint, chapter_id bigint") -> DataFrame:
    """A two-column keyed table of ``pairs``; repeated pairs stay repeated rows."""
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    rows = list(pairs)
    arrays = {}
    for i, field in enumerate(struct.fields):
        arrow_type = {"LongType": pa.int64(), "IntegerType": pa.int32(),
                      "StringType": pa.string(), "DoubleType": pa.float64()}[
            type(field.dataType).__name__]
        arrays[field.name] = pa.array([r[i] for r in rows], type=arrow_type)
    return spark.createDataFrame(pa.table(arrays), schema=struct)
