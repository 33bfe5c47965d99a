"""The games table: append-only Parquet written by the stream job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawnstorm.schemas import GAME_SCHEMA


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_games(spark: SparkSession, path: str, schema: T.StructType = GAME_SCHEMA) -> DataFrame:
    """Read the games table with its declared schema, columns in declared order.

    A missing path or an empty folder is "no data": zero rows, same columns.
    A folder written by a streaming file sink is read through its commit log,
    so files of unfinished batches are never seen. A table that cannot be read
    raises Spark's error.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
