"""Declared schemas of the input tables and a reader that applies them.

Every scan passes an explicit schema, so a file whose columns drift fails at
read time instead of silently changing a job's types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
COUNT_LINES = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("line", T.StringType()),
])
ADDRESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line", T.StringType()),
])
RECORD_LINES = ADDRESS_LINES
POINT_LINES = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("line", T.StringType()),
])
START_CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
])
LABELLED_TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("text", T.StringType()),
])
FEED_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
SENTENCE_POOL = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "count_lines": COUNT_LINES,
    "address_lines": ADDRESS_LINES,
    "record_lines": RECORD_LINES,
    "point_lines": POINT_LINES,
    "start_centroids": START_CENTROIDS,
    "labelled_texts": LABELLED_TEXTS,
    "feed_events": FEED_EVENTS,
    "sentence_pool": SENTENCE_POOL,
}


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_or_empty(read: Callable[[], DataFrame], schema: T.StructType, spark: SparkSession) -> DataFrame:
    """The table that ``read`` opens, or an empty one if its path does not exist yet; other errors pass."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
