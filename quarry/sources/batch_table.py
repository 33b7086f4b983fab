"""A lasting table that is loaded in batches, where loading a batch again replaces it.

Each load writes its rows to a new folder, partitioned as readers want them, and
then publishes which load holds which batch, in one step.  Readers join the rows
with that list, so a load cut off midway changes nothing, and the order and
number of loads do not matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.published import TablePublisher, read_published
from quarry.sources.tables import read_or_empty

_LOADS = T.StructType([T.StructField("batch", T.StringType()), T.StructField("load", T.StringType())])


def load_batches(rows: DataFrame, batches: DataFrame, path: str, *partition_by: str) -> None:
    """Replace what the table at ``path`` holds for ``batches`` by ``rows``.

    ``batches`` is one column of batch names and may name batches without rows,
    which are emptied.  One load may run at a time.
    """
    spark, load = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy(*partition_by).parquet(f"{path}/rows/load={load}")
    new = batches.distinct().toDF("batch").withColumn("load", F.lit(load))
    kept = read_published(spark, f"{path}/loads", _LOADS).join(new, "batch", "left_anti")
    TablePublisher(f"{path}/loads").publish(kept.unionByName(new))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, batch_col: str) -> DataFrame:
    """The rows of every batch as it was loaded last."""
    full = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    rows = read_or_empty(lambda: spark.read.schema(full).parquet(f"{path}/rows"), full, spark)
    loads = read_published(spark, f"{path}/loads", _LOADS).withColumnRenamed("batch", batch_col)
    return rows.join(loads, [batch_col, "load"], "left_semi").select(*schema.names)
