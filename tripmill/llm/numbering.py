"""Assign row numbers within each group without shuffling a whole group to a single task.

Rows have a `group` and a `draw`, a uniformly distributed long used as the sort key. Its high bits
split each group into buckets (`lane`). Buckets are counted first, then numbered independently.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright

from tripmill.session import materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the bucket id as `lane`. The bucket count affects the query plan, but not row numbers."""
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    # Match the nullable type of the materialized offsets so the join and window share one shuffle.
    group = col("group").cast(df.schema["group"].dataType.simpleString())
    return df.withColumns(
        {"group": group, "lane": shiftright("draw", 64 - bucket_bits)}
    )


def compute_bucket_offsets(df: DataFrame) -> DataFrame:
    """Return the row count (`members`) and in-group offset (`before`) per `group` and `lane`."""
    running_total = F.sum("members").over(Window.partitionBy("group").orderBy("lane"))
    bucket_counts = df.groupBy("group", "lane").agg(count("*").alias("members"))
    return materialize(
        bucket_counts.withColumn("before", running_total - col("members"))
    )


def with_row_number(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join `df` to its `compute_bucket_offsets` rows and add a zero-based `position` per group."""
    rank = row_number().over(Window.partitionBy("group", "lane").orderBy("draw"))
    return df.join(offsets, ["group", "lane"]).withColumn(
        "position", col("before") + rank - 1
    )
