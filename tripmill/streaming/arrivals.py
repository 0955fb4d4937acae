"""Read incoming files as a stream, start streaming queries, and replay stored rows through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmill.schemas import RAW_TRIPS, TRIP_FILE, to_ddl
from tripmill.session import (
    create_scratch_path,
    configure_shuffle_partitions,
    configure_concurrent_writers,
)
from tripmill.sources import filesystem
from tripmill.sources.warehouse import COMPRESSION, Warehouse

# Lineage column -> (sentinel read when a file lacks the column, expression that replaces it).
_LINEAGE_FALLBACKS = {
    "_source_file": ("'/'", "url_decode(replace(_metadata.file_name, '+', '%2B'))"),
    "_loaded_at": (
        "TIMESTAMP_NTZ '1700-01-01 00:00:00'",
        "TIMESTAMP_NTZ '1970-01-01'"
        " + unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND",
    ),
}


def read_raw_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files with the raw trip schema from `input_dir` and its subdirectories.

    If a file lacks the lineage columns, they default to its name and modification time. If it has
    them, their values are preserved, including nulls.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        # By default Spark ignores files over a week older than the newest file it has seen.
        "maxFileAge": "36500d",
    }
    schema = StructType.fromDDL(to_ddl(RAW_TRIPS))
    for name, (sentinel, _) in _LINEAGE_FALLBACKS.items():
        schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
    configure_shuffle_partitions(spark, input_dir)
    stream_df = spark.readStream.schema(schema).options(**options).parquet(input_dir)
    lineage_exprs = (
        f"if({name} = {sentinel}, {fallback_expr}, {name}) AS {name}"
        for name, (sentinel, fallback_expr) in _LINEAGE_FALLBACKS.items()
    )
    return stream_df.selectExpr(*TRIP_FILE, *lineage_exprs)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query for `job_name`, resuming from its checkpoint in the warehouse.

    The query triggers every `interval`, such as `"5 minutes"`. Without an interval it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{warehouse.root}/stream_progress/{job_name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def replay(
    raw_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int,
) -> None:
    """Replay all of `raw_df`, unchanged, through a streaming query, restarting it per delivery.

    Rows are hash-partitioned into deliveries, so each one contains late data for every day and
    duplicate trips arrive out of order: the worst case that a job must handle.
    """
    spark = raw_df.sparkSession
    replay_dir = create_scratch_path(spark, "replay")
    deliveries_df = raw_df.withColumn(
        "delivery", pmod(xxhash64(*RAW_TRIPS), lit(deliveries))
    )
    configure_concurrent_writers(spark)
    deliveries_df.write.partitionBy("delivery").parquet(
        f"{replay_dir}/waiting", compression=COMPRESSION
    )
    for delivery in range(deliveries):
        pending_dir = f"{replay_dir}/waiting/delivery={delivery}"
        if filesystem.exists(spark, pending_dir):
            filesystem.move(spark, pending_dir, f"{replay_dir}/arrived/{delivery}")
            start_query(
                read_raw_stream(spark, f"{replay_dir}/arrived")
            ).awaitTermination()
