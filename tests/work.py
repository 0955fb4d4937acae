"""Helpers for collecting stage metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tests.trips import make_raw_df, trip


@dataclass
class StageMetrics:
    """Total shuffle write bytes and the highest peak execution memory of any output stage."""

    shuffled_bytes: int = 0
    writer_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield `StageMetrics` for the stages run inside the block, populated on exit."""
    sc, metrics = spark.sparkContext, StageMetrics()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(group_id)
        return sc.statusTracker().getJobInfo(job_id).stageIds[0]

    start_id = run_marker_stage()
    yield metrics
    for stage_id in filter(
        sc.statusTracker().getStageInfo, range(start_id, run_marker_stage())
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.outputRecords():
            metrics.writer_memory = max(
                metrics.writer_memory, stage.peakExecutionMemory()
            )


def generate_distinct_trips(spark: SparkSession, num_trips: int) -> DataFrame:
    """Generate distinct valid raw trips for one day, with hashed amounts that compress poorly."""
    columns = "fare_amount extra mta_tax tip_amount tolls_amount total_amount airport_fee".split()
    exprs = {
        name: expr(f"1 + pmod(xxhash64(id, '{name}'), 999983) / 1e4")
        for name in columns
    }
    ids = spark.range(num_trips, numPartitions=1)
    return (
        ids.crossJoin(broadcast(make_raw_df(spark, [trip()])))
        .withColumns(exprs)
        .drop("id")
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by a single shuffle of `df`."""
    with measured(df.sparkSession) as metrics:
        df.repartition(2).write.format("noop").mode("overwrite").save()
    return metrics.shuffled_bytes
