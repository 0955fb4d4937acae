"""Row-level streaming jobs: raw ingestion, validation and data quality monitoring."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tripmill import schemas
from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.model.cleaning import (
    VALID,
    first_violated_rule,
    flag_trips,
    build_rejection_rules,
)
from tripmill.model.staging import stage_trips
from tripmill.operators.dedup import dedup_keep_first
from tripmill.quality.gates import with_rejection_rate_check
from tripmill.session import materialize, run_concurrently, scratch_space
from tripmill.sources import filesystem
from tripmill.sources.tables import Table
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.arrivals import start

NO_FILE_MONTH = "no_file_month"
ARRIVAL_DAY = "arrival_date"
WINDOW_MONTH = "window_month"

_VALIDATED_SCHEMA = schemas.STAGED_TRIPS | {
    "status": "string",
    "batch_id": "bigint",
    ARRIVAL_DAY: "date",
}
ACCEPTED = Table(
    "intermediate",
    "accepted",
    "Streamed rows that break no rule",
    _VALIDATED_SCHEMA,
    ARRIVAL_DAY,
)
QUARANTINE = Table(
    "intermediate",
    "quarantine",
    "Streamed rows held back, with the reason",
    _VALIDATED_SCHEMA,
    ARRIVAL_DAY,
)
REJECTION_ALERTS = Table(
    "marts",
    "rejection_alerts",
    "The rejection rate of each vendor over sliding windows",
    {
        "vendor_key": "bigint",
        "window_start": "timestamp_ntz",
        "nb_rows": "bigint",
        "nb_rejected": "bigint",
        "rejected_pct": "double",
        "is_alert": "boolean",
        WINDOW_MONTH: "date",
    },
    WINDOW_MONTH,
)


def streamed_raw_path(warehouse: Warehouse) -> str:
    """Return the output path of `load_raw`. A monthly run can use it as its raw archive."""
    return f"{warehouse.root}/raw/streamed_trips"


def read_streamed_raw(warehouse: Warehouse) -> DataFrame:
    """Read the rows that `load_raw` has committed."""
    spark = warehouse.spark
    path = streamed_raw_path(warehouse)
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schemas.to_ddl(schemas.RAW_TRIPS)).parquet(*paths)


def load_raw(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append incoming rows unchanged. The file sink's commit log ensures exactly-once writes."""
    writer = raw.writeStream.format("parquet").option(
        "path", streamed_raw_path(warehouse)
    )
    return start(writer, warehouse, "load_raw", interval)


def flag_and_quarantine(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Write valid rows to `ACCEPTED` and invalid rows, with their status, to `QUARANTINE`.

    Both are partitioned by UTC arrival date. A retried batch keeps its ID and timestamp, which are
    used to overwrite the output of the earlier attempt, so each row is stored exactly once.
    """
    rules = {
        NO_FILE_MONTH: "source_file_month IS NULL",
        **build_rejection_rules(settings),
    }
    status = coalesce(first_violated_rule(rules), lit(VALID))
    today_utc = expr(
        "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))"
    )
    validated_df = stage_trips(raw).withColumns(
        {"status": status, ARRIVAL_DAY: today_utc}
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (first_row := batch.select(ARRIVAL_DAY).first()) is None:
            return
        write_to_table = partial(
            _write_batch_idempotently, warehouse, first_row[ARRIVAL_DAY], batch_id
        )
        is_valid = col("status") == VALID
        run_concurrently(
            batch.sparkSession,
            partial(write_to_table, ACCEPTED, batch.filter(is_valid)),
            partial(write_to_table, QUARANTINE, batch.filter(~is_valid)),
        )

    return start(
        validated_df.writeStream.foreachBatch(write_batch),
        warehouse,
        "flag_and_quarantine",
        interval,
    )


def _write_batch_idempotently(
    warehouse: Warehouse, day: date, batch_id: int, table: Table, batch: DataFrame
) -> None:
    """Append a batch, or rewrite its day partition if that already has rows with this batch ID."""
    incoming_df = batch.withColumn("batch_id", lit(batch_id))
    existing_df = warehouse.read(table, [day])
    is_current_batch = col("batch_id") == batch_id
    if existing_df.filter(is_current_batch).isEmpty():
        warehouse.append(table, incoming_df)
    else:
        warehouse.rewrite_partitions(
            table, existing_df.filter(~is_current_batch).unionByName(incoming_df)
        )


def watch_rejections(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain `REJECTION_ALERTS`, flagging windows that would fail the monthly quality gate.

    The state is two counts per vendor and window, regardless of the number of trips. A batch
    rewrites only the month partitions that contain an updated window.
    """
    counts_df = (
        flag_trips(stage_trips(raw), settings)
        .groupBy("vendor_key", F.window("pickup_at", window, slide))
        .agg(
            expr("count(*) AS nb_rows"), expr("count(rejection_reason) AS nb_rejected")
        )
    )
    alerts_df = with_rejection_rate_check(
        counts_df, settings.max_rejected_pct
    ).selectExpr(
        "*",
        "window.start AS window_start",
        "NOT passed AS is_alert",
        f"trunc(date(window.start), 'month') AS {WINDOW_MONTH}",
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with scratch_space():
            updates_df = materialize(
                batch.select(*REJECTION_ALERTS.schema), reader=warehouse.spark
            )
            if months := [
                month
                for (month,) in updates_df.select(WINDOW_MONTH).distinct().collect()
            ]:
                existing_df = warehouse.read(REJECTION_ALERTS, months).selectExpr(
                    "*", "1 AS age"
                )
                combined_df = existing_df.union(updates_df.selectExpr("*", "0"))
                latest_df = dedup_keep_first(
                    combined_df, ["window_start", "vendor_key"], ["age"]
                )
                warehouse.rewrite_partitions(REJECTION_ALERTS, latest_df)

    writer = alerts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, warehouse, "watch_rejections", interval)
