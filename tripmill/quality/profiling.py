"""Data profiling for source files and raw trips."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from tripmill.functions.literals import create_literal_df
from tripmill.model.cleaning import filter_trips_with_file_month
from tripmill.operators.combine import union_all
from tripmill.sources import filesystem
from tripmill.sources.files import SourceFile, read_trip_files

CODE_COLUMNS = ("vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag")


def profile_source(
    spark: SparkSession, source_files: Sequence[SourceFile]
) -> DataFrame:
    """Return the position, type and null count of each column in each source file.

    Each row also includes the file's row count, column count and size in bytes. `has_drift` flags
    schema drift: the column is missing or has a different type in at least one file.
    """
    dfs_by_file = read_trip_files(spark, source_files)
    dtypes_by_column = defaultdict(list)
    for df in dfs_by_file.values():
        for column, dtype in df.dtypes:
            dtypes_by_column[column.lower()].append(dtype)

    metadata_rows = []
    for source_file in source_files:
        file_bytes = filesystem.get_size_in_bytes(spark, source_file.path)
        for column_no, (column, dtype) in enumerate(
            dfs_by_file[source_file.name].dtypes, start=1
        ):
            has_drift = dtypes_by_column[column.lower()] != [dtype] * len(dfs_by_file)
            metadata_rows.append(
                (source_file.name, column, column_no, dtype, file_bytes, has_drift)
            )
    column_schema = {
        "table_name": "string",
        "column_name": "string",
        "column_no": "int",
        "column_type": "string",
    }
    column_metadata = create_literal_df(
        spark,
        metadata_rows,
        column_schema | {"file_bytes": "bigint", "has_drift": "boolean"},
    )

    def count_rows_and_non_nulls(name: str, df: DataFrame) -> DataFrame:
        positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        non_null_counts_sql = ", ".join(
            f"count({column})" for column in positional_df.columns
        )
        return positional_df.agg(
            lit(name).alias("table_name"),
            expr("count(*) AS nb_rows"),
            expr(f"array({non_null_counts_sql}) AS filled"),
        )

    counts = union_all(
        count_rows_and_non_nulls(name, df) for name, df in dfs_by_file.items()
    )
    return column_metadata.join(counts, "table_name").selectExpr(
        *column_schema,
        "nb_rows - element_at(filled, column_no) AS nb_nulls",
        "nb_rows",
        "size(filled) AS nb_columns",
        "file_bytes",
        "has_drift",
    )


def summarize_source_files(raw: DataFrame) -> DataFrame:
    """Return the row count and earliest load timestamp of each loaded file."""
    return raw.groupBy(expr("_source_file AS source_file")).agg(
        expr("count(*) AS nb_rows"), expr("min(_loaded_at) AS first_loaded_at")
    )


def count_code_values(
    raw: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Return value counts for each code column, including nulls, with values cast to string."""
    combination_counts = raw.groupBy(*columns).agg(expr("count(*) AS nb_rows"))
    return (
        combination_counts.selectExpr(
            "nb_rows", *(f"string({name}) AS {name}" for name in columns)
        )
        .unpivot("nb_rows", None, "column_name", "code_value")
        .groupBy("column_name", "code_value")
        .agg(expr("sum(nb_rows) AS nb_rows"))
    )


def profile_anomalies(staged: DataFrame) -> DataFrame:
    """Summarize out-of-month pickups, negative totals and negative durations per file month."""
    annotated = filter_trips_with_file_month(staged).selectExpr(
        "source_file_month",
        "if(trunc(date(pickup_at), 'month') != source_file_month, pickup_at, NULL) AS outside_at",
        "if(total_amount < 0, total_amount, NULL) AS negative_total",
        "dropoff_at < pickup_at AS runs_backwards",
    )
    return annotated.groupBy("source_file_month").agg(
        expr("count(*) AS nb_rows"),
        expr("count(outside_at) AS nb_outside_month"),
        expr("min(outside_at) AS first_outside_at"),
        expr("max(outside_at) AS last_outside_at"),
        expr("count(negative_total) AS nb_negative_totals"),
        expr("min(negative_total) AS min_negative_total"),
        expr("count_if(runs_backwards) AS nb_negative_durations"),
    )


def preview_rows(
    df: DataFrame, columns: Sequence[str], sample_size: int = 5
) -> DataFrame:
    """Return a deterministic, hash-ordered sample of rows from across the table."""
    return df.select(*columns).orderBy(xxhash64(*columns), *columns).limit(sample_size)
