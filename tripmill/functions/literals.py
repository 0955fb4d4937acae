"""Helpers that convert Python values to Spark literals, filters and small DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmill.schemas import Schema, to_ddl


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. `F.lit` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")


def isin_dates(column: str, dates: Iterable[date]) -> Column:
    """Test whether `column` is in `dates`. Like `isin`, but fast to plan for a thousand dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, with a known size and no Python workers."""
    records = list(rows)
    columns = {
        name: [record[index] for record in records] for index, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
