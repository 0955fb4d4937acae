"""Conform a file's columns to a raw schema and find the values that cannot be cast."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
)

from tripmill.schemas import Schema

# Valid numeric strings: ASCII digits with an optional sign and optional surrounding spaces.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


@dataclass(frozen=True)
class _ColumnCast:
    """A SQL expression that casts `source`. If `can_fail` is set, invalid values become null."""

    source: str
    converted: str
    can_fail: bool = False


def _build_cast(
    source: str, from_type: DataType, to_type: str, round_text: bool
) -> _ColumnCast:
    is_lossless = (
        to_type in (from_type.simpleString(), "string")
        or isinstance(from_type, NullType)
        or (to_type == "bigint" and isinstance(from_type, IntegralType))
        or (to_type == "double" and isinstance(from_type, NumericType))
    )
    if is_lossless:
        return _ColumnCast(source, f"CAST({source} AS {to_type})")
    if to_type == "timestamp_ntz" and isinstance(from_type, TimestampType):
        # Writers without a timezone-naive timestamp type store local times as if they were UTC.
        since_epoch = f"unix_micros({source}) * INTERVAL '0.000001' SECOND"
        return _ColumnCast(source, f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")

    if to_type == "bigint" and isinstance(from_type, FractionalType):
        cast_sql = f"try_cast(round({source}) AS BIGINT)"
    elif to_type == "bigint" and isinstance(from_type, StringType):
        pattern = NUMBER_PATTERN if round_text else INTEGER_PATTERN
        bigint_sql = f"try_cast(try_cast({source} AS DECIMAL(38, 0)) AS BIGINT)"
        cast_sql = f"if({source} RLIKE r'{pattern}', {bigint_sql}, NULL)"
    elif to_type == "double" and isinstance(from_type, StringType):
        cast_sql = (
            f"if({source} RLIKE r'{NUMBER_PATTERN}', CAST({source} AS DOUBLE), NULL)"
        )
    elif to_type == "timestamp_ntz" and isinstance(from_type, (StringType, DateType)):
        cast_sql = f"try_cast({source} AS TIMESTAMP_NTZ)"
    else:
        cast_sql = f"CAST(NULL AS {to_type})"
    return _ColumnCast(source, cast_sql, can_fail=True)


def _build_casts(
    df: DataFrame, schema: Schema, round_text: bool
) -> dict[str, _ColumnCast]:
    fields = {field.name.lower(): field for field in df.schema}
    return {
        name: (
            _build_cast(
                f"`{fields[name].name}`", fields[name].dataType, to_type, round_text
            )
            if name in fields
            else _ColumnCast("NULL", f"CAST(NULL AS {to_type})")
        )
        for name, to_type in schema.items()
    }


def conform_schema(df: DataFrame, schema: Schema, round_text: bool = True) -> DataFrame:
    """Return `df` with exactly the columns and types of `schema`.

    Columns are matched by name, ignoring case and order. Missing columns are null and extra ones
    are dropped. Fractional values cast to an integer type are rounded half away from zero; strings
    are rounded only if `round_text` is set. Any value that cannot be cast fails the job.
    """

    def strict_cast_sql(name: str, cast: _ColumnCast) -> str:
        if not cast.can_fail:
            return cast.converted
        error_sql = (
            f"raise_error('bad value in {name}: ' || CAST({cast.source} AS STRING))"
        )
        return (
            f"coalesce({cast.converted}, if({cast.source} IS NULL, NULL, {error_sql}))"
        )

    casts = _build_casts(df, schema, round_text).items()
    return df.selectExpr(
        *(f"{strict_cast_sql(name, cast)} AS {name}" for name, cast in casts)
    )


def find_invalid_values(
    df: DataFrame, schema: Schema, round_text: bool = True
) -> Column:
    """Return an array column of the `(column_name, bad_value)` pairs that fail `conform_schema`.

    Only the columns whose cast can fail are read.
    """
    check_exprs = [
        f"if({cast.source} IS NOT NULL AND {cast.converted} IS NULL,"
        f" struct('{name}', CAST({cast.source} AS STRING)), NULL)"
        for name, cast in _build_casts(df, schema, round_text).items()
        if cast.can_fail
    ]
    invalid_values = expr(f"array_compact(array({', '.join(check_exprs)}))")
    return invalid_values.cast("array<struct<column_name: string, bad_value: string>>")


def invalid_value_report(df: DataFrame, schema: Schema) -> DataFrame:
    """Count the invalid values that prevent a file from loading, by column and value.

    `nb_only_error` counts the rows in which that value is the only error.
    """
    errors_df = df.select(find_invalid_values(df, schema).alias("bad"))
    return (
        errors_df.selectExpr("inline(bad)", "size(bad) = 1 AS is_only_error")
        .groupBy("column_name", "bad_value")
        .agg(
            expr("count(*) AS nb_rows"),
            expr("count_if(is_only_error) AS nb_only_error"),
        )
    )
