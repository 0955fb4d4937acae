"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key (null-safe), sorted by `order_by` ascending with nulls last.

    Ties are broken arbitrarily. Each task drops its own duplicates before the shuffle, so a hot
    key shuffles only one row per task. Put the most selective key first: the sort compares a
    prefix of that key before it compares full rows.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    order_sql = ", ".join(f"{name} NULLS LAST" for name in order_by)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def first_by(column: str, order_by: Sequence[str]) -> Column:
    """Return an aggregate for `column` in the row `dedup_keep_first` would keep given `order_by`."""
    sort_keys = ", ".join(f"isnull({name}), {name}" for name in order_by)
    return expr(f"min_by({column}, struct({sort_keys}))")
