"""Reproducible stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from tripmill.functions.keys import fingerprint

_SHARDS = 256


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[str | Column], order_by: str, size: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_by))
    return df.withColumn("place", row_number).filter(f"place <= {size}")


def bottom_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, size: int
) -> DataFrame:
    """Return the `size` rows per group with the lowest `order_by`, ranked from 1 in `place`."""
    # Up to this threshold, Spark applies the group limit in each task before the shuffle. Above it,
    # limit per shard first so that a large group does not end up in a single task.
    if size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _rank_and_limit(
            df, [*group_cols, pmod(xxhash64(order_by), lit(_SHARDS))], order_by, size
        )
    return _rank_and_limit(df, group_cols, order_by, size)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group without replacement, adding `sample_no` and `group_size`.

    Every row is equally likely, including duplicates, and the sample depends only on the seed and
    the values. Each row gets an exponential arrival time and the earliest rows are selected.
    Duplicate rows have the same hash, so their times are generated in ascending order: among
    `n` duplicates, the gap before the `i`-th is exponential with rate `n - i + 1` (Rényi, 1953).
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive, not {size}")

    def exponential_gap_sql(duplicate_index: str) -> str:
        random_bits = f"shiftrightunsigned(xxhash64({int(seed)}L, _identity, bigint({duplicate_index})), 12)"
        return f"-ln(({random_bits} + 0.5D) / pow(2, 52)) / (_copies - {duplicate_index} + 1)"

    distinct_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    first_arrivals_df = distinct_df.withColumn(
        "_identity", fingerprint(df.columns)
    ).withColumn("_time", expr(exponential_gap_sql("1")))
    # Prune before exploding: if a row's first arrival is not among the earliest, no later one is.
    candidates_df = (
        bottom_n_per_group(first_arrivals_df, group_cols, "_time", size)
        .withColumn("_no", expr(f"explode(sequence(1, least(_copies, {size})))"))
        .withColumn(
            "_time",
            expr(
                f"aggregate(sequence(1, _no), 0D, (t, i) -> t + {exponential_gap_sql('i')})"
            ),
        )
    )
    # Wrap the group columns in a struct to make the join null-safe.
    sampled_df = _rank_and_limit(candidates_df, group_cols, "_time", size).withColumn(
        "_group", struct(*group_cols)
    )
    group_sizes_df = distinct_df.groupBy(*group_cols).agg(
        F.sum("_copies").alias("group_size")
    )
    joined_df = sampled_df.join(
        group_sizes_df.select(struct(*group_cols).alias("_group"), "group_size"),
        "_group",
    )
    return joined_df.select(*df.columns, col("place").alias("sample_no"), "group_size")
