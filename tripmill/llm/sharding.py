"""Shard documents with vector bin packing to balance bytes, tokens and rows together.

Rows are grouped by identical text. Groups are assigned, largest first, to the shard whose residual
capacity has the highest dot product with their load (Panigrahy et al., 2011). The few large groups
are packed first. The small ones are then hash-partitioned into batches, each of which fills its
share of the residual capacity of about 64 shards, so task size does not grow with the corpus size
or the shard count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tripmill.llm.columns import doc_id, text_key, text_or_empty, word_count
from tripmill.llm.numbering import compute_bucket_offsets, with_row_number, with_bucket
from tripmill.session import materialize

_LOAD_COLUMNS = ("size", "tokens", "rows")
_ITEM_KEY = ["text_key", "part"]
# Items above this fraction of a shard's capacity are large: at most 16 per shard in each dimension.
_LARGE_ITEM_FRACTION = 1 / 16
_SHARDS_PER_GROUP = 64


@dataclass(frozen=True)
class ShardingConfig:
    """The number of `shards` and the bin-packing settings.

    A row's size is its UTF-8 byte length plus `row_overhead`. `emphasis` weights bytes, tokens and
    rows when they cannot all be balanced. Each task packs about `batch_groups` groups at a time.
    """

    shards: int
    row_overhead: int = 16
    emphasis: tuple[float, float, float] = (64.0, 2.0, 1.0)
    batch_groups: int = 10_000

    def __post_init__(self) -> None:
        if self.shards < 1 or self.batch_groups < 1:
            raise ValueError("shards and batch_groups must be positive")


def assign_shards(
    docs: DataFrame,
    config: ShardingConfig,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row's `passthrough_cols`, `size`, `tokens`, `shard` and `slot`.

    `tokens` is the token count expression and defaults to the word count. Identical texts share a
    shard unless they would exceed its capacity, in which case the group is split by id. Slots are
    consecutive from 0 and follow a deterministic pseudorandom order.

    Null text is treated as empty. Rows with null ids and duplicate rows each get their own slot;
    rows with the same id and text stay together. Ties go to the lowest-numbered shard. A
    passthrough column with the same name as an output column is replaced.
    """
    measured_df = materialize(
        _measure_rows(docs, struct(*passthrough_cols), config, tokens)
    )
    assigned_df = materialize(
        with_bucket(
            _with_shard(measured_df, measured_df, config).withColumn(
                "group", col("shard")
            )
        )
    )
    numbered_df = with_row_number(
        assigned_df, compute_bucket_offsets(assigned_df)
    ).withColumnRenamed("position", "slot")
    row = col("row")
    for col_name in ("size", "tokens", "shard", "slot"):
        row = row.withField(col_name, col(col_name))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig, tokens: Column | None = None
) -> None:
    """Write all columns of `docs` to a new Parquet directory partitioned by `shard`.

    Shards match those from `assign_shards`. Reading a shard's files in filename order yields its
    rows in slot order.
    """
    measured_df = _measure_rows(docs, struct("*"), config, tokens)
    (
        _with_shard(measured_df, materialize(measured_df.drop("row")), config)
        .repartitionByRange("shard", "draw")
        .sortWithinPartitions("shard", "draw")
        .select(col("row").dropFields("shard").alias("row"), "shard")
        .select("row.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _measure_rows(
    docs: DataFrame, row: Column, config: ShardingConfig, tokens: Column | None
) -> DataFrame:
    text = text_or_empty()
    token_count = (
        word_count(text) if tokens is None else greatest(tokens.cast("long"), lit(0))
    )
    return docs.select(
        row.alias("row"),
        text_key(text).alias("text_key"),
        xxhash64(doc_id(), text).alias("draw"),
        (octet_length(text).cast("long") + config.row_overhead).alias("size"),
        token_count.alias("tokens"),
        lit(1).alias("rows"),
    )


def _with_shard(
    rows_df: DataFrame, loads_df: DataFrame, config: ShardingConfig
) -> DataFrame:
    """Add a `shard` column to `rows_df` by bin packing the materialized row loads in `loads_df`."""
    load_sums = [F.sum(col_name).alias(col_name) for col_name in _LOAD_COLUMNS]
    totals = loads_df.select(*load_sums).first()
    capacity = np.array(
        [(totals[col_name] or 1) / config.shards for col_name in _LOAD_COLUMNS]
    )
    load_fraction = greatest(
        *(
            col(col_name) / float(limit)
            for col_name, limit in zip(_LOAD_COLUMNS, capacity)
        )
    )

    # Safe to broadcast: in each dimension, there are fewer oversized groups than shards.
    oversized_df = loads_df.groupBy("text_key").agg(*load_sums).where(load_fraction > 1)
    part_counts_df = materialize(
        oversized_df.select(
            "text_key", ceil(load_fraction / _LARGE_ITEM_FRACTION).alias("parts")
        )
    )

    def with_salt(df: DataFrame) -> DataFrame:
        salt = pmod("draw", coalesce("parts", lit(1)))
        return df.join(broadcast(part_counts_df), "text_key", "left").withColumn(
            "part", salt
        )

    items_df = materialize(with_salt(loads_df).groupBy(*_ITEM_KEY).agg(*load_sums))
    residual_capacity = np.ones((config.shards, len(_LOAD_COLUMNS)))
    large_df = _pack_shard_groups(
        items_df.where(load_fraction > _LARGE_ITEM_FRACTION),
        residual_capacity,
        capacity,
        config.emphasis,
    )
    for shard, *loads in large_df.groupBy("shard").agg(*load_sums).collect():
        residual_capacity[shard] -= np.array(loads) / capacity
    num_shard_groups = math.ceil(config.shards / _SHARDS_PER_GROUP)
    num_batches = num_shard_groups * (
        1 + items_df.count() // (num_shard_groups * config.batch_groups)
    )
    small_df = items_df.where(load_fraction <= _LARGE_ITEM_FRACTION)
    small_df = _pack_shard_groups(
        small_df,
        residual_capacity,
        capacity,
        config.emphasis,
        num_shard_groups,
        num_batches,
    )

    rows_df = with_salt(rows_df)
    large_df = broadcast(large_df.select(*_ITEM_KEY, "shard"))
    remaining_df = rows_df.join(large_df, _ITEM_KEY, "left_anti").join(
        small_df.select(*_ITEM_KEY, "shard"), _ITEM_KEY
    )
    return rows_df.join(large_df, _ITEM_KEY).unionByName(remaining_df)


def _pack_shard_groups(
    items_df: DataFrame,
    residual_capacity: np.ndarray,
    capacity: np.ndarray,
    weights: Sequence[float],
    num_shard_groups: int = 1,
    num_batches: int = 1,
) -> DataFrame:
    """Hash-partition items into batches and pack each batch into one shard group.

    Groups are equal, contiguous ranges of the cumulative residual capacity, so a shard may be split
    between groups.
    """
    weighted_capacity = np.maximum(residual_capacity @ weights, 1e-6)
    shard_ends = np.cumsum(weighted_capacity)

    def pack_batch(batch: pd.DataFrame) -> pd.DataFrame:
        start, end = (
            (batch["batch"].iat[0] % num_shard_groups + np.arange(2))
            * shard_ends[-1]
            / num_shard_groups
        )
        shares = (
            np.minimum(shard_ends, end)
            - np.maximum(shard_ends - weighted_capacity, start)
        ) / weighted_capacity
        shard_ids = np.flatnonzero(shares > 0)
        batch_capacity = (
            residual_capacity[shard_ids]
            * shares[shard_ids, None]
            * num_shard_groups
            / num_batches
        )
        batch = batch.sort_values(_ITEM_KEY)
        loads = batch[list(_LOAD_COLUMNS)].to_numpy() / capacity
        return batch.assign(
            shard=shard_ids[pack_vectors(loads, batch_capacity, np.array(weights))]
        )

    batched_df = items_df.withColumn(
        "batch", pmod(xxhash64(*_ITEM_KEY), lit(num_batches))
    )
    schema = batched_df.withColumn("shard", lit(0)).schema
    return materialize(batched_df.groupBy("batch").applyInPandas(pack_batch, schema))


def pack_vectors(
    loads: np.ndarray, residual_capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Pack `loads` with the dot-product heuristic and return each item's bin index."""
    residual_capacity = residual_capacity.copy()
    weighted_loads = loads * weights
    bins = np.empty(len(loads), np.int32)
    for item in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual_capacity @ weighted_loads[item]).argmax()
        residual_capacity[best_bin] -= loads[item]
    return bins
