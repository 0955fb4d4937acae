"""Mix sources to target weights with token-level precision by solving a subset-sum problem.

Each source is repeated in full as many times as its target allows. To fill the remainder, documents
are aggregated into counts by exact length. A bounded knapsack determines how many documents of each
length get an extra copy, and a seeded ordering selects which ones.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tripmill.llm.columns import doc_id, text_or_empty, word_count
from tripmill.llm.numbering import compute_bucket_offsets, with_row_number, with_bucket
from tripmill.session import materialize

# Tokens of the budget reserved for the knapsack. The next size is tried if the fit is not exact.
_RESERVE_SIZES = (1 << 12, 1 << 15, 1 << 18)
# Per source and length: `laps` counts full repeats; `more` counts documents with an extra copy.
_QUOTA_SCHEMA = (
    "source string, size long, source_size long, target double, laps int, more long"
)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, and `copies`.

    `weights` has `source` and `weight` columns. The token budget, `share` times the total size, is
    split across sources by weight. Each target is capped at `max_repeats` times the source's size,
    and the excess is redistributed to the other sources. `size` is an expression for a row's token
    count and defaults to its word count.

    A null source is treated as a separate source. A source with no positive weight or no tokens has
    a target of 0. Null text has size 0. Sampling depends only on seed, id and text, so it is
    deterministic. Duplicate rows are counted individually and are interchangeable. Other columns
    are ignored.
    """
    plan = _plan_copies(docs, struct(doc_id()), weights, share, max_repeats, seed, size)
    return plan.select("row.doc_id", "group.size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each row once per copy assigned by `plan_mix`, with all columns unchanged."""
    plan = _plan_copies(docs, struct("*"), weights, share, max_repeats, seed, size)
    return plan.select(inline(array_repeat("row", col("copies"))))


def _plan_copies(
    docs: DataFrame,
    row_struct: Column,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "the share must not be negative, and max_repeats must be positive"
        )
    token_count = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    bucketed_df = with_bucket(
        docs.select(
            row_struct.alias("row"),
            struct(_source_key(), token_count.alias("size")).alias("group"),
            xxhash64(lit(seed), doc_id(), text_or_empty()).alias("draw"),
        )
    )
    bucket_offsets = compute_bucket_offsets(bucketed_df)
    length_counts = bucket_offsets.groupBy("group.origin", "group.size").agg(
        F.sum("members").alias("documents")
    )
    source_sizes = length_counts.groupBy("origin").agg(
        expr("sum(size * documents) AS source_size")
    )
    targets = _compute_source_targets(source_sizes, weights, share, max_repeats)
    quotas = (
        length_counts.join(targets, "origin")
        .select("origin.source", "size", "documents", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_compute_length_quotas, _QUOTA_SCHEMA)
        .withColumn("group", struct(_source_key(), "size"))
    )
    extra_copy = (col("position") < col("more")).cast("int")
    numbered_df = with_row_number(bucketed_df, bucket_offsets.join(quotas, "group"))
    return numbered_df.withColumn("copies", col("laps") + extra_copy)


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by raising tokens per unit weight until uncapped sources fill the budget."""
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_df = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna(0, ["weight"])
    )
    weight = col("weight").cast("double")
    max_tokens = max_repeats * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = tokens_per_weight * weight >= max_tokens
        remaining_budget, uncapped_weight = weighted_df.select(
            share * F.sum("source_size")
            - F.sum(when(is_capped, max_tokens).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return weighted_df.withColumn(
                "target", least(tokens_per_weight * weight, max_tokens)
            )
        tokens_per_weight = remaining_budget / uncapped_weight


def _compute_length_quotas(source: pd.DataFrame) -> pd.DataFrame:
    """Compute the full repeats and extra copies for each document length in one source.

    The input has one row per distinct length, so fewer than sqrt(2 * source tokens) + 1 rows.
    """
    source = source.sort_values("size", ascending=False)
    full_repeats, budget = divmod(
        round(source["target"].iat[0]), max(int(source["source_size"].iat[0]), 1)
    )
    extra_counts = fit_budget(
        source["size"].to_numpy(), source["documents"].to_numpy(), budget
    )
    return source.drop(columns="documents").assign(laps=full_repeats, more=extra_counts)


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each length to select so that their tokens sum to `budget`.

    `lengths` is in descending order, and `counts` gives the documents available at each length.
    All but a reserve of the budget is allocated proportionally, which preserves the length
    distribution and keeps the knapsack small. If no reserve size yields an exact fit, the closest
    one found is returned.
    """
    candidates = []
    for reserve in _RESERVE_SIZES:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        candidates.append(
            selected
            + _solve_knapsack(
                lengths, counts - selected, budget - int(lengths @ selected)
            )
        )
        if lengths @ candidates[-1] == budget or reserve >= budget:
            break
    return min(candidates, key=lambda candidate: abs(lengths @ candidate - budget))


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within `budget`, carrying unused tokens forward."""
    selected = np.zeros_like(counts)
    total_tokens = int(lengths @ counts)
    cumulative_tokens = allocated_tokens = 0
    for idx, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        if length:
            cumulative_tokens += length * count
            selected[idx] = num_docs = min(
                count,
                (cumulative_tokens * budget // total_tokens - allocated_tokens)
                // length,
            )
            allocated_tokens += num_docs * length
    return selected


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the per-length counts of the bounded subset sum closest to `budget`.

    Uses binary splitting: documents of equal length are grouped into bundles of 1, 2, 4, etc.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros((len(reachable), 2), np.int32)
    for idx in np.flatnonzero((lengths > 0) & (lengths <= 2 * budget)):
        remaining_docs = min(counts[idx], 2 * budget // lengths[idx])
        bundle_size = 1
        while remaining_docs and not reachable[budget]:
            bundle_size = min(bundle_size, remaining_docs)
            bundle_tokens = bundle_size * lengths[idx]
            new_sums = bundle_tokens + np.flatnonzero(
                reachable[:-bundle_tokens] & ~reachable[bundle_tokens:]
            )
            reachable[new_sums], backpointers[new_sums] = True, (idx, bundle_size)
            remaining_docs = remaining_docs - bundle_size
            bundle_size = 2 * bundle_size

    reachable_sums = np.flatnonzero(reachable)
    remaining_tokens = reachable_sums[np.abs(reachable_sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining_tokens:
        idx, bundle_size = backpointers[remaining_tokens]
        selected[idx] += bundle_size
        remaining_tokens -= bundle_size * lengths[idx]
    return selected
