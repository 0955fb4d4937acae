"""Helpers for unions, broadcast joins and prefiltering large DataFrames with Bloom filters."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, when

from tripmill.functions.keys import fingerprint
from tripmill.session import materialize

_FILTER_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows.

    This triggers a count, so `df` should be materialized. Broadcasting avoids shuffling the large
    side of a join on keys that may be skewed. Above `max_rows` both sides are shuffled, and
    adaptive query execution splits the hot keys.
    """
    return broadcast(df) if df.count() <= max_rows else df


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on `keys` that splits a DataFrame in two without shuffling it.

    The filter is a table of at most `_FILTER_WORDS` longs, so it can always be broadcast. It starts
    to saturate at about ten million keys, which only raises the false positive rate. All rows with
    the same key (null-safe) get the same result.
    """

    keys: Sequence[str]
    words: DataFrame

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key was added to the filter, plus any false positives."""
        return self._sift(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `inside` excludes."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask_sql()
        might_contain = expr(f"_word = {word_index} AND _bits | {mask} = _bits")
        fingerprinted_df = df.withColumn("_fingerprint", fingerprint(self.keys))
        return fingerprinted_df.join(broadcast(self.words), might_contain, how).drop(
            "_fingerprint"
        )


def _word_index_and_mask_sql() -> tuple[str, str]:
    bit_positions = (
        f"int(shiftright(_fingerprint, {shift}) & 63)" for shift in (0, 6, 12, 18)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    return f"pmod(shiftright(_fingerprint, 24), {_FILTER_WORDS})", mask


def _select_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(fingerprint(keys).alias("_fingerprint"))


def _build_bloom_filter(
    fingerprints_df: DataFrame, keys: Sequence[str]
) -> KeyBloomFilter:
    word_index, mask = _word_index_and_mask_sql()
    words_df = fingerprints_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    # Materialize first, because Spark's broadcast timeout is only a few minutes.
    return KeyBloomFilter(keys, materialize(words_df))


def build_key_filter(df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
    """Build a Bloom filter of the keys in `df`."""
    return _build_bloom_filter(_select_fingerprints(df, keys), keys)


def build_shared_key_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys common to both DataFrames, shuffling only fingerprints."""
    left_df, right_df = (
        _select_fingerprints(side, keys).distinct() for side in (df, other_df)
    )
    return _build_bloom_filter(
        left_df.join(right_df, "_fingerprint", "left_semi"), keys
    )


def build_duplicate_key_filter(
    df: DataFrame, keys: Sequence[str], or_any: Column | None = None
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys that are duplicated or have a row matching `or_any`."""
    weight = lit(1) if or_any is None else when(or_any, 2).otherwise(1)
    counts_df = df.groupBy(fingerprint(keys).alias("_fingerprint")).agg(
        F.sum(weight).alias("_n")
    )
    return _build_bloom_filter(counts_df.filter("_n > 1").drop("_n"), keys)


def prefilter_matching_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `other_df` (null-safe), plus any false positives.

    This is a cheap first pass before an exact aggregation: there are no false negatives, and rows
    with the same key are either all kept or all dropped.
    """
    return build_key_filter(other_df, keys).inside(df)


def prefilter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], or_any: Column | None = None
) -> DataFrame:
    """Return the rows with duplicate keys, plus any false positives; see `prefilter_matching_keys`.

    A key is also kept if any of its rows matches `or_any`.
    """
    return build_duplicate_key_filter(df, keys, or_any).inside(df)
