"""Join documents to a vocabulary that grows with the corpus, avoiding skew.

A vocabulary has one row per `entry`, with its `occurrences`. Frequent entries would be hot keys in
a shuffle, so a bounded number of them are broadcast for a map-side join. Only each document's rare
entries are shuffled. The split affects the query plan but never the resulting sums.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    length,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tripmill.session import materialize

MAX_BROADCAST_ENTRIES = 400_000
_MAX_ENTRY_BYTES = 64


def get_frequent_entries(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` entries of at most 64 bytes each, in descending order of frequency."""
    short_entries = vocabulary.filter(octet_length("entry") <= _MAX_ENTRY_BYTES)
    frequency_bucket = length(F.bin("occurrences"))
    cutoff_bucket = 0
    for bucket, n_entries in sorted(
        short_entries.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= n_entries
        if limit < 0:
            cutoff_bucket = bucket
            break
    frequent_entries = short_entries.filter(frequency_bucket > cutoff_bucket).toArrow()
    return frequent_entries.sort_by(
        [("occurrences", "descending"), ("entry", "ascending")]
    )


def add_rare_entries(
    partial_sums: DataFrame, vocabulary: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the entries that were not broadcast to each document's partial sums.

    `partial_sums` lists them in `rare_entries` and `rare_frequencies`. For each one found in
    `vocabulary`, frequency times value is added to every column named in `value_exprs`.
    """
    materialized = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    pairs = arrays_zip("rare_entries", "rare_frequencies")
    rare_df = materialized.select("row", inline(pairs).alias("entry", "frequency"))
    sums = [
        F.sum(rare_df.frequency * value).alias(f"rare_{name}")
        for name, value in value_exprs.items()
    ]
    return (
        materialized.join(
            rare_df.join(vocabulary, "entry").groupBy("row").agg(*sums), "row", "left"
        )
        .withColumns(
            {name: col(name) + zeroifnull(f"rare_{name}") for name in value_exprs}
        )
        .select(partial_sums.drop("rare_entries", "rare_frequencies").columns)
    )
