"""Deduplicate substrings across documents using suffix arrays (based on Lee et al., 2022).

A single shuffle partitions all suffixes into shards of bounded size, co-locating those with the
same window. Identical segments are deduplicated along the way, so a passage is sorted once however
often it occurs. All occurrences of a window are then adjacent in its shard's suffix array.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripmill.llm.batches import (
    flat_bytes,
    to_list_array,
    concat_ranges,
    run_starts,
    slice_batches,
)
from tripmill.llm.columns import doc_id, let, text_or_empty
from tripmill.llm.numbering import get_shuffle_partitions
from tripmill.llm.stretches import (
    find_anchor_runs,
    as_spans,
    split_runs,
    flag_duplicate_segments,
    serialize_batch,
    deserialize_batches,
)
from tripmill.llm.suffix_array import SuffixSorter
from tripmill.session import materialize

_SUFFIXES_PER_CHUNK = 1 << 16
_ROUTING_BATCH_BYTES = 6 << 20
_DEDUP_BUFFER_BYTES = 64 << 20
_SAMPLED_BYTES_PER_SHARD = 10_000
_SKEW_FACTOR = 3
_SHARDS_PER_TASK = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns suffixes to shards by anchor hash.

    Suffixes that map to a skewed shard (listed in `crowded`) are repartitioned by a longer anchor,
    and finally by their full window. This keeps a frequent phrase, such as one found in a third of
    all documents, from overloading a single shard.
    """

    window: int
    shards: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def anchor_lengths(self) -> tuple[int, ...]:
        return max(8, self.window // 4), max(8, 2 * self.window // 3), self.window

    def deal(self, segments: pa.RecordBatch) -> Iterator[tuple]:
        """Yield (assigned segments, their shard ids, duplicate segments) for each anchor level."""
        for level, anchor_bytes in enumerate(self.anchor_lengths):
            runs = find_anchor_runs(segments, self.window, anchor_bytes)
            segments, anchors = split_runs(segments, runs, self.window)
            shard_ids = (anchors % self.shards).astype(np.int64) + level * self.shards
            is_duplicate = flag_duplicate_segments(segments)
            needs_repartition = (
                np.isin(shard_ids, self.crowded[level : level + 1]) & ~is_duplicate
            )
            assigned_rows = np.flatnonzero(~needs_repartition & ~is_duplicate)
            assigned_rows = assigned_rows[
                np.argsort(shard_ids[assigned_rows], kind="stable")
            ]
            yield segments.take(assigned_rows), shard_ids[
                assigned_rows
            ], segments.filter(is_duplicate)
            if not len(segments := segments.filter(needs_repartition)):
                return

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the `suffixes` that a task sends to each `shard`, one row per non-empty shard."""
        totals = np.zeros(len(self.anchor_lengths) * self.shards, np.int64)
        for batch in slice_batches(batches, "data", _ROUTING_BATCH_BYTES):
            for segments, shard_ids, _ in self.deal(batch):
                suffix_counts = (
                    np.diff(flat_bytes(segments["data"])[1]) - self.window + 1
                )
                np.add.at(totals, shard_ids, suffix_counts)
        nonempty_shards = np.flatnonzero(totals)
        yield pa.record_batch(
            {"shard": nonempty_shards, "suffixes": totals[nonempty_shards]}
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every `min_bytes`-byte substring that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_bytes`, maximal `removed` spans (`start`, `end`) and remaining
    `kept` bytes. A span may split a multi-byte character. Substrings are matched against the
    original input and never cross document boundaries. Each shard holds the suffixes of about
    `shard_bytes` of text.

    Null text is treated as empty. Repeats within a single document are kept. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and a null id is treated as
    the largest. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, not {min_bytes}")
    texts_df = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    total_bytes, ids_are_unique = texts_df.selectExpr(
        "coalesce(sum(length(text)), 0)", "count(*) = count(DISTINCT doc_id)"
    ).first()
    # `variant` distinguishes rows that share an id. With unique ids, it is 0 to save shuffle space.
    texts_df = texts_df.withColumns(
        {
            "owner": coalesce("doc_id", lit(2**63 - 1)),
            "variant": lit(0).cast("long") if ids_are_unique else xxhash64("text"),
        }
    )
    chunks_df = _chunk_texts(texts_df, min_bytes)
    min_shards = _SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    partitioner = _SuffixPartitioner(
        min_bytes, max(min_shards, math.ceil(total_bytes / shard_bytes))
    )
    partitioner = _detect_skewed_shards(partitioner, chunks_df, total_bytes)

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _ROUTING_BATCH_BYTES):
            for level_output in partitioner.deal(batch):
                yield _build_shard_payloads(*level_output)

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads = (
            (shard_id.as_py(), payload.as_buffer())
            for batch in batches
            for shard_id, payload in zip(*batch)
        )
        for shard_id, shard_payloads in groupby(payloads, itemgetter(0)):
            shard_batches = (
                shard_batch
                for _, payload in shard_payloads
                for shard_batch in deserialize_batches(payload)
            )
            yield from (
                shard_batches
                if shard_id < 0
                else _search_shard(shard_batches, partitioner)
            )

    spans_df = (
        # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
        chunks_df.sortWithinPartitions("owner", "variant", "offset")
        .mapInArrow(partition_segments, "shard long, parcel binary")
        .repartitionById(
            math.ceil(partitioner.shards / _SHARDS_PER_TASK), col("shard").cast("int")
        )
        .sortWithinPartitions("shard")
        .mapInArrow(
            find_duplicate_spans, "owner long, variant long, start int, end int"
        )
        # A document's spans are spread across partitions, so map-side aggregation would not help.
        .repartition("owner", "variant")
        .groupBy("owner", "variant")
        # Pack (start, length): packing (start, end) would cause hash collisions among nearby spans.
        .agg(expr("collect_set(shiftleft(bigint(start), 32) + end - start) AS spans"))
    )
    spans_df = _materialize_and_clean_shuffles(spans_df)
    return (
        texts_df.join(spans_df.hint("shuffle_hash"), ["owner", "variant"], "left")
        .select("doc_id", length("text").cast("long").alias("n_bytes"), "spans", "text")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files to free disk before the texts are shuffled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _chunk_texts(texts_df: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-length segments that overlap so each window is in exactly one."""

    def split_text(text: Column) -> Column:
        offsets = sequence(lit(0), length(text) - window, lit(_SUFFIXES_PER_CHUNK))
        chunk_bytes = _SUFFIXES_PER_CHUNK + window - 1
        return transform(
            offsets,
            lambda offset: struct(offset, substring(text, offset + 1, chunk_bytes)),
        )

    chunks = inline(when(length("text") >= window, let(col("text"), split_text)))
    return texts_df.select("owner", "variant", chunks.alias("offset", "data"))


def _detect_skewed_shards(
    partitioner: _SuffixPartitioner, chunks_df: DataFrame, total_bytes: int
) -> _SuffixPartitioner:
    """Return `partitioner` updated with the skewed shards detected in a sample.

    At most a third of the shards can be skewed. Sampling affects only load balance, not results.
    """
    sample_fraction = min(
        1.0, _SAMPLED_BYTES_PER_SHARD * partitioner.shards / max(total_bytes, 1)
    )
    sample_df = materialize(chunks_df.sample(sample_fraction, seed=0))
    skew_threshold = _SKEW_FACTOR * sample_fraction * total_bytes / partitioner.shards

    for _ in partitioner.anchor_lengths[:-1]:
        loads_df = sample_df.mapInArrow(partitioner.loads, "shard long, suffixes long")
        totals_df = loads_df.groupBy("shard").agg(F.sum("suffixes").alias("load"))
        skewed_df = totals_df.filter(col("load") > skew_threshold)
        if not len(shard_ids := skewed_df.toArrow()["shard"].to_numpy()):
            break
        partitioner = replace(partitioner, crowded=(*partitioner.crowded, shard_ids))
    return partitioner


def _build_shard_payloads(
    segments: pa.RecordBatch, shard_ids: np.ndarray, duplicates: pa.RecordBatch
) -> pa.RecordBatch:
    """Serialize segments into one payload per shard.

    Spans of known duplicates get a negative shard id so that they bypass the search.
    """
    shard_starts = run_starts(shard_ids)
    target_shards = shard_ids[shard_starts].tolist()
    payloads = [
        serialize_batch(segments[start:end])
        for start, end in pairwise([*shard_starts, len(shard_ids)])
    ]
    if len(duplicates):
        payloads.append(serialize_batch(as_spans(duplicates)))
        target_shards.append(-len(payloads[-1]))
    return pa.record_batch(
        {
            "shard": pa.array(target_shards, pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], partitioner: _SuffixPartitioner
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans found in one shard's segments."""
    buffered_batches, pending_bytes = [], 0

    def deduplicate_buffer() -> pa.RecordBatch:
        segments = pa.concat_batches(buffered_batches)
        is_duplicate = flag_duplicate_segments(segments)
        buffered_batches[:] = [segments.filter(~is_duplicate)]
        return as_spans(segments.filter(is_duplicate))

    for batch in batches:
        buffered_batches.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes > _DEDUP_BUFFER_BYTES:
            pending_bytes = 0
            yield deduplicate_buffer()
    yield deduplicate_buffer()
    if len(candidates := _filter_shared_anchors(buffered_batches.pop(), partitioner)):
        yield _find_duplicate_windows(candidates, partitioner.window)


def _filter_shared_anchors(
    segments: pa.RecordBatch, partitioner: _SuffixPartitioner
) -> pa.RecordBatch:
    """Keep segments that share a long anchor with another owner; only these can share a window."""
    runs = find_anchor_runs(segments, partitioner.window, partitioner.anchor_lengths[1])
    order = np.argsort(runs.anchors)
    rows = runs.rows[order]
    group_starts = run_starts(runs.anchors[order])
    owners = segments["owner"].to_numpy()[rows]
    is_shared = np.minimum.reduceat(owners, group_starts) < np.maximum.reduceat(
        owners, group_starts
    )
    return segments.take(
        np.unique(rows[np.repeat(is_shared, np.diff(group_starts, append=len(rows)))])
    )


def _find_duplicate_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the suffixes and return the spans of windows that also occur under a smaller `owner`."""
    encoded = segments["data"].dictionary_encode()
    codes, (text, offsets) = encoded.indices.to_numpy(), flat_bytes(encoded.dictionary)
    owner_by_code = np.empty(len(encoded.dictionary), np.int64)
    owner_by_code[codes] = segments["owner"].to_numpy()
    counts = np.diff(offsets) - window + 1

    sorter = SuffixSorter(text)
    is_duplicate = np.zeros(len(text), bool)
    for suffixes in sorter.buckets(concat_ranges(offsets[:-1], counts)):
        owners = owner_by_code[np.searchsorted(offsets, suffixes, "right") - 1]
        is_group_start = np.r_[
            True, ~sorter.same_start(suffixes[1:], suffixes[:-1], window)
        ]
        min_owners = np.minimum.reduceat(owners, np.flatnonzero(is_group_start))
        is_duplicate[suffixes] = owners > min_owners[np.cumsum(is_group_start) - 1]

    rows = np.repeat(np.arange(len(codes)), counts[codes])
    positions = concat_ranges(0, counts[codes])
    duplicate_mask = is_duplicate[offsets[codes][rows] + positions]
    rows = rows[duplicate_mask]
    positions = positions[duplicate_mask]
    group_starts = run_starts(rows, positions - np.arange(len(positions)))
    source_rows = segments.drop_columns("data").take(rows[group_starts])
    starts = source_rows["offset"].to_numpy() + positions[group_starts]
    ends = starts + np.diff(group_starts, append=len(rows)) + window - 1
    columns = [
        source_rows["owner"],
        source_rows["variant"],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(columns, ["owner", "variant", "start", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for batch in slice_batches(batches):
        data, offsets = flat_bytes(batch["text"])
        packed_spans = batch["spans"].flatten().to_numpy()
        rows = batch["spans"].value_parent_indices()
        order = np.lexsort((packed_spans, rows.to_numpy()))
        packed_spans = packed_spans[order]
        rows = rows.to_numpy()[order]
        starts = offsets[rows] + (packed_spans >> 32)
        running_max_end = np.maximum.accumulate(starts + (packed_spans & 0xFFFFFFFF))
        is_group_start = np.ones(len(rows), bool)
        is_group_start[1:] = (starts[1:] > running_max_end[:-1]) | (
            rows[1:] != rows[:-1]
        )
        starts = starts[is_group_start]
        ends = running_max_end[np.roll(is_group_start, -1)]
        rows = rows[is_group_start]

        keep_mask = np.ones(len(data), bool)
        for start, end in zip(starts.tolist(), ends.tolist()):
            keep_mask[start:end] = False
        deduped_texts = [
            data[start:end][keep_mask[start:end]].tobytes()
            for start, end in pairwise(offsets)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        removed_spans = to_list_array(spans, np.bincount(rows, minlength=len(batch)))
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            removed_spans,
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
