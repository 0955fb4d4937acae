"""Text segments: runs of consecutive suffixes that are shuffled as a single byte string.

A suffix's window is its prefix of the minimum duplicate length. Its anchor is the window's
minimizer, the smallest hash among its shorter substrings (Roberts et al., 2004). Equal windows have
equal anchors and adjacent suffixes usually share one, so partitioning by anchor shuffles a few
times the input size rather than fifty times.

A segment batch has the document's `owner` and `variant`, the byte `offset` in it, and the `data`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view

from tripmill.llm.batches import flat_bytes, mix64, concat_ranges, slice_batches

# Sized so that one chunk's hashes fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of suffixes sharing an anchor: row index, offset in the row, suffix count and anchor."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(
    segments: pa.RecordBatch, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Group all suffixes of at least `window` bytes into runs that share an anchor.

    Every segment must be at least `window` bytes long.
    """
    chunk_runs, row_offset = [], 0
    for chunk in slice_batches([segments], "data", _HASH_CHUNK_BYTES):
        data, offsets = flat_bytes(chunk["data"])
        anchors = _sliding_minima(
            _window_hashes(data, anchor_bytes), window - anchor_bytes + 1
        )
        ends = offsets[1:] - window + 1
        is_boundary = np.zeros(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[rows]
        starts = boundaries[:-1][in_bounds]
        rows = rows[in_bounds]
        counts = np.diff(boundaries)[in_bounds]
        chunk_runs.append(
            (rows + row_offset, starts - offsets[rows], counts, mix64(anchors[starts]))
        )
        row_offset += len(chunk)
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def split_runs(
    segments: pa.RecordBatch, runs: AnchorRuns, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split `runs` into segments of at most `window` suffixes; return them with their anchors."""
    splits_per_run = -(-runs.counts // window)
    rows, local_starts, counts, anchors = (
        np.repeat(column, splits_per_run) for column in runs
    )
    split_offsets = window * concat_ranges(0, splits_per_run)
    local_starts = local_starts + split_offsets
    lengths = np.minimum(counts - split_offsets, window) + window - 1

    data, offsets = flat_bytes(segments["data"])
    max_length = 2 * window - 1
    spans = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )
    masks = np.arange(max_length) < np.arange(max_length + 1)[:, None]
    starts = offsets[rows] + local_starts
    output_offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    output_data = np.empty(output_offsets[-1], np.uint8)
    step = max(4 * _HASH_CHUNK_BYTES // max_length, 1)
    for i in range(0, len(rows), step):
        chunk = spans[starts[i : i + step]][masks[lengths[i : i + step]]]
        output_data[output_offsets[i] : output_offsets[i] + len(chunk)] = chunk

    source_rows = segments.drop_columns("data").take(rows)
    buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(output_data)]
    output_columns = {
        "owner": source_rows["owner"],
        "variant": source_rows["variant"],
        "offset": (source_rows["offset"].to_numpy() + local_starts).astype(np.int32),
        "data": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
    }
    return pa.record_batch(output_columns), anchors


def flag_duplicate_segments(segments: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the segments that have a byte-identical copy with a smaller `owner`."""
    codes = segments["data"].dictionary_encode().indices.to_numpy()
    owners = segments["owner"].to_numpy()
    min_owners = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    return owners > min_owners[codes]


def as_spans(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Convert segments to (`start`, `end`) byte spans within their documents."""
    ends = pc.add(segments["offset"], pc.binary_length(segments["data"]))
    return pa.record_batch(
        [*segments.columns[:3], ends], ["owner", "variant", "start", "end"]
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Parquet, which is far smaller to shuffle than its rows."""
    encodings = {
        name: "DELTA_LENGTH_BYTE_ARRAY" if name == "data" else "DELTA_BINARY_PACKED"
        for name in batch.schema.names
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([batch]),
        sink,
        compression="zstd",
        compression_level=3,
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_batches(payload: pa.Buffer) -> list[pa.RecordBatch]:
    """Read the record batches from a payload written by `serialize_batch`."""
    return pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False).to_batches()


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes. `length` must be at least 8."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
