"""Array helpers for executor-side code that processes one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` index into `distinct`; `counts` holds words per text."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of `column`, not counting each slice's first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise([*run_starts(end_offsets // max_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by `key`."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        if last_run_start:
            yield batch.slice(0, last_run_start)
        pending = batch.slice(last_run_start)
    if pending is not None:
        yield pending


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(lists).to_numpy()[is_word], minlength=len(texts)
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert an array without nulls to a list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flat_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and the offsets that delimit each value."""
    _, offsets_buffer, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts[i]` and have length `counts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that match on all `keys`."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
