"""Look up word ranks in a fixed vocabulary, reusing one index across batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.batches import flat_bytes

_KEY_BYTES = 16
_CACHED_WORDS = 1 << 14
_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)


class WordRankIndex:
    """An exact index of word ranks in distinct `entries`, sorted by descending frequency.

    Arrow's `index_in` rehashes all entries on every call. This class builds a hash table of the
    short entries once and falls back to Arrow for long entries and hash collisions.
    """

    def __init__(self, entries: pa.BinaryArray) -> None:
        self._absent = len(entries)
        self._keys = _keys(pa.concat_arrays([entries, pa.array([b""], entries.type)]))
        self._table = np.full(2 << len(entries).bit_length(), self._absent, np.int32)
        short_ranks = np.flatnonzero(pc.binary_length(entries).to_numpy() < _KEY_BYTES)
        slots, first_indices = np.unique(
            self._slots(self._keys[short_ranks]), return_index=True
        )
        self._table[slots] = short_ranks[first_indices]
        self._rest_ranks = np.delete(
            np.arange(len(entries) + 1), short_ranks[first_indices]
        )
        self._rest = entries.take(self._rest_ranks[:-1])

    def of(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's rank, or the number of entries for out-of-vocabulary words."""
        ranks = np.empty(len(words), np.int32)
        for start in range(0, len(words), _CACHED_WORDS):
            keys = _keys(words.slice(start, _CACHED_WORDS))
            candidates = self._table.take(self._slots(keys))
            matches = self._keys.take(candidates, axis=0) == keys
            ranks[start:][: len(keys)] = np.where(
                matches[:, 0] & matches[:, 1], candidates, self._absent
            )
        misses = np.flatnonzero(ranks == self._absent)
        fallback_indices = pc.index_in(
            words.take(misses), value_set=self._rest
        ).fill_null(len(self._rest))
        ranks[misses] = self._rest_ranks[fallback_indices.to_numpy()]
        return ranks

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * 0xBF58476D1CE4E5B9 + keys[:, 1] * 0x94D049BB133111EB
        return (hashes >> 65 - len(self._table).bit_length()).view(np.int64)


def _keys(words: pa.BinaryArray) -> np.ndarray:
    """Pack each word's first 15 bytes and its length, capped at 16, into two uint64 values."""
    data, offsets = flat_bytes(words)
    windows = np.ndarray(
        len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = windows[offsets[:-1].astype(np.intp)].view(np.uint64).reshape(-1, 2)
    keys &= _MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
