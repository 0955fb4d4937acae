"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes at cover positions are ranked first. The rest are then sorted one bucket at a time, by
their first 16 bytes only. For any two suffixes, some shift below 16 moves both to ranked positions,
so a single rank comparison breaks a tie regardless of the common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from tripmill.llm.batches import mix64, run_starts

PERIOD = 16
# Every residue modulo the period is a difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

_SHIFTS = np.array(
    [
        [
            min(
                s
                for s in range(PERIOD)
                if (a + s) % PERIOD in DIFFERENCE_COVER
                and (b + s) % PERIOD in DIFFERENCE_COVER
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_COVER_OFFSETS = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SAMPLES_PER_BUCKET = 32


class SuffixSorter:
    """Sorts the suffixes of a text, given as an array of fewer than 2 ** 31 bytes."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        # View the 8 bytes at each position as a big-endian integer to preserve lexicographic order.
        self._words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
        self._rank_cover()

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 18
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at `starts` in sorted order, one bucket at a time.

        Suffixes with the same 8-byte prefix are always in the same bucket.
        """
        stride = max(bucket_size // _SAMPLES_PER_BUCKET, 1)
        sample = np.sort(self._word(starts[::stride]))
        splitters = np.unique(sample[:: bucket_size // stride][1:])
        bucket_ids = np.searchsorted(splitters, self._word(starts)).astype(np.int32)
        for bucket in range(len(splitters) + 1):
            if len(suffixes := starts[bucket_ids == bucket]):
                yield self._break_ties(*self._sort_by_period(suffixes))

    def same_start(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first `length` bytes (at least 8) are equal."""
        is_equal = np.ones(len(left), bool)
        for offset in (*range(0, length - 8, 8), length - 8):
            is_equal[is_equal] = self._word(left[is_equal] + offset) == self._word(
                right[is_equal] + offset
            )
        return is_equal

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of cover positions.

        Positions past the end of the text get negative ranks so that shorter suffixes sort first.
        """
        ranks = self._ranks.take(_cover_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _sort_by_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `suffixes` sorted by 16-byte prefix, and the start index of each one's tie group."""
        first_word = self._word(suffixes)
        second_word = self._word(suffixes + 8)
        order = np.lexsort((second_word, first_word))
        return (
            suffixes[order],
            _run_starts_and_lengths(first_word[order], second_word[order])[0],
        )

    def _rank_cover(self) -> None:
        """Rank the cover suffixes by prefix doubling.

        Every step is a multiple of the period, so lookups always land on cover positions.
        """
        cover_positions = (
            np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(cover_positions) + 1, np.int32)
        tied, ranks = self._sort_by_period(
            cover_positions[cover_positions < self._size]
        )
        depth = PERIOD
        while len(tied):
            self._ranks[_cover_index(tied)] = ranks
            tied = tied[_run_starts_and_lengths(ranks)[1] > 1]
            old_ranks = self._rank(tied)
            shifted_ranks = self._rank(tied + depth)
            order = np.argsort((old_ranks << 32) + shifted_ranks)
            tied = tied[order]
            shifted_ranks = shifted_ranks[order]
            ranks = (
                old_ranks
                + _run_starts_and_lengths(old_ranks, shifted_ranks)[0]
                - _run_starts_and_lengths(old_ranks)[0]
            )
            depth = 2 * depth

    def _break_ties(self, suffixes: np.ndarray, tie_groups: np.ndarray) -> np.ndarray:
        """Sort all tie groups with a vectorized quicksort that compares cover ranks."""
        indices = np.arange(len(suffixes))
        while True:
            starts, sizes = _run_starts_and_lengths(tie_groups)
            is_tied = sizes > 1
            if not is_tied.any():
                return suffixes
            group_starts = indices[starts[is_tied]]
            sizes = sizes[is_tied]
            indices = indices[is_tied]
            pivot_hashes = (
                mix64((group_starts + sizes).astype(np.uint64)) >> 1
            ).astype(np.int64)
            tied = suffixes[indices]
            pivots = suffixes[group_starts + pivot_hashes % sizes]
            shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
            tie_groups = 3 * group_starts + np.sign(
                self._rank(tied + shifts) - self._rank(pivots + shifts)
            )
            order = np.argsort(tie_groups, kind="stable")
            suffixes[indices], tie_groups = tied[order], tie_groups[order]


def _cover_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_OFFSETS[positions % PERIOD]
    )


def _run_starts_and_lengths(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each row's run of equal keys."""
    starts = run_starts(*keys)
    sizes = np.diff(starts, append=len(keys[0]))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)
