"""A hashed maximum-entropy model with a class-factored softmax (after Mikolov et al., 2011).

The model predicts a word through a 16-way decision at each level of its class hierarchy. Each
n-gram or skip-gram context is hashed with the class to a row of 16 weights, so the model has a
fixed size. With all weights at 0 it reduces to the unigram distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

from tripmill.llm.batches import mix64
from tripmill.llm.word_classes import FANOUT, ClassDecisions, WordClasses

_BATCH_TOKENS = 4096
_SCORING_BATCH_TOKENS = 8192
# Batches are processed in blocks that fit in the CPU cache. The block size does not affect results.
_CACHE_BLOCK_ROWS = 2048
_ROW_OFFSETS = FANOUT * np.arange(_CACHE_BLOCK_ROWS)
_ONES = np.ones(FANOUT, np.float32)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_ROW_DTYPE = np.dtype((np.void, 4 * FANOUT))
# Bounds every sum of weights so that its exponential stays within float32 range.
_MAX_LOGIT = 40.0


class TokenBatch(NamedTuple):
    """The word ids, context ids and in-document positions of consecutive tokens."""

    words: np.ndarray
    context_ids: np.ndarray
    places: np.ndarray


@dataclass
class _HashedWeightTables:
    """One hashed weight table per entry in `contexts`, concatenated in `weights`."""

    contexts: tuple[tuple[int, ...], ...]
    classes: WordClasses
    weights: np.ndarray

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, weights=_align_weights(state["weights"]))

    def _batches(
        self, tokens: TokenBatch, batch_size: int = _BATCH_TOKENS
    ) -> Iterator[tuple[slice, np.ndarray, ClassDecisions]]:
        """Yield each batch's token slice, weight row indices per context, and class decisions."""
        rows_per_table = len(self.weights) // len(self.contexts)
        table_offsets = np.arange(
            0, len(self.weights), rows_per_table, dtype=np.uint64
        )[:, None]
        max_lookback = max(max(context, default=0) for context in self.contexts)
        # Use one multiplier per class so contexts that collide in one class differ in others.
        multipliers = (
            mix64(np.arange(1, len(self.classes.shares) + 1, dtype=np.uint64)) | 1
        )
        for batch in _parts(len(tokens.words), batch_size):
            overlap = min(batch.start, max_lookback)
            window = TokenBatch(
                *(column[batch.start - overlap : batch.stop] for column in tokens)
            )
            hashes = np.array(
                [_hash_context(window, ctx)[overlap:] for ctx in self.contexts]
            )
            decisions = self.classes.choices(tokens.words[batch])
            rows = hashes.take(decisions.places, axis=1, mode="clip")
            rows *= _take_wrapped(multipliers, decisions.classes)
            rows >>= 65 - rows_per_table.bit_length()
            rows += table_offsets
            yield batch, rows.view(np.int64), decisions

    def _fetch(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Gather the weights at `rows` into the start of `buffer`.

        Copying whole rows stalls on cache misses a few rows at a time. Prefetching one element per
        row first overlaps many of those misses and loads the rows into the CPU cache.
        """
        _ = self.weights[:, 0][rows]
        return _take_wrapped(self.weights, rows, buffer[: len(rows)])


class Scorer(_HashedWeightTables):
    """An inference-only model with pre-exponentiated `weights`, so scoring needs no `exp` calls."""

    def log10_chances(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's word, given the preceding tokens."""
        log_probs = np.empty(len(tokens.words))
        buffer = _aligned_zeros(_CACHE_BLOCK_ROWS)
        for batch, rows, decisions in self._batches(tokens, _SCORING_BATCH_TOKENS):
            probs = np.empty(len(decisions.places), np.float32)
            for block in _parts(len(probs), _CACHE_BLOCK_ROWS):
                scores = _take_wrapped(self.classes.shares, decisions.classes[block])
                for table_rows in rows[:, block]:
                    scores *= self._fetch(table_rows, buffer)
                selected = _take_wrapped(
                    scores.ravel(), _flat_indices(decisions.members[block])
                )
                np.divide(selected, scores.dot(_ONES), out=probs[block])
            log_probs[batch] = np.bincount(decisions.places, np.log(probs)) / np.log(10)
        return log_probs


@dataclass
class MaxEnt(_HashedWeightTables):
    """Trainable weights on top of the class priors. Each context is a tuple of lookback offsets."""

    squared_gradients: np.ndarray

    @classmethod
    def untrained(
        cls, contexts: tuple[tuple[int, ...], ...], classes: WordClasses, hash_bits: int
    ) -> "MaxEnt":
        """Create a model with 2 ** `hash_bits` zero-initialized weight rows per context type."""
        n_rows = len(contexts) << hash_bits
        return cls(
            contexts, classes, _aligned_zeros(n_rows), np.ones(n_rows, np.float32)
        )

    def copy(self) -> "MaxEnt":
        """Return a copy that can be trained without modifying this model."""
        weights = _align_weights(self.weights)
        squared_gradients = self.squared_gradients.copy()
        return replace(self, weights=weights, squared_gradients=squared_gradients)

    def scorer(self) -> Scorer:
        """Snapshot the current weights as a reusable `Scorer`."""
        return Scorer(self.contexts, self.classes, np.exp(self.weights))

    def log10_chances(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's word, building a new `Scorer` per call."""
        return self.scorer().log10_chances(tokens)

    def learn(self, tokens: TokenBatch, lr: float) -> None:
        """Apply one sparse AdaGrad update per batch of `tokens`, with learning rate `lr`.

        Most rows are read by only one decision in a batch, so they are updated immediately, while
        still in cache. Updates to shared rows are deferred until their gradients are summed.
        """
        buffers = [_aligned_zeros(_CACHE_BLOCK_ROWS) for _ in self.contexts]
        for _, rows, decisions in self._batches(tokens):
            sum_sq, shared = self._claim(rows)
            shared_rows = rows.take(shared.leaders)
            shared_sum_sq = sum_sq.take(shared.leaders)
            # Mask shared rows for now: an infinite sum of squares gives a step size of 0.
            sum_sq.ravel()[shared.leaders] = sum_sq.ravel()[shared.followers] = np.inf
            batch_grads = np.empty((len(decisions.places), FANOUT), np.float32)
            for block in _parts(len(batch_grads), _CACHE_BLOCK_ROWS):
                scores = batch_grads[block]
                weights = list(map(self._fetch, rows[:, block], buffers))
                np.exp(reduce(partial(np.add, out=scores), weights), out=scores)
                scores *= _take_wrapped(self.classes.shares, decisions.classes[block])
                grads = np.multiply(
                    scores, _expand_to_rows(1 / scores.dot(_ONES)), out=scores
                )
                grads.ravel()[_flat_indices(decisions.members[block])] -= 1
                sum_sq[:, block] += _mean_squares(grads)
                for update_args in zip(
                    rows[:, block], weights, lr / np.sqrt(sum_sq[:, block])
                ):
                    self._move(*update_args, grads)
            self.squared_gradients[rows.ravel()] = sum_sq.ravel()
            grad_sums = shared.sums(batch_grads)
            for block in _parts(len(grad_sums), _CACHE_BLOCK_ROWS):
                idx = shared_rows[block]
                acc = shared_sum_sq[block] + _mean_squares(grad_sums[block])
                self.squared_gradients[idx] = acc
                self._move(
                    idx,
                    self._fetch(idx, buffers[0]),
                    lr / np.sqrt(acc),
                    grad_sums[block],
                )

    def _claim(self, rows: np.ndarray) -> tuple[np.ndarray, "_SharedRows"]:
        """Gather the squared gradients at `rows` and detect duplicate row indices.

        Overwrites those `squared_gradients` entries, so the caller must restore them. Each
        occurrence writes its position there, and the last write becomes the row's leader. This
        avoids a sort and touches only memory that is already in cache.
        """
        markers = self.squared_gradients.view(np.int32)
        positions = np.arange(rows.size, dtype=np.int32).reshape(rows.shape)
        sum_sq = np.empty(rows.shape, np.float32)
        leader_of = np.empty_like(positions)
        for table, table_rows in enumerate(rows):
            _take_wrapped(self.squared_gradients, table_rows, sum_sq[table])
            markers[table_rows] = positions[table]
            _take_wrapped(markers, table_rows, leader_of[table])
        return sum_sq, _SharedRows.among(positions.ravel(), leader_of.ravel())

    def _move(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        step_sizes: np.ndarray,
        grads: np.ndarray,
    ) -> None:
        updates = _expand_to_rows(step_sizes)
        limit = _MAX_LOGIT / len(self.contexts)
        updates *= grads
        weights -= updates
        weights.clip(-limit, limit, out=weights)
        self.weights.view(_ROW_DTYPE).put(rows, weights.view(_ROW_DTYPE), mode="wrap")


class _SharedRows(NamedTuple):
    """Weight rows used at multiple positions: one is in `leaders`, the rest are in `followers`.

    Positions are flat indices across all tables, so each decision has one position per table.
    """

    leaders: np.ndarray
    followers: np.ndarray
    followed: np.ndarray

    @classmethod
    def among(cls, positions: np.ndarray, leader_of: np.ndarray) -> "_SharedRows":
        """Group `positions` by leader, dropping singleton groups."""
        followers = np.flatnonzero(leader_of != positions)
        is_leader = np.zeros(len(positions), bool)
        leader_positions = _take_wrapped(leader_of, followers).astype(np.intp)
        is_leader[leader_positions] = True
        leaders = np.flatnonzero(is_leader)
        group_ids = np.empty_like(positions)
        group_ids[leaders] = positions[: len(leaders)]
        return cls(leaders, followers, _take_wrapped(group_ids, leader_positions))

    def sums(self, grads: np.ndarray) -> np.ndarray:
        """Sum the per-decision gradients for each shared row."""
        sums = _take_wrapped(grads, self.leaders)
        # View as complex numbers to add two columns per operation.
        pairs = grads.view(np.complex64)
        totals = sums.view(np.complex64).ravel()
        indices = np.arange(len(totals)).reshape(-1, FANOUT // 2)
        for block in _parts(len(self.followers), _CACHE_BLOCK_ROWS):
            updates = _take_wrapped(pairs, self.followers[block])
            np.add.at(
                totals,
                _take_wrapped(indices, self.followed[block]).ravel(),
                updates.ravel(),
            )
        return sums


def _aligned_zeros(n_rows: int) -> np.ndarray:
    """Allocate zeroed rows of one cache line each. With NumPy's alignment, each would span two."""
    row_bytes = _ROW_DTYPE.itemsize
    buffer = np.zeros((n_rows + 1) * row_bytes, np.uint8)
    start = -buffer.ctypes.data % row_bytes
    return (
        buffer[start : start + n_rows * row_bytes]
        .view(np.float32)
        .reshape(n_rows, FANOUT)
    )


def _align_weights(weights: np.ndarray) -> np.ndarray:
    aligned = _aligned_zeros(len(weights))
    aligned[:] = weights
    return aligned


def _parts(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _take_wrapped(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `values[indices % len(values)]`. Wrapping is faster than bounds checking."""
    return values.take(indices, 0, out, "wrap")


def _expand_to_rows(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a full row. Broadcasting is slower for rows this short."""
    return values.repeat(FANOUT).reshape(*values.shape, FANOUT)


def _flat_indices(members: np.ndarray) -> np.ndarray:
    """Return the index of each row's selected member in a flattened cache block."""
    return _ROW_OFFSETS[: len(members)] + members


def _hash_context(tokens: TokenBatch, context: tuple[int, ...]) -> np.ndarray:
    """Hash each token's context, left-padding documents with id 0. The high bits are well mixed."""
    hashes = np.ones(len(tokens.words), np.uint64)
    for offset in context:
        shifted = hashes[offset:]
        in_document = tokens.places[offset:] >= offset
        np.add(
            shifted, tokens.context_ids[: len(shifted)], out=shifted, where=in_document
        )
        hashes *= _HASH_MULTIPLIER
    return hashes


def _mean_squares(grads: np.ndarray) -> np.ndarray:
    return np.square(grads).dot(_ONES) / FANOUT
