"""Train a maximum-entropy language model on a corpus and score documents with it.

Tokens are ASCII-lowercased words plus one end token per document. All token counts are exact.
Each frequent entry is a model outcome. Rare entries are hashed into buckets, which are additional
outcomes whose number grows with the vocabulary. Colliding entries share a bucket's probability in
proportion to their add-one counts. One extra pseudocount covers all unseen words and is spread
evenly over the buckets.

Training uses iterative parameter mixing (McDonald et al., 2010). In each round, every task runs
gradient steps on its own partition, and Spark aggregates the weight updates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import repeat, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log10, pmod, xxhash64

from tripmill.llm.batches import (
    EncodedWords,
    as_list,
    to_list_array,
    concat_ranges,
    slice_batches,
)
from tripmill.llm.columns import doc_id, text_or_empty
from tripmill.llm.maxent import MaxEnt, Scorer, TokenBatch
from tripmill.llm.vocabulary import (
    MAX_BROADCAST_ENTRIES,
    add_rare_entries,
    get_frequent_entries,
)
from tripmill.llm.word_classes import FANOUT, WordClasses
from tripmill.llm.word_ranks import WordRankIndex
from tripmill.session import materialize, small_arrow_batches

# Each slice builds a hash table of entries, so larger slices amortise that cost.
_SLICE_BYTES = 6 << 20
_BLOCK_ROWS = 2048
_FAN_IN = 128
_MIN_HASH_BITS = 15
_LARGE_RARE_VOCAB_SIZE = 1 << 16
# The seed of Spark's `xxhash64`.
_SEED = 42


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Training runs one epoch, split into `waves` rounds.

    The default `contexts` are the bigram, the trigram and two skip-grams. Each context word is
    represented by the hash of its bytes. Unless `hash_bits` is set, the weight tables grow with
    the corpus. The top `frequent` entries are broadcast to every task; the rest are hashed.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int | None = None
    waves: int = 2
    learning_rate: float = 0.1
    frequent: int = MAX_BROADCAST_ENTRIES


@dataclass
class _Lexicon:
    """Frequent entries ordered by rank. `log_counts` has a trailing element for all other entries.

    `shares` holds each outcome's add-one unigram probability: ranks first, then hash buckets.
    """

    entries: pa.BinaryArray
    log_counts: np.ndarray
    shares: np.ndarray
    hashes: np.ndarray = field(init=False)
    ranks: WordRankIndex = field(init=False)

    def __post_init__(self) -> None:
        self.hashes = np.r_[_hash_entries(self.entries), 0]
        self.ranks = WordRankIndex(self.entries)

    @cached_property
    def log_shares(self) -> np.ndarray:
        return np.log10(self.shares)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each batch slice with its rare `EncodedWords`, token ranks and `TokenBatch`."""
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            yield batch, *self._look_up(*_tokenize(batch["text"]))

    def _look_up(self, entries: pa.BinaryArray, counts: np.ndarray) -> tuple:
        n_frequent = len(self.entries)
        ranks = self.ranks.of(entries)
        rare_indices = np.flatnonzero(ranks == n_frequent)
        encoded = entries.take(rare_indices).dictionary_encode()
        rare_counts = np.diff(rare_indices.searchsorted(np.cumsum(counts)), prepend=0)
        rare = EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), rare_counts)
        outcomes = ranks.astype(np.uint32)
        hashes = self.hashes[ranks]
        hashes[rare_indices] = rare_hashes = _hash_entries(rare.distinct)[rare.codes]
        outcomes[rare_indices] = n_frequent + rare_hashes % (
            len(self.shares) - n_frequent
        )
        return (
            rare,
            ranks,
            TokenBatch(outcomes, hashes.view(np.uint64), concat_ranges(0, counts)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a DataFrame of token counts, plus the components broadcast to tasks."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    maxent: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and the log10 probability `score` for each row.

        `n_known` counts tokens seen in training, and `base_score` is the score under an add-one
        unigram model. A null or empty text has only an end token. Rows with a null `doc_id` and
        duplicate rows are preserved. Other columns are ignored.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.maxent.scorer())
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon, scorer = broadcast.value
            return starmap(
                partial(_aggregate_document_scores, lexicon, scorer),
                lexicon.read(batches),
            )

        partial_scores = docs.select(
            doc_id(), text_or_empty().alias("text")
        ).mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_known long, log_counts double, lift double,"
            " rare_entries array<binary>, rare_frequencies array<long>",
        )
        rare_entry_exprs = {
            "n_known": lit(1),
            "log_counts": log10(col("occurrences") + 1),
        }
        log_mass = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = col("log_counts") - col("n_tokens") * log_mass
        with small_arrow_batches(docs.sparkSession):
            totals = add_rare_entries(partial_scores, self.vocabulary, rare_entry_exprs)
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Build the vocabulary and train a model on every token in `docs`.

    A null text has only an end token, and rows are not deduplicated. If `docs` is empty, every
    token is unseen and has probability 1. The counts are exact, but the weights vary slightly with
    partitioning, row order and the number of cores.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    vocabulary = materialize(
        texts.mapInArrow(_count_occurrences, "entry binary, occurrences long")
        .groupBy("entry")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(occurrences), 0)", "count(*)"
    ).first()
    frequent = get_frequent_entries(vocabulary, config.frequent)
    lexicon = _build_lexicon(vocabulary, frequent, n_distinct - len(frequent))
    classes = WordClasses.by_mass(lexicon.shares)

    hash_bits = _hash_bits(n_tokens) if config.hash_bits is None else config.hash_bits
    model = MaxEnt.untrained(config.contexts, classes, hash_bits)
    # Each task returns all weights, so give it at least as many tokens, unless cores would be idle.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, n_tokens // max(config.waves * model.weights.size, 1))
    for round_index in range(config.waves):
        round_texts = texts.filter(
            pmod(xxhash64("doc_id"), lit(config.waves)) == round_index
        )
        with small_arrow_batches(docs.sparkSession):
            _train_round(
                model, lexicon, round_texts.coalesce(n_tasks), config.learning_rate
            )
    return LanguageModel(vocabulary, n_tokens, n_distinct, lexicon, model)


def _hash_bits(n_tokens: int) -> int:
    """Return hash bits for about 32 * sqrt(n_tokens) rows; sublinear as each task holds the tables."""
    return max(round(math.log2(32 * math.sqrt(n_tokens + 1))), _MIN_HASH_BITS)


def _hash_entries(entries: pa.BinaryArray) -> np.ndarray:
    """Hash each entry, matching the output of Spark's `xxhash64`."""
    digests = map(xxhash.xxh64_intdigest, as_list(entries), repeat(_SEED))
    return np.fromiter(digests, np.uint64, len(entries)).view(np.int64)


def _tokenize(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened tokens of all texts and the token count per text.

    Words are never empty, so the empty string after an appended space serves as the end token.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.flatten().cast(pa.binary()), tokens.value_lengths().to_numpy().astype(
        np.int64
    )


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        token_counts = _tokenize(batch["text"])[0].value_counts()
        yield pa.record_batch(token_counts.flatten(), names=["entry", "occurrences"])


def _build_lexicon(vocabulary: DataFrame, frequent: pa.Table, rare: int) -> _Lexicon:
    """Build a lexicon with one hash bucket per rare entry, or one per 16 if `rare` is large."""
    n_buckets = max(min(rare, _LARGE_RARE_VOCAB_SIZE), rare // FANOUT, 1)
    sums = (
        vocabulary.groupBy(pmod(xxhash64("entry"), lit(n_buckets)).alias("outcome"))
        .agg(F.sum(col("occurrences") + 1).alias("mass"))
        .toArrow()
    )
    entries = frequent["entry"].combine_chunks()
    masses = frequent["occurrences"].to_numpy() + 1
    bucket_masses = np.bincount(
        sums["outcome"].to_numpy(), sums["mass"].to_numpy(), n_buckets
    )
    frequent_bucket_masses = np.bincount(
        _hash_entries(entries) % n_buckets, masses, n_buckets
    )
    outcome_masses = np.r_[
        masses, bucket_masses - frequent_bucket_masses + 1 / n_buckets
    ]
    return _Lexicon(
        entries, np.r_[np.log10(masses), 0], outcome_masses / outcome_masses.sum()
    )


def _train_round(
    model: MaxEnt, lexicon: _Lexicon, texts: DataFrame, learning_rate: float
) -> None:
    """Update each weight row in place by the mean task delta, weighted by squared gradients."""
    broadcast = texts.sparkSession.sparkContext.broadcast((lexicon, model))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (local_lexicon, base_model), local_model, task_id = (
            broadcast.value,
            None,
            TaskContext.get().partitionId(),
        )
        for *_, tokens in local_lexicon.read(batches):
            local_model = local_model or base_model.copy()
            local_model.learn(tokens, learning_rate)
        if local_model:
            for block_start in range(0, len(local_model.weights), _BLOCK_ROWS):
                rows = slice(block_start, block_start + _BLOCK_ROWS)
                sq_grads = (
                    local_model.squared_gradients[rows]
                    - base_model.squared_gradients[rows]
                )
                weighted_deltas = (
                    local_model.weights[rows] - base_model.weights[rows]
                ) * sq_grads[:, None]
                sums = np.c_[weighted_deltas, sq_grads, sq_grads > 0].tobytes()
                yield pa.record_batch(
                    {"block": [block_start], "task": [task_id], "sums": [sums]}
                )

    def sum_updates(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        sums = sum(np.frombuffer(part, np.float32) for part in as_list(group["sums"]))
        return (
            group.drop_columns("sums")
            .slice(0, 1)
            .append_column("sums", [[sums.tobytes()]])
        )

    updates = texts.mapInArrow(train_partition, "block long, task long, sums binary")
    n_tasks = texts.rdd.getNumPartitions()
    tasks_per_group = 1
    while tasks_per_group < n_tasks:
        tasks_per_group *= _FAN_IN
        grouped = updates.groupBy("block", expr(f"task div {tasks_per_group}"))
        updates = grouped.applyInArrow(sum_updates, updates.schema)
    totals_rdd = updates.rdd
    for block_start, _, sums in totals_rdd.toLocalIterator(prefetchPartitions=True):
        rows = slice(block_start, block_start + _BLOCK_ROWS)
        total = np.frombuffer(sums, np.float32).reshape(-1, FANOUT + 2)
        sq_grads, n_contributors = total[:, FANOUT], total[:, FANOUT + 1]
        model.weights[rows] += (
            total[:, :FANOUT] / np.where(sq_grads > 0, sq_grads, 1)[:, None]
        )
        model.squared_gradients[rows] += sq_grads / np.maximum(n_contributors, 1)
    # The shuffle files would otherwise stay on disk until a later garbage collection.
    totals_rdd.cleanShuffleDependencies(blocking=True)
    broadcast.destroy()


def _aggregate_document_scores(
    lexicon: _Lexicon,
    scorer: Scorer,
    batch: pa.RecordBatch,
    rare: EncodedWords,
    ranks: np.ndarray,
    tokens: TokenBatch,
) -> pa.RecordBatch:
    """Aggregate frequent-token statistics and the lift over the unigram baseline per document."""
    doc_starts = np.flatnonzero(tokens.places == 0)
    counts = np.diff(doc_starts, append=len(ranks))
    lifts = scorer.log10_chances(tokens) - lexicon.log_shares[tokens.words]
    rare_doc_indices = np.repeat(np.arange(len(batch)), rare.counts)
    pairs, frequencies = np.unique(
        rare_doc_indices << 32 | rare.codes, return_counts=True
    )
    entries_per_doc = np.bincount(pairs >> 32, minlength=len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "n_known": counts - rare.counts,
            "log_counts": np.add.reduceat(lexicon.log_counts[ranks], doc_starts),
            "lift": np.add.reduceat(lifts, doc_starts),
            "rare_entries": to_list_array(
                rare.distinct.take(pairs & 0xFFFFFFFF), entries_per_doc
            ),
            "rare_frequencies": to_list_array(frequencies, entries_per_doc),
        }
    )
