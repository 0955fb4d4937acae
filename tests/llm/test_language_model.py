"""Tests for the language model's token counts, probability normalization and use of context."""

import math
import random
import tracemalloc
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.llm.language_model import TrainingConfig, _Lexicon, train_language_model
from tripmill.llm.maxent import MaxEnt, TokenBatch
from tripmill.llm.word_classes import FANOUT, WordClasses
from tripmill.session import small_arrow_batches


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"<the end>"]


def generate_skip_gram_text(seed: int) -> str:
    """Generate text made of word triples in which the first word determines the third."""
    rng = random.Random(seed)
    id_pairs = [(rng.randrange(12), rng.randrange(12)) for _ in range(150)]
    return " ".join(
        f"call{word_id} filler{filler_id} answer{word_id}"
        for word_id, filler_id in id_pairs
    )


def test_counts_and_base_scores_match_reference(spark):
    train_rows = edge_case_rows()
    test_rows = [(1, "ONE unheard-of word"), (2, generate_text(2, 200))]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_rows)),
        TrainingConfig(frequent=50),
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        frequencies = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return (
            doc_id,
            len(frequencies),
            sum(count > 0 for count in frequencies),
            round(base_score, 4),
        )

    scored_rows = model.score(
        with_conflicting_columns(documents(spark, train_rows + test_rows))
    ).collect()
    actual = Counter((*row[:3], round(row.base_score, 4)) for row in scored_rows)
    assert actual == Counter(build_expected_row(*row) for row in train_rows + test_rows)
    assert all(math.isfinite(row.score) and row.score < 0 for row in scored_rows)


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark):
    model = train_language_model(
        documents(
            spark, [(seed, generate_skip_gram_text(seed)) for seed in range(1500)]
        )
    )
    words = generate_skip_gram_text(-5000).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = sorted(model.score(documents(spark, rows)).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score
    # Without the skip-gram feature, each word's probability would be at most 1/12.
    assert original.score / original.n_tokens > math.log10(1 / 12)


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 5000])
def test_probabilities_start_as_unigrams_and_always_sum_to_one(size):
    rng = np.random.default_rng(0)
    unigram_probs = rng.dirichlet(np.ones(size))
    model = MaxEnt.untrained(
        ((1,), (1, 2)), WordClasses.by_mass(unigram_probs), hash_bits=8
    )
    words = np.c_[np.zeros((size, 2), int), np.arange(size)].ravel()
    tokens = TokenBatch(words, words.astype(np.uint32) + 7, np.tile([0, 1, 2], size))
    assert 10 ** model.log10_chances(tokens)[2::3] == pytest.approx(
        unigram_probs, rel=1e-5
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    assert (10 ** model.log10_chances(tokens)[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_context_distinguishes_long_tail_words(spark):
    def generate_bigram_text(seed: int) -> str:
        """Generate pairs from 1,000 equally rare words; the first word determines the second."""
        word_ids = random.Random(seed).choices(range(500), k=200)
        return " ".join(f"call{i} answer{i}" for i in word_ids)

    model = train_language_model(
        documents(spark, [(seed, generate_bigram_text(seed)) for seed in range(1000)])
    )
    positives = [(i, f"call{i} answer{i}") for i in range(500)]
    negatives = [(500 + i, f"call{i} answer{(i + 1) % 500}") for i in range(500)]
    scores = [
        row.score
        for row in sorted(
            model.score(documents(spark, positives + negatives)).collect()
        )
    ]
    assert np.mean(np.greater(scores[:500], scores[500:])) > 0.98


def generate_frequent_word_texts() -> list[str]:
    """Generate a corpus in which each of 5,000 words occurs 40 times."""
    words = [f"common{i}" for i in range(5000)]
    return [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(40)
    ]


def pairwise_win_rate(
    spark, model, positives: list[str], negatives: list[str]
) -> float:
    """Return the fraction of pairs where the positive's lift beats the negative's by over 0.01."""
    rows = sorted(
        model.score(documents(spark, enumerate(positives + negatives))).collect()
    )
    lifts = np.array([row.score - row.base_score for row in rows])
    return np.mean(lifts[: len(positives)] > lifts[len(positives) :] + 0.01)


def test_rare_words_are_distinct_contexts(spark):
    positives = [f"call{i} answer{i % 10}" for i in range(200)]
    negatives = [f"call{i} answer{(i + 1) % 10}" for i in range(200)]
    model = train_language_model(
        documents(spark, enumerate(generate_frequent_word_texts() + positives * 30))
    )
    assert pairwise_win_rate(spark, model, positives, negatives) > 0.95


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(frequent=50)], ids=["named", "hashed"]
)
def test_context_predicts_next_rare_word(spark, training):
    positives = [f"call{i % 50} answer{i}" for i in range(200)]
    negatives = [f"call{i % 50} answer{(i + 1) % 200}" for i in range(200)]
    model = train_language_model(
        documents(spark, enumerate(generate_frequent_word_texts() + positives * 30)),
        training,
    )
    assert pairwise_win_rate(spark, model, positives, negatives) > 0.95


def test_frequent_hashed_and_unseen_word_probabilities_sum_to_one(spark):
    words = [f"word{i}" for i in range(40)]
    texts = [word for frequency, word in enumerate(words, 1) for _ in range(frequency)]
    model = train_language_model(
        documents(spark, enumerate(texts)), TrainingConfig(frequent=20)
    )
    counts = Counter(texts) + Counter({"": len(texts)})
    batch = pa.record_batch({"text": list(counts)})
    [(*_, tokens)] = model.lexicon.read([batch])
    probs = model.lexicon.shares
    vocab_size = len(model.lexicon.entries)
    word_ids = tokens.words[tokens.places == 0]
    smoothed_counts = np.bincount(
        word_ids, [count + 1 for count in counts.values()], len(probs)
    )
    smoothed_counts[vocab_size:] += 1 / (len(probs) - vocab_size)
    assert 0 < vocab_size < len(probs) - 1
    assert probs == pytest.approx(smoothed_counts / (counts.total() + len(counts) + 1))


def test_weight_tables_grow_with_corpus_size(spark):
    def count_weight_rows(num_docs: int) -> int:
        docs = documents(spark, enumerate(["a b " * 5000] * num_docs))
        return len(train_language_model(docs).maxent.weights)

    assert count_weight_rows(300) > count_weight_rows(1)


def test_model_trained_on_empty_input_returns_zero_scores(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).collect() == []


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_document_tokens(words: np.ndarray) -> TokenBatch:
    return TokenBatch(words, words.astype(np.uint64) + 1, np.arange(len(words)))


def test_training_memory_does_not_grow_with_text_length():
    model = MaxEnt.untrained(
        TrainingConfig().contexts, WordClasses.by_mass(np.ones(16)), hash_bits=8
    )
    short_doc, long_doc = (
        make_document_tokens(np.arange(size) % 16) for size in (20_000, 400_000)
    )
    baseline_peak = measure_peak_memory(lambda: model.learn(short_doc, 0.1))
    assert measure_peak_memory(lambda: model.learn(long_doc, 0.1)) < 1.5 * baseline_peak


def test_lexicon_read_does_not_copy_vocabulary():
    entries = pa.array([b"word%d" % rank for rank in range(200_000)])
    lexicon = _Lexicon(entries, np.zeros(len(entries) + 1), np.ones(len(entries) + 1))
    batches = [pa.record_batch({"text": ["word199999 other WORD7"]})]
    [(_, _, ranks, _)] = lexicon.read(batches)
    assert ranks.tolist() == [199_999, 200_000, 7, 200_000]
    assert measure_peak_memory(lambda: list(lexicon.read(batches))) < entries.nbytes


def test_token_probabilities_are_independent_of_document_offset():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(
        TrainingConfig().contexts, WordClasses.by_mass(np.ones(500)), hash_bits=8
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    words = rng.integers(500, size=10_000)
    full_scores, suffix_scores = (
        model.log10_chances(make_document_tokens(part))
        for part in (words, words[1000:])
    )
    assert full_scores[1003:] == pytest.approx(suffix_scores[3:])


def test_small_arrow_batches_limits_batch_size_and_restores_conf(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "lpad(id, 10000, 'a') AS text"
    )
    with small_arrow_batches(spark):
        assert (
            max(
                size
                for (size,) in texts_df.mapInArrow(
                    get_batch_sizes, "size long"
                ).collect()
            )
            < 5 << 20
        )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_lexicon_read_hashes_only_rare_words(monkeypatch):
    entries = pa.array([b"", *(b"word%d" % rank for rank in range(1, 50_000))])
    lexicon = _Lexicon(entries, np.zeros(len(entries) + 1), np.ones(len(entries) + 1))
    hashed_entries = []
    original_digest = xxhash.xxh64_intdigest

    def digest_spy(entry: bytes, seed: int) -> int:
        hashed_entries.append(entry)
        return original_digest(entry, seed)

    monkeypatch.setattr(xxhash, "xxh64_intdigest", digest_spy)
    texts = ["\t word49999 other\n\nWORD7 ", "", " \r", "other word49999"]
    [(_, _, ranks, tokens)] = lexicon.read([pa.record_batch({"text": texts})])
    expected = [
        b"word49999",
        b"other",
        b"word7",
        b"",
        b"",
        b"",
        b"other",
        b"word49999",
        b"",
    ]
    assert ranks.tolist() == [49_999, 50_000, 7, 0, 0, 0, 50_000, 49_999, 0]
    assert tokens.context_ids.tolist() == [
        original_digest(entry, 42) for entry in expected
    ]
    assert hashed_entries == [b"other"]


@pytest.mark.parametrize("hash_bits, rate", [(4, 0.1), (16, 0.1), (16, 20.0)])
def test_batch_update_matches_reference_adagrad_step(hash_bits, rate):
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(
        TrainingConfig().contexts, WordClasses.by_mass(np.ones(3000)), hash_bits
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    tokens = make_document_tokens(rng.zipf(1.2, 4000) % 3000)
    [(_, rows, choices)] = model._batches(tokens)

    unnormalized_probs = np.exp(model.weights[rows].sum(axis=0, dtype=float))
    unnormalized_probs *= model.classes.shares[choices.classes]
    errors = (
        unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)
        - np.eye(FANOUT)[choices.members]
    )
    gradients = np.zeros(model.weights.shape)
    for feature_rows in rows:
        np.add.at(gradients, feature_rows, errors)
    squared_gradients = 1 + np.mean(gradients**2, axis=1)
    weights = np.clip(
        model.weights - rate * gradients / np.sqrt(squared_gradients)[:, None], -10, 10
    )

    model.learn(tokens, rate)
    np.testing.assert_allclose(model.squared_gradients, squared_gradients, rtol=1e-4)
    np.testing.assert_allclose(model.weights, weights, atol=1e-4 * rate)


def test_training_cleans_up_weight_update_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for root in local_dirs
            for file in Path(root.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    model = train_language_model(
        documents(spark, enumerate(generate_frequent_word_texts()))
    )
    remaining_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - files_before
    )
    assert remaining_bytes < model.maxent.weights.nbytes


def test_lexicon_read_does_not_rescan_vocabulary_per_slice(monkeypatch):
    entries = pa.array([b"word%d" % rank for rank in range(200_000)])
    lexicon = _Lexicon(entries, np.zeros(len(entries) + 1), np.ones(len(entries) + 1))
    lookup_sizes, original_index_in = [], pc.index_in

    def index_in_spy(values: pa.Array, value_set: pa.Array) -> pa.Array:
        lookup_sizes.append(len(values) + len(value_set))
        return original_index_in(values, value_set=value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    [(_, _, ranks, _)] = lexicon.read(
        [pa.record_batch({"text": ["word199999 other WORD7"]})]
    )
    assert ranks.tolist() == [199_999, 200_000, 7, 200_000]
    assert sum(lookup_sizes) < len(entries) / 3


def test_training_memory_does_not_grow_with_weight_table_size():
    classes = WordClasses.by_mass(np.ones(16))
    tokens = make_document_tokens(np.arange(2000) % 16)
    small_model, large_model = (
        MaxEnt.untrained(((1,),), classes, hash_bits) for hash_bits in (8, 20)
    )
    baseline_peak = measure_peak_memory(lambda: small_model.learn(tokens, 0.1))
    assert (
        measure_peak_memory(lambda: large_model.learn(tokens, 0.1))
        < 1.5 * baseline_peak
    )
