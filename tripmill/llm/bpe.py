"""BPE encoding and decoding; long texts are encoded by tree concatenation.

A long text is recursively bisected, ignoring word boundaries, and its leaves are encoded by
different tasks. The encodings are then merged bottom-up. Each merge re-encodes a window around the
split point, doubling it until its ends match the encodings of both sides token for token.

Ids are packed as little-endian unsigned 32-bit integers: `numpy.frombuffer(token_ids, "<u4")`.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
)
from tokenizers import Tokenizer

from tripmill.llm.batches import (
    as_list,
    flat_bytes,
    to_list_array,
    slice_batches,
    split_words,
)
from tripmill.llm.columns import doc_id, text_key, text_or_empty
from tripmill.llm.tokenizer_files import share_tokenizer

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 4096
_INITIAL_WINDOW_SIZE = 64
# One matching token is enough to validate a BPE splice; the rest cover pre-tokenizer context.
_MIN_MATCHING_TOKENS = 8


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


class Codec:
    """A tokenizer that works on Arrow arrays and can merge the encodings of adjacent texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in ids], pa.string()
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._first_window = max(
            [_INITIAL_WINDOW_SIZE, *(2 * len(token) for token in added_tokens)]
        )
        # If whitespace is only a delimiter, a word's ids do not depend on its context.
        self._by_word = all(len(token.split()) == 1 for token in added_tokens) and all(
            np.array_equal(
                self._ids(f"{space}a{space}b"), np.r_[self._ids("a"), self._ids("b")]
            )
            for space in " \t\n\v\f\r"
        )
        self._word_ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        if not self._by_word:
            return pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        words = split_words(texts)
        distinct = as_list(words.distinct)
        packed = list(map(self._word_ids.get, distinct))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_words([distinct[i] for i in cache_misses])
        ):
            packed[i] = ids
            if (
                len(self._word_ids) < _MAX_CACHED_WORDS
                and len(distinct[i]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._word_ids[distinct[i]] = ids
        ids_per_word = pa.array(packed, pa.binary()).take(words.codes)
        return pc.binary_join(to_list_array(ids_per_word, words.counts), b"")

    def decode(self, packed: pa.BinaryArray) -> pa.StringArray:
        """Decode each row of packed token ids to text, keeping special tokens."""
        data, offsets = flat_bytes(packed)
        ids = data.view(_TOKEN_ID_DTYPE)
        counts = np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_list_array(self._tokens.take(ids), counts), " ")
        rows = to_list_array(ids, counts).to_pylist()
        texts = [self._tokenizer.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())

    def concatenate(self, leaves: Sequence[EncodedSegment]) -> EncodedSegment:
        """Merge consecutive segments into the encoding of their concatenated text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: EncodedSegment, right: EncodedSegment) -> EncodedSegment:
        """Re-encode a window around the boundary and splice it in where it matches both sides.

        A BPE encoding is correct if each pair of adjacent tokens occurs in some correct encoding
        (Berglund and van der Merwe, 2023), and the splice preserves that property.
        """
        radius = self._first_window
        while True:
            tail = left.text[-radius:]
            head = right.text[:radius]
            tail_ids = self._ids(tail)
            head_ids = self._ids(head)
            window = self._ids(tail + head)
            # Count the tokens at each end of the window that are unaffected by the other side.
            prefix_len = _common_prefix_length(window, tail_ids)
            suffix_len = _common_prefix_length(
                window[prefix_len:][::-1], head_ids[::-1]
            )
            left_replaced = len(tail_ids) - prefix_len
            right_replaced = len(head_ids) - suffix_len
            left_overlap = (
                _common_prefix_length(left.ids[::-1], tail_ids[::-1]) - left_replaced
            )
            right_overlap = _common_prefix_length(right.ids, head_ids) - right_replaced
            if (left_overlap >= _MIN_MATCHING_TOKENS or radius >= len(left.text)) and (
                right_overlap >= _MIN_MATCHING_TOKENS or radius >= len(right.text)
            ):
                ids = np.r_[
                    left.ids[: len(left.ids) - left_replaced],
                    window[prefix_len : len(window) - suffix_len],
                    right.ids[right_replaced:],
                ]
                return EncodedSegment(left.text + right.text, ids)
            radius *= 2

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = [
                word.decode()
                for word in words[chunk_start : chunk_start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
                * _TOKEN_ID_DTYPE.itemsize
            )
            yield from (
                data[start:end]
                for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row with a `tokenizers` BPE file into `doc_id`, `n_tokens` and packed `token_ids`.

    No special tokens are added. Texts longer than `leaf_chars` characters are distributed across
    tasks; shorter ones are not shuffled. `with_decoded` adds the round-trip text as `decoded`.

    A null or empty text has no token ids, and invalid UTF-8 is replaced with U+FFFD. Rows with a
    null `doc_id` and duplicate rows are preserved. Other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError(f"leaf_chars must be positive, not {leaf_chars}")
    get_codec = share_tokenizer(docs.sparkSession, tokenizer_path, Codec)
    schema = "doc_id long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )

    def build_output_batch(doc_ids: pa.Array, packed: pa.BinaryArray) -> pa.RecordBatch:
        decoded = {"decoded": get_codec().decode(packed)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "token_ids": packed, **decoded})

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield build_output_batch(batch["doc_id"], get_codec().encode(batch["text"]))

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            leaves = [
                bisect_text(text, leaf_chars) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("leaves", pa.array(leaves))

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.append_column("token_ids", get_codec().encode(batch["text"]))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        rows = leaves.sort_by("leaf").to_pylist()
        segments = [
            EncodedSegment(
                row["text"], np.frombuffer(row["token_ids"], _TOKEN_ID_DTYPE)
            )
            for row in rows
        ]
        packed = pa.array(
            [get_codec().concatenate(segments).ids.tobytes()], pa.binary()
        )
        result = build_output_batch(pa.array([rows[0]["doc_id"]], pa.int64()), packed)
        return pa.table(result.append_column("copies", pa.array([rows[0]["copies"]])))

    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    encoded_short = texts.filter(length("text") <= leaf_chars).mapInArrow(
        encode_short_texts, schema
    )
    encoded_long = (
        texts.filter(length("text") > leaf_chars)
        .withColumn("text_key", text_key(col("text")))
        .mapInArrow(
            split_into_leaves, "doc_id long, text_key binary, leaves array<string>"
        )
        .selectExpr("doc_id", "text_key", "posexplode(leaves) AS (leaf, text)")
        # This shuffle distributes the leaves and ensures duplicate rows are encoded only once.
        .groupBy("doc_id", "text_key", "leaf", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(
            encode_leaves,
            "doc_id long, text_key binary, leaf int, text string, copies long, token_ids binary",
        )
        .groupBy("doc_id", "text_key")
        .applyInArrow(merge_leaves, f"{schema}, copies long")
        .withColumn("copies", expr("explode(sequence(1, copies))"))
        .drop("copies")
    )
    n_tokens = expr(f"length(token_ids) div {_TOKEN_ID_DTYPE.itemsize} AS n_tokens")
    return encoded_short.union(encoded_long).select(
        "doc_id", n_tokens, *encoded_short.columns[1:]
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `encode_documents` output into `doc_id` and `text`; null `token_ids` give empty text."""
    get_codec = share_tokenizer(encoded.sparkSession, tokenizer_path, Codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    packed = encoded.select(doc_id(), coalesce("token_ids", lit(b"")).alias("ids"))
    return packed.mapInArrow(decode, "doc_id long, text string")


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect `text` into leaves of at most `leaf_chars` characters where possible.

    Never splits before a combining mark, as normalisation can move one arbitrarily far.
    """
    if len(text) > leaf_chars:
        for middle in range(len(text) // 2, len(text)):
            if not unicodedata.category(text[middle]).startswith("M"):
                return bisect_text(text[:middle], leaf_chars) + bisect_text(
                    text[middle:], leaf_chars
                )
    return [text]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return int(mismatches[0]) if len(mismatches) else size
