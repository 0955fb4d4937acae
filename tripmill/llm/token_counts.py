"""Count byte-level BPE tokens without encoding the whole corpus.

Merges never cross pre-token boundaries, so each distinct pre-token is encoded only once. A
document's token count is the sum of frequency times token count over its pre-tokens.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from tripmill.llm.batches import as_list, slice_batches
from tripmill.llm.columns import doc_id, text_or_empty
from tripmill.llm.tokenizer_files import share_tokenizer
from tripmill.llm.vocabulary import (
    MAX_BROADCAST_ENTRIES,
    add_rare_entries,
    get_frequent_entries,
)
from tripmill.session import materialize

# The byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
_PRE_TOKEN_PATTERN = (
    "'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Blocks whose letters and digits are unchanged across recent Unicode versions. Regex engines may
# disagree outside these ranges, so such text falls back to the tokenizer's slower pre-tokenizer.
STABLE_UNICODE_RANGES = (
    r"\x00-\u052f\u1e00-\u206f\u20a0-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)
_CHUNK_CHARS = 1 << 18
_ENTRIES_PER_FLUSH = 500_000

_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "rare_entries": pa.list_(pa.string()),
        "rare_frequencies": pa.list_(pa.int32()),
    }
)


class PreTokenizer:
    """Splits text like a byte-level tokenizer, treating each added token as one pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or not pre_tokenizer.use_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        ):
            raise ValueError("counting by pre-token needs a plain byte-level tokenizer")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._tokenizer = tokenizer
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_token = re.compile(
            _PRE_TOKEN_PATTERN.format(**_stable_character_classes())
        )
        self._settled = re.compile(f"[{STABLE_UNICODE_RANGES}]*+")
        self._word_end = re.compile(r"\S(?=[ \n])")

    def split(self, text: str) -> Iterator[list[str]]:
        """Yield the pre-tokens of `text` in order, one chunk at a time."""
        for i, segment in enumerate(self._added.split(text)):
            if i % 2:
                yield [segment]
                continue
            boundaries = [0]
            while word_end := self._word_end.search(
                segment, boundaries[-1] + _CHUNK_CHARS
            ):
                boundaries.append(word_end.end())
            for start, end in pairwise([*boundaries, len(segment)]):
                yield self._split_passage(segment[start:end])

    def _split_passage(self, chunk: str) -> list[str]:
        if chunk.isascii() or self._settled.fullmatch(chunk):
            return self._pre_token.findall(chunk)
        spans = self._tokenizer.pre_tokenizer.pre_tokenize_str(chunk)
        return [chunk[start:end] for _, (start, end) in spans]

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens that `pre_token` encodes to."""
        return len(self._tokenizer.encode(pre_token, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using the given `tokenizers` file.

    Special tokens are not added, and any that appear in the text count as one token each. Token
    counts for up to `max_broadcast_entries` pre-tokens are broadcast; the rest use a shuffle join.

    Null or empty text has 0 bytes and 0 tokens, and invalid UTF-8 is tokenized as U+FFFD. Rows with
    null ids and duplicate rows are preserved. Other columns are ignored.
    """
    get_pre_tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path, PreTokenizer)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                for pre_tokens in get_pre_tokenizer().split(text):
                    counts.update(pre_tokens)
            if len(counts) > _ENTRIES_PER_FLUSH:
                yield _counts_to_batch(counts)
                counts.clear()
        yield _counts_to_batch(counts)

    @arrow_udf("long")
    def count_pieces(entries: pa.Array) -> pa.Array:
        return pa.array(map(get_pre_tokenizer().pieces, as_list(entries)), pa.int64())

    texts = docs.select(
        doc_id(),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(count_pre_tokens, "entry string, occurrences long")
        .groupBy("entry")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("entry"))
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        get_frequent_entries(vocabulary, max_broadcast_entries)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts: dict[str, int] = {}
        for batch in slice_batches(batches):
            if not piece_counts:
                piece_counts.update(
                    zip(
                        as_list(broadcast_vocab.value["entry"]),
                        as_list(broadcast_vocab.value["pieces"]),
                    )
                )
            rows = [
                _count_known_tokens(get_pre_tokenizer(), piece_counts, text)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["n_bytes"], *zip(*rows)], _PARTIAL_COUNTS_SCHEMA
            )

    partial_counts = texts.mapInArrow(
        compute_partial_counts,
        "doc_id long, n_bytes long, n_tokens long,"
        " rare_entries array<string>, rare_frequencies array<int>",
    )
    return add_rare_entries(partial_counts, vocabulary, {"n_tokens": col("pieces")})


def _stable_character_classes() -> dict[str, str]:
    """List the stable letters, numbers and whitespace, since `re` lacks Unicode properties."""
    stable_chars = re.findall(
        f"[{STABLE_UNICODE_RANGES}]", "".join(map(chr, range(0x10000)))
    )

    def chars_in_category(category: str) -> str:
        return "".join(
            char
            for char in stable_chars
            if unicodedata.category(char).startswith(category)
        )

    return {
        "L": chars_in_category("L"),
        "N": chars_in_category("N"),
        "S": r"\t-\r\x85" + chars_in_category("Z"),
    }


def _counts_to_batch(counter: Counter[str]) -> pa.RecordBatch:
    entries = pa.array(list(counter), pa.string())
    counts = pa.array(list(counter.values()), pa.int64())
    return pa.record_batch({"entry": entries, "occurrences": counts})


def _count_known_tokens(
    pre_tokenizer: PreTokenizer, piece_counts: dict[str, int], text: str
) -> tuple[int, list, list]:
    """Return the token count of known pre-tokens, plus the unknown ones and their frequencies."""
    frequencies: Counter[str] = Counter()
    for pre_tokens in pre_tokenizer.split(text):
        frequencies.update(pre_tokens)
    n_tokens, rare_frequencies = 0, {}
    for entry, frequency in frequencies.items():
        if n_pieces := piece_counts.get(entry):
            n_tokens += frequency * n_pieces
        else:
            rare_frequencies[entry] = frequency
    return n_tokens, list(rare_frequencies), list(rare_frequencies.values())
