"""Test token counts, ids and decoded text against the `tokenizers` library on unsplit input."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
)
from tripmill.llm.bpe import (
    Codec,
    EncodedSegment,
    decode_documents,
    encode_documents,
    bisect_text,
)
from tripmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripmill.llm.token_counts import STABLE_UNICODE_RANGES, PreTokenizer, count_tokens
from tripmill.llm.tokenizer_files import tokenizer_path

# Synthetic edge cases for pre-tokenization, normalisation and BPE merges.
TEXT_FRAGMENTS = [
    *"a ab the 's 'll ! ' 1 2024 .".split(),
    *"é e\u0301 \u0323 Σ İ 漢字 😀 \u1100 \u1161 \U0001e4d0 \ua7cb".split(),
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x1c",
        "\x85",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *["a" * 150, "=" * 200, " " * 140, "\u0323" * 90, "ab" * 70],
]
ROWS = [
    *edge_case_rows(),
    *enumerate(
        [
            "".join(TEXT_FRAGMENTS),
            " ".join(TEXT_FRAGMENTS),
            "a" * 5001,
            "it's <|endoftext|> <|ENDOFTEXT|>",
        ]
    ),
]
text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def library(request) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(request.param))


@pytest.fixture(scope="module")
def codec(library) -> Codec:
    return Codec(library)


@pytest.mark.parametrize("frequent", [0, 40])
def test_token_counts_match_library(spark, frequent):
    path = tokenizer_path(BYTE_TOKENIZER)
    encode = Tokenizer.from_file(path).encode
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in ROWS
    ]
    assert to_multiset(
        count_tokens(with_conflicting_columns(documents(spark, ROWS)), path, frequent)
    ) == to_multiset(expected)


def test_pre_tokenizer_matches_library_on_stable_unicode_ranges():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    stable_chars = re.findall(
        f"[{STABLE_UNICODE_RANGES}]", "".join(map(chr, range(0x10000)))
    )
    text = "".join(f"a{char}1{char}!{char} {char}" for char in stable_chars)
    spans = tokenizer.pre_tokenizer.pre_tokenize_str(text)
    chunks = list(PreTokenizer(tokenizer).split(text))
    assert len(chunks) > 1
    assert sum(chunks, []) == [text[start:end] for _, (start, end) in spans]


def test_count_tokens_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path(WORD_TOKENIZER))


def test_token_ids_and_decoded_text_match_library(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    encodings = [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in ROWS
    ]
    expected = [
        (
            i,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, False),
        )
        for i, token_ids in encodings
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, ROWS)), path, 200, with_decoded=True
    )
    encoded_df = spark.createDataFrame(encoded_df.toArrow())
    assert to_multiset(encoded_df) == to_multiset(expected)
    assert to_multiset(decode_documents(encoded_df, path)) == to_multiset(
        (row[0], row[3]) for row in expected
    )


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(text_strategy, st.sampled_from([7, 100, 400]))
def test_concatenated_segments_match_full_text_encoding(
    library, codec, text, leaf_chars
):
    leaves = bisect_text(text, leaf_chars)
    packed_ids = codec.encode(pa.array(leaves)).to_pylist()
    merged = codec.concatenate(
        [
            EncodedSegment(leaf, np.frombuffer(buffer, "<u4"))
            for leaf, buffer in zip(leaves, packed_ids)
        ]
    )
    assert merged.ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_byte_level_encoding_round_trips():
    codec = Codec(Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)))
    assert codec.decode(codec.encode(pa.array(["", *TEXT_FRAGMENTS]))).to_pylist() == [
        "",
        *TEXT_FRAGMENTS,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, tokenizer_path(BYTE_TOKENIZER)).collect() == []
    assert encode_documents(empty_df, tokenizer_path(WORD_TOKENIZER)).collect() == []
