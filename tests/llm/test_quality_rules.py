"""Tests for quality rules, using reference counts and synthetic texts that each fail one rule."""

import re
from collections import Counter

from tests.llm.corpus import (
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.llm.columns import WORD_PATTERN
from tripmill.llm.quality_rules import Threshold, assess_quality, filter_by_quality


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rows = edge_case_rows() + list(
        enumerate(
            [
                "a a a",
                "a a a a",
                "a b c x a b c",
                "a b\nc a B c",
                "x\n\n \n \nx\nx\r\n#<|>",
            ]
        )
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    counts_df = assess_quality(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "quality.counts.*"
    )
    assert to_multiset(counts_df.select("doc_id", *count_columns)) == to_multiset(
        (i, *reference_quality_counts(text)) for i, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = generate_text(1, 120)
    words = generate_text(1, 120).split()
    lines = valid_text.split("\n")
    failing_texts = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join(words[:30] * 3),
        "odd_word_length": " ".join(word * 5 for word in words) + " the of",
        "too_many_symbols": " ".join(word + "#" for word in words) + " the of",
        "too_few_letters": " ".join(f"{word} {i:04}" for i, word in enumerate(words)),
        "no_stop_words": " ".join(word + "x" for word in words),
        "repeated_lines": valid_text + "\nMenu" * 13,
        "mostly_bullets": "\n".join("• " + line for line in lines),
        "cut_off_lines": "\n".join(line + "..." for line in lines),
    }
    rows = [
        (0, generate_text(1, 50), "en", None),
        *((1, text, "en", rule) for rule, text in failing_texts.items()),
    ]
    assessed_rows = assess_quality(documents(spark, rows, "lang", "expected")).collect()
    assert {
        row.expected: (row.quality.failed, row.quality.kept) for row in assessed_rows
    } == {
        None: ([], True),
        **{rule: ([rule], False) for rule in failing_texts},
    }


def test_language_specific_rule_skips_other_languages(spark):
    rows = [(1, "a b", "en"), (2, "a b", "fi"), (3, "a b", None), (4, "a b c", "en")]
    rules = [Threshold("short_english", "n_words", at_least=3, languages=("en",))]
    filtered_df = filter_by_quality(documents(spark, rows, "lang"), rules)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3, 4]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rows = edge_case_rows()
    expected_rows = [row for row in rows if len((row[1] or "").split()) >= 50]
    filtered_df = filter_by_quality(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(filtered_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
