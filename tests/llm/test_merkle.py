"""Tests for Merkle fingerprints (against a reference implementation) and edit detection."""

import re
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql.functions import col

from tests.llm.corpus import (
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
)
from tripmill.llm.merkle import (
    fingerprint_documents,
    locate_edits,
    merkle_tree,
    tree_similarity,
)


def reference_split_sentences(line: str) -> Iterator[str]:
    while line:
        boundaries = (i for i, char in enumerate(line[16:128], 16) if char in ".!?。")
        rest = line[next(boundaries, 128) :].lstrip(".!?。").lstrip(" \t\n\v\f\r")
        yield line[: len(line) - len(rest)]
        line = rest


def reference_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return sha256(":".join(parts).encode()).hexdigest()

    def hash_paragraph(line: str) -> str:
        return digest(
            "paragraph",
            *(
                digest("sentence", sentence)
                for sentence in reference_split_sentences(line)
            ),
        )

    def hash_section(section: str) -> str:
        return digest(
            "section", *map(hash_paragraph, re.split(r"\n(?!\r?\n)", section))
        )

    first, *rest = re.split(r"\n((?:\r?\n)+)", text or "")
    sections = [
        first,
        *(separator + body for separator, body in zip(rest[::2], rest[1::2])),
    ]
    return digest("document", *map(hash_section, sections))


def test_root_hashes_match_iff_texts_match(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["a\nb", "a\n\nb", "a\n\n\nb", "b\na", "a\nb\n", "a b", "\n"]),
    ]
    rows += [(7, "\n" * 1_000_000), (8, "a\r\n\r\n\r\nb\n\n")]
    rows += [(9, "😀" * 1000), (10, "a." * 500), (11, "漢字" * 20 + "。" + "かな" * 20)]
    trees_df = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    roots = to_multiset(trees_df.select("doc_id", "tree.root"))
    assert roots == to_multiset(
        (doc_id, reference_merkle_root(text)) for doc_id, text in rows
    )
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})


def test_tree_similarity_measures_sentence_overlap(spark):
    cases = [
        ("aaaa\nbb", "aaaa\nbb", 1.0),
        (None, "", 1.0),
        ("aaaa\nbb", "aaaa\n\nccc", 4 / 10),
        ("aaaa\nbb", "bb\naaaa", 6 / 7),
        ("a\n\nb", "c\n\nd", 0.0),
        ("", "a", 0.0),
        ("The first sentence stays. Old", "The first sentence stays. Fresh", 26 / 35),
        ("x" * 128 + "old", "x" * 128 + "fresh", 128 / 137),
    ]
    docs = documents(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], "other"
    )
    similarity = tree_similarity(merkle_tree(col("text")), merkle_tree(col("other")))
    assert to_multiset(docs.select("doc_id", similarity)) == to_multiset(
        enumerate(case[2] for case in cases)
    )


def test_locate_edits_finds_changed_paragraphs(spark):
    old = [(1, "😀 title\n\none\ntwo\n\nend"), (2, "same"), (3, "a\nb")]
    new = [
        (1, "😀 title\n\none\nTWO!\n\nend\nmore"),
        (2, "same"),
        (3, "b\na"),
        (None, "new"),
    ]
    edits_df = locate_edits(
        *(fingerprint_documents(documents(spark, rows)) for rows in (old, new))
    )
    assert to_multiset(edits_df) == to_multiset(
        [(1, 1, 2, 13, 17), (1, 2, 2, 23, 27), (None, 0, 0, 0, 3)]
    )
    assert new[0][1][13:17] == "TWO!"


def test_locate_edits_by_sentence_isolates_inserted_sentence(spark):
    first = "😀 opens the paragraph. "
    inserted = "This one was put in later! "
    last = "And that ends it."
    old = [(1, f"title\n{first}{last}")]
    new = [(1, f"title\n{first}{inserted}{last}\n")]
    trees = (fingerprint_documents(documents(spark, rows)) for rows in (old, new))
    assert to_multiset(locate_edits(*trees, by_sentence=True)) == to_multiset(
        [(1, 0, 1, 1, 29, 56)]
    )
    assert new[0][1][29:56] == inserted


def test_empty_input_returns_no_edits(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    assert locate_edits(empty_df, empty_df).collect() == []
