"""Merkle tree document fingerprints (Merkle, 1987), using only built-in Spark functions.

The tree levels are document, section, paragraph and sentence. Each line is a paragraph; consecutive
blank lines form one paragraph and start a new section. Equal root hashes imply equal texts, and
edits are located by traversing the subtrees that differ.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
)

from tripmill.llm.columns import let, prefix_scan, total, text_or_empty
from tripmill.session import materialize

_SECTION_BREAK = r"\n(?<!\n\r?\n)(?=\r?\n)"
_PARAGRAPH_BREAK = r"\n(?!\r?\n)"
# A sentence ends at the first terminator after its 16th character, or else after 128 characters.
_SENTENCE_PATTERN = r"(?s).{1,16}+[^.!?。]{0,112}+[.!?。]*+\s*+"
_DIGEST_CHARS = 64


def merkle_tree(text: Column) -> Column:
    """Build a struct of `root` and `sections`, with nested `paragraphs` and `sentences`.

    Every node has a `digest` and a length in `chars`, which for paragraphs and sections includes
    the trailing newline. Each level has its own hash prefix for domain separation, so a paragraph
    cannot collide with a section. Null text is treated as empty.
    """

    def hash_node(level: str, content: Column) -> Column:
        return sha2(concat_ws(":", lit(level), content), 256)

    def build_node(
        level: str, content: Column, chars: Column, *children: Column
    ) -> Column:
        return struct(
            hash_node(level, content).alias("digest"), chars.alias("chars"), *children
        )

    def build_branch(
        level: str, segment: Column, children: Column, field: str
    ) -> Column:
        chars = length(segment) + 1
        return let(
            children,
            lambda arr: build_node(level, arr["digest"], chars, arr.alias(field)),
        )

    def build_paragraph(line: Column) -> Column:
        sentences = regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0)
        leaves = transform(sentences, lambda s: build_node("sentence", s, length(s)))
        return build_branch("paragraph", line, leaves, "sentences")

    def build_section(segment: Column) -> Column:
        paragraphs = transform(split(segment, _PARAGRAPH_BREAK), build_paragraph)
        return build_branch("section", segment, paragraphs, "paragraphs")

    def build_tree(sections: Column) -> Column:
        root = hash_node("document", sections["digest"])
        return struct(root.alias("root"), sections.alias("sections"))

    return let(
        transform(split(coalesce(text, lit("")), _SECTION_BREAK), build_section),
        build_tree,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each row's `merkle_tree` as `tree`, replacing any existing column of that name.

    The tree depends only on the text, so null ids and duplicate rows need no special handling.
    """
    return docs.withColumn("tree", merkle_tree(text_or_empty()))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return 1 for equal roots, otherwise the weighted Jaccard similarity of the sentence sets.

    Sentences are weighted by length. A root mismatch adds one character to the denominator, so
    texts with the same sentences in a different order score just below 1.
    """

    def get_leaf_keys(tree: Column) -> Column:
        # Use string keys: Spark's array set functions hash strings but compare structs pairwise.
        sentences = _flatten_sentences(tree["sections"])
        return transform(sentences, lambda leaf: concat(leaf["digest"], leaf["chars"]))

    def sum_chars(keys: Column) -> Column:
        suffix_start = lit(_DIGEST_CHARS + 1)
        return total(
            transform(keys, lambda key: substr(key, suffix_start).cast("long"))
        )

    def weighted_jaccard(pair: Column) -> Column:
        intersection = array_intersect(pair[0], pair[1])
        union = array_union(pair[0], pair[1])
        return sum_chars(intersection) / (sum_chars(union) + 1)

    similarity = let(array(get_leaf_keys(left), get_leaf_keys(right)), weighted_jaccard)
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(
    old: DataFrame, new: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Find paragraphs in `new` that are missing from the document with the same id in `old`.

    Both inputs come from `fingerprint_documents`; the text is not read. Only roots and sections
    that differ are traversed. Returns `doc_id`, zero-based `section` and `paragraph` indices, and
    `start` and `end` offsets in code points. With `by_sentence`, returns each new `sentence` in
    those paragraphs instead. Swap the arguments to find deletions.

    A document whose id is null or missing from `old` is entirely new. For duplicate ids in `old`,
    a paragraph may match any of those rows; for duplicate ids in `new`, each row is reported.
    """

    def explode_children(
        nodes: DataFrame, array_col: str, pos_col: str, *cols: str
    ) -> DataFrame:
        offsets = prefix_scan(col(f"{array_col}.chars"), operator.add)
        zipped = arrays_zip(col(array_col).alias("node"), offsets.alias("offset"))
        return (
            nodes.select(
                "doc_id", *cols, "start", posexplode(zipped).alias(pos_col, "child")
            )
            .filter("child.node IS NOT NULL")
            .selectExpr(
                "doc_id",
                *cols,
                pos_col,
                "start + child.offset AS start",
                "child.node.*",
            )
        )

    def drop_unchanged(nodes: DataFrame, digests: Column) -> DataFrame:
        existing = previous.select(
            "doc_id", explode(array_distinct(digests)).alias("digest")
        )
        return nodes.join(existing, ["doc_id", "digest"], "left_anti")

    old, new = (df.select("doc_id", "tree.*") for df in (old, new))
    changed = materialize(new.join(old, ["doc_id", "root"], "left_anti"))
    previous = old.join(changed, "doc_id", "left_semi")
    sections = explode_children(
        changed.withColumn("start", lit(0)), "sections", "section"
    )
    sections = drop_unchanged(sections, col("sections.digest"))
    paragraphs = explode_children(sections, "paragraphs", "paragraph", "section")
    paragraphs = drop_unchanged(paragraphs, flatten("sections.paragraphs")["digest"])
    path_cols = ("section", "paragraph")
    if not by_sentence:
        return paragraphs.selectExpr(
            "doc_id", *path_cols, "start", "start + chars - 1 AS end"
        )
    sentences = explode_children(paragraphs, "sentences", "sentence", *path_cols)
    sentences = drop_unchanged(sentences, _flatten_sentences(col("sections"))["digest"])
    return sentences.selectExpr(
        "doc_id", *path_cols, "sentence", "start", "start + chars AS end"
    )


def _flatten_sentences(sections: Column) -> Column:
    return flatten(flatten(sections["paragraphs"])["sentences"])
