"""Word shingling: MinHash signatures for candidate search and exact sets for verification.

Only ASCII letters are lowercased. A text with fewer words than the shingle size yields a single
shingle, and a text with no words yields none.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmill.llm.batches import (
    as_list,
    mix64,
    concat_ranges,
    slice_batches,
    split_words,
)
from tripmill.llm.numbering import get_shuffle_partitions
from tripmill.operators.combine import broadcast_if_small
from tripmill.session import materialize

SIGNATURE_LENGTH = 128
SIGNATURE_DTYPE = np.dtype("<u2")

_PARITY_BITS = 2048
_SHINGLES_PER_STEP = 1024
_SHINGLES_PER_TILE = 200_000


def sketch_texts(df: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Replace the `text` column with `n_shingles`, a MinHash `signature` and `parities`.

    The signature stores 16 bits of each MinHash value. Each shingle flips one bit of the parity
    bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference (Sandes et al., 2020). Shingles are deduplicated by 64-bit hash, which is
    exact unless two shingles in the same text collide.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=SIGNATURE_LENGTH, dtype=np.uint32
    )
    multipliers |= 1

    def compute_signature(shingles: np.ndarray) -> bytes:
        keys = shingles.astype(np.uint32) | 1
        min_hashes = np.full_like(multipliers, 0xFFFFFFFF)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            permuted = keys[start : start + _SHINGLES_PER_STEP, None] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_DTYPE).tobytes()

    def compute_parities(shingles: np.ndarray) -> bytes:
        flip_counts = np.bincount(
            (shingles >> 32).astype(np.intp) % _PARITY_BITS, minlength=_PARITY_BITS
        )
        return np.packbits(flip_counts & 1).tobytes()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = _hashed_shingle_sets(batch["text"], shingle_words)
            sketches = [
                pa.array(map(func, shingle_sets))
                for func in (len, compute_signature, compute_parities)
            ]
            yield pa.record_batch(
                batch.drop_columns("text").columns + sketches, schema.names
            )

    sketch_fields = StructType.fromDDL(
        "n_shingles long, signature binary, parities binary"
    )
    schema = StructType([*df.drop("text").schema, *sketch_fields])
    return df.mapInArrow(sketch_batches, schema)


def _hashed_shingle_sets(texts: pa.StringArray, shingle_words: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocab_hashes = map(xxhash.xxh3_64_intdigest, as_list(words.distinct))
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.codes]
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = concat_ranges(np.cumsum(words.counts) - words.counts, shingle_counts)
    word_counts = np.repeat(words.counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(
            shingles
            + word_hashes.take(starts + offset, mode="clip") * (offset < word_counts)
        )
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(shingle_counts)[:-1]))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def shingle_set(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the distinct shingles of `text` as unhashed byte strings."""
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    return set(map(b" ".join, zip(*shifted)))


def verify_candidates(
    candidates_df: DataFrame,
    vertices_df: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the labels of candidates with Jaccard >= `threshold`.

    `candidates_df` maps each `vertex` to its `partners`, possibly across several rows.
    `vertices_df` holds each vertex's `label`, `n_shingles` and `identity`, the join key for its
    `doc_id` and `text` in `texts_df`.

    Source vertices are hash-partitioned into tiles of bounded size. A tile receives each partner's
    text once, however many of its vertices reference it, and skips pairs it has already connected.
    """

    def union_arrays(col_name: str) -> Column:
        return array_distinct(flatten(collect_set(col_name)))

    sources_df = candidates_df.groupBy("vertex").agg(
        union_arrays("partners").alias("partners")
    )
    sources_df = materialize(
        sources_df.join(vertices_df.select("vertex", "n_shingles"), "vertex")
    )
    total_shingles = sources_df.agg(F.sum("n_shingles")).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    num_tiles = max(4 * num_partitions, math.ceil(total_shingles / _SHINGLES_PER_TILE))
    sources_df = sources_df.withColumn("tile", pmod(xxhash64("vertex"), lit(num_tiles)))
    partners_df = sources_df.groupBy("tile").agg(
        explode(union_arrays("partners")).alias("vertex")
    )
    assignments_df = sources_df.selectExpr("tile", "vertex", "false AS is_guest")
    assignments_df = assignments_df.union(
        partners_df.selectExpr("tile", "vertex", "true")
    )
    assignments_df = materialize(
        assignments_df.join(vertices_df.select("vertex", "label", "identity"), "vertex")
    )
    tile_texts_df = texts_df.join(broadcast_if_small(assignments_df), "identity").drop(
        "identity", "doc_id"
    )
    if texts_df.selectExpr("count(*) > count(DISTINCT doc_id)").first()[0]:
        tile_texts_df = tile_texts_df.distinct()

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for _, tile_rows in groupby(rows, itemgetter("tile")):
            if edges := list(_spanning_edges(tile_rows, shingle_words, threshold)):
                yield pa.record_batch(list(map(pa.array, zip(*edges))), ["a", "b"])

    adjacency_df = sources_df.selectExpr("tile", "vertex", "partners", "X'' AS text")
    return (
        tile_texts_df.withColumn("text", col("text").cast("binary"))
        .unionByName(adjacency_df, allowMissingColumns=True)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", asc_nulls_first("is_guest"), "vertex")
        .mapInArrow(verify_tiles, "a long, b long")
    )


def _spanning_edges(
    tile_rows: Iterable[dict], shingle_words: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Merge the labels of a tile's verified pairs with union-find and return (root, label) edges.

    Rows must arrive in order: adjacency lists, then source texts, then partner texts. Source
    shingle sets are held in memory, while partner texts are streamed.
    """
    sources_by_partner: dict[int, list[int]] = defaultdict(list)
    source_cache: dict[int, tuple[int, set[bytes]]] = {}
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    for row in tile_rows:
        if row["partners"] is not None:
            for partner in row["partners"]:
                sources_by_partner[partner].append(row["vertex"])
            continue
        shingles = shingle_set(row["text"], shingle_words)
        if not row["is_guest"]:
            source_cache[row["vertex"]] = (row["label"], shingles)
            continue
        for label, source_shingles in map(
            source_cache.get, sources_by_partner.pop(row["vertex"])
        ):
            min_root, max_root = sorted((find_root(label), find_root(row["label"])))
            if (
                min_root != max_root
                and _jaccard(shingles, source_shingles) >= threshold
            ):
                parents[max_root] = min_root
    return ((find_root(label), label) for label in list(parents))


def _jaccard(left: set[bytes], right: set[bytes]) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)
