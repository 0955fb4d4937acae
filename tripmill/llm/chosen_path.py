"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples coordinates of the MinHash signature, 1 / threshold of them on average, and
routes each text to the child for its MinHash value at each one. Similar texts keep colliding while
others diverge. Small nodes are compared exhaustively. Larger ones are split further: with shuffles
while they are too large for one task, and then locally within a task.

Texts are represented as `vertices`, each with a `vertex` id and a sketch. Texts with the same
`label` are already in the same connected component and do not need to be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripmill.llm.batches import (
    flat_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    run_starts,
    slice_batches,
    rebatch_by_key,
)
from tripmill.llm.shingles import SIGNATURE_LENGTH, SIGNATURE_DTYPE
from tripmill.operators.combine import (
    broadcast_if_small,
    prefilter_duplicate_keys,
    union_all,
)
from tripmill.session import materialize

# Computing node sizes requires a shuffle, so descend this many levels between counts.
_LEVELS_PER_STEP = 4
# Probability that the signature filter rejects a pair whose similarity is at the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6
_SIGNATURE_BYTES_PER_SLICE = 1 << 19


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their sets of `shingle_words`-word
    shingles is at least `threshold`.

    Enough trees are used to find a pair at the threshold with probability `recall`, even if its
    nodes exceed `leaf_size` texts all the way to `max_depth`. Recall is much higher for other
    pairs. A task holds at most two blocks of a node, each with about `block_size` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 64
    max_depth: int = 12
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if min(self.shingle_words, self.leaf_size, self.max_depth, self.block_size) < 1:
            raise ValueError("the sizes and the depth must be positive")

    @property
    def steps(self) -> int:
        """The number of descent steps needed to reach `max_depth`."""
        return math.ceil(self.max_depth / _LEVELS_PER_STEP)

    @property
    def trees(self) -> int:
        """The minimum number of independent trees needed to reach the target recall."""
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        agreement, p_collision = np.linspace(0, 1, SIGNATURE_LENGTH + 1), 1.0
        for _ in range(self.steps * _LEVELS_PER_STEP):
            p_miss = 1 - agreement * p_collision
            p_collision = 1 - p_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        pmf = self._agreement_chances()
        return next(
            n for n in count(1) if pmf @ (1 - p_collision) ** n <= 1 - self.recall
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        return int(
            np.searchsorted(
                self._agreement_chances().cumsum(), _SIGNATURE_FALSE_NEGATIVE_RATE
            )
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the matching coordinate count for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def assign_initial_nodes(vertices: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Map each `vertex` to each non-singleton `node` after one step, with its `size` and `pivot`."""
    roots = np.random.default_rng([config.seed, 1]).integers(1 << 63, size=config.trees)

    def expand_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "signature", _SIGNATURE_BYTES_PER_SLICE):
            rows = np.repeat(np.arange(len(batch)), len(roots))
            yield _child_node_members(
                batch, rows, np.tile(roots, len(batch)), config.threshold
            )

    signatures = vertices.select("vertex", "signature")
    members = signatures.mapInArrow(expand_roots, "vertex long, node long")
    # Almost all nodes are singletons, which can be detected from node counts alone.
    members = materialize(prefilter_duplicate_keys(members, ["node"]))
    nodes = materialize(
        members.groupBy("node")
        .agg(
            expr("count(*) AS size"),
            expr("min(vertex) AS pivot"),
            expr("bit_xor(xxhash64(vertex)) AS company"),
        )
        .filter("size > 1")
        # Near-duplicates collide in most trees, so deduplicate leaves with identical members.
        .groupBy(
            "size", "pivot", expr(f"if(size <= {config.leaf_size}, company, node)")
        )
        .agg(F.min("node").alias("node"))
        .select("node", "size", "pivot")
    )
    return materialize(members.join(nodes, "node"))


def count_pivot_collisions(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Count the non-leaf nodes that each `vertex` shares with each `pivot`, as `nodes`."""
    large_node_members = members.filter(
        f"size > {config.leaf_size} AND vertex != pivot"
    )
    return materialize(
        large_node_members.groupBy("vertex", "pivot").agg(expr("count(*) AS nodes"))
    )


def top_pivot_candidates(collisions: DataFrame) -> DataFrame:
    """Pair each vertex with its most frequent pivot, which links a large cluster in linear time.

    Larger clusters have more pivots, so pairing each vertex with all its pivots is superlinear.
    """
    top_pivot = expr("array(min_by(pivot, struct(-nodes, pivot))) AS partners")
    return collisions.groupBy("vertex").agg(top_pivot)


def unlinked_pivot_candidates(collisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each vertex with any of its pivots that are in a different connected component."""
    pivots = (
        collisions.select("pivot")
        .distinct()
        .join(labels.toDF("pivot", "pivot_label"), "pivot")
    )
    return materialize(
        collisions.join(labels, "vertex")
        .join(broadcast_if_small(materialize(pivots)), "pivot")
        .filter("label != pivot_label")
        .select("vertex", array("pivot").alias("partners"))
    )


def leaf_candidates(
    members: DataFrame,
    vertices: DataFrame,
    labels: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Expand the trees from `members` and return each `vertex` with `partners` from its leaves.

    Single-label nodes are pruned. A node switches to task-local expansion once the members outside
    its most frequent label fit in one block. Nodes that are still large at the last step are
    compared exhaustively.
    """

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = np.arange(len(batch))
            nodes = batch["node"].to_numpy()
            yield _child_node_members(
                batch.drop_columns("node"), rows, nodes, config.threshold
            )

    def expand_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _expand_subtrees(batch, config)

    members = members.select("vertex", "node").join(labels, "vertex")
    subtrees = []
    for steps_left in reversed(range(config.steps)):
        members = materialize(members.join(_multi_label_nodes(members), "node"))
        is_local = (col("minority") <= config.block_size) | lit(not steps_left)
        subtrees.append(
            members.filter(is_local).withColumn("steps_left", lit(steps_left))
        )
        if (large_node_members := members.filter(~is_local)).isEmpty():
            break
        members = materialize(
            large_node_members.select("vertex", "label", "node")
            .join(vertices.select("vertex", "signature"), "vertex")
            .mapInArrow(expand_nodes, "vertex long, label long, node long")
        )
    return (
        _assign_tiles(union_all(subtrees), config.block_size)
        .join(
            vertices.select("vertex", "n_shingles", "signature", "parities"), "vertex"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "block", "vertex")
        .mapInArrow(expand_tiles, "vertex long, partners array<long>")
    )


def _descend(
    signatures: np.ndarray, rows: np.ndarray, nodes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Route `rows` of `signatures` one step down from their `nodes`. Node ids are path hashes."""
    nodes = nodes.view(np.uint64)
    for _ in range(_LEVELS_PER_STEP):
        n_children = (1 / threshold + (nodes & 0xFFFF) / 0x10000).astype(np.intp)
        hashes = mix64(
            np.repeat(nodes, n_children)
            + concat_ranges(1, n_children).astype(np.uint64)
        )
        rows = np.repeat(rows, n_children)
        nodes = mix64(hashes + signatures[rows, hashes % SIGNATURE_LENGTH])
    return rows, nodes.view(np.int64)


def _child_node_members(
    batch: pa.RecordBatch, rows: np.ndarray, nodes: np.ndarray, threshold: float
) -> pa.RecordBatch:
    rows, nodes = _descend(
        _sketches_to_matrix(batch["signature"], SIGNATURE_DTYPE), rows, nodes, threshold
    )
    return batch.drop_columns("signature").take(rows).append_column("node", nodes)


def _multi_label_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that have multiple labels, with the most frequent one as `main_label`.

    `majority` counts the members with that label, and `minority` counts the rest.
    """
    return materialize(
        members.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            max_by("label", "count").alias("main_label"),
            F.max("count").alias("majority"),
            (F.sum("count") - F.max("count")).alias("minority"),
        )
        .filter("minority > 0")
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each node into blocks and assign a `tile` to each pair of blocks to compare.

    A small node is a single block. In a larger node the main label gets dedicated blocks, which
    are paired with the blocks of the other labels but not with each other.
    """
    is_large = col("minority") + col("majority") > block_size
    n_other_blocks = ceil(col("minority") / block_size)
    n_main_blocks = when(is_large, ceil(col("majority") / block_size)).otherwise(0)
    in_main_block = is_large & (col("label") == col("main_label"))
    vertex_hash = xxhash64("vertex")
    block = when(
        in_main_block, n_other_blocks + pmod(vertex_hash, n_main_blocks)
    ).otherwise(pmod(vertex_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_main_block, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
        - 1,
    )
    tile = xxhash64("node", least("block", "meets"), greatest("block", "meets"))
    assignments = members.withColumn("block", block).withColumn(
        "meets", explode(paired_blocks)
    )
    return assignments.select(
        tile.alias("tile"), "block", "meets", "vertex", "label", "steps_left"
    )


def _expand_subtrees(
    batch: pa.RecordBatch, config: NearDuplicateConfig
) -> pa.RecordBatch:
    """Expand each tile down to its leaves and collect each vertex's candidate `partners`."""
    columns = ("vertex", "label", "steps_left")
    vertex, label, steps_left = (batch[column].to_numpy() for column in columns)
    signatures = _sketches_to_matrix(batch["signature"], SIGNATURE_DTYPE)
    candidates = [np.empty(0, np.int64)]
    rows = np.arange(len(batch))
    nodes = batch["tile"].to_numpy()
    while len(rows):
        order = np.lexsort((rows, nodes))
        rows, nodes = rows[order], nodes[order]
        node_starts = run_starts(nodes)
        sizes = np.diff(node_starts, append=len(rows))
        label_differs = label[rows] != np.repeat(label[rows[node_starts]], sizes)
        is_multi_label = np.repeat(
            np.logical_or.reduceat(label_differs, node_starts), sizes
        )
        is_leaf = np.repeat(sizes <= config.leaf_size, sizes) | (steps_left[rows] <= 0)
        should_compare = is_multi_label & is_leaf
        should_expand = is_multi_label & ~is_leaf
        candidates += _candidate_pairs(
            batch, rows[should_compare], nodes[should_compare], config
        )
        rows, nodes = _descend(
            signatures, rows[should_expand], nodes[should_expand], config.threshold
        )
        steps_left = steps_left - 1

    pairs = np.sort(np.concatenate(candidates))
    pairs = pairs[run_starts(pairs)]
    source_rows, counts = np.unique(pairs >> 32, return_counts=True)
    partners = to_list_array(vertex[pairs & 0xFFFFFFFF], counts)
    return pa.record_batch({"vertex": vertex[source_rows], "partners": partners})


def _candidate_pairs(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    leaves: np.ndarray,
    config: NearDuplicateConfig,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs by comparing each row with those at lag 1, 2, 3... in the same leaf."""
    columns = ("block", "meets", "label", "n_shingles")
    block, paired_block, label, n_shingles = (
        batch[column].to_numpy() for column in columns
    )
    signatures = _sketches_to_matrix(batch["signature"], SIGNATURE_DTYPE)
    parities = _sketches_to_matrix(batch["parities"], np.uint64)
    # Maximum symmetric difference of near-duplicate shingle sets, relative to their summed sizes.
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)
    min_agreement = config.least_agreement
    indices = np.arange(len(rows))
    for lag in count(1):
        indices = indices[indices >= lag]
        if not len(indices := indices[leaves[indices] == leaves[indices - lag]]):
            return
        pairs = np.array([rows[indices], rows[indices - lag]])
        pairs = pairs[
            :, (paired_block[pairs[0]] == block[pairs[1]]) & np.not_equal(*label[pairs])
        ]
        hamming_distances = np.bitwise_count(np.bitwise_xor(*parities[pairs])).sum(
            axis=1
        )
        pairs = pairs[
            :,
            hamming_distances <= max_diff_ratio * n_shingles[pairs].sum(axis=0) + 1e-6,
        ]
        pairs = pairs[:, np.equal(*signatures[pairs]).sum(axis=1) >= min_agreement]
        yield pairs[0] << 32 | pairs[1]


def _sketches_to_matrix(sketches: pa.BinaryArray, dtype: np.dtype) -> np.ndarray:
    return flat_bytes(sketches)[0].view(dtype).reshape(len(sketches), -1)
