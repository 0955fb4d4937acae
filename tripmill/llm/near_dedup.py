"""Cluster near duplicates with a chosen-path similarity join on MinHash signatures.

Identical texts share one vertex. Dense clusters are linked through pivots first, so the trees only
compare texts that are not yet connected. Every edge is verified against the full shingle sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_set,
    expr,
    flatten,
    isnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
)

from tripmill.llm.chosen_path import (
    NearDuplicateConfig,
    top_pivot_candidates,
    assign_initial_nodes,
    leaf_candidates,
    count_pivot_collisions,
    unlinked_pivot_candidates,
)
from tripmill.llm.columns import doc_id, text_key, text_or_empty
from tripmill.llm.shingles import verify_candidates, sketch_texts
from tripmill.operators.graph import connected_components
from tripmill.session import materialize

_INITIAL_CANDIDATE_LIMIT = 3


def near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` marks its
    representative. The similarity threshold is inclusive. Texts that are null or have no words
    match nothing. Null ids sort last. Rows with the same id are distinguished by text; rows equal
    in both each get an identical output row. Other columns are ignored.
    """
    return _with_representatives(docs, config).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "winner.doc_id AS component_id",
        "identity = winner AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the representative of each group in `near_duplicate_groups`, with all columns unchanged.

    Rows with the same id and text are deduplicated to the one whose JSON encoding sorts first.
    """
    representatives = (
        _with_representatives(docs, config)
        .filter("identity = winner")
        .select("identity")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("rest"))
    tiebreaker = to_json(struct("*").dropFields("text"))
    return (
        docs.select(struct("*").alias("row"), _identity(), tiebreaker.alias("rest"))
        .withColumn("place", row_number)
        .filter("place = 1")
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def _identity() -> Column:
    """Build the composite row key. The smallest key in a group identifies its representative."""
    fields = struct(isnull("doc_id"), doc_id(), text_key(text_or_empty()))
    return fields.cast("struct<unnamed boolean, doc_id long, text_key binary>").alias(
        "identity"
    )


def _with_representatives(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and its representative's identity as `winner`."""
    texts = docs.select(_identity(), doc_id(), text_or_empty().alias("text"))
    vertices = materialize(
        sketch_texts(texts.drop("doc_id"), config.shingle_words, config.seed)
        .filter("n_shingles > 0")
        .groupBy("identity.text_key", "n_shingles", "signature", "parities")
        .agg(F.min("identity").alias("identity"))
        .withColumn("vertex", monotonically_increasing_id())
    )

    def merge_groups(candidates: DataFrame, labeled: DataFrame) -> DataFrame:
        threshold = Fraction(str(config.threshold))
        edges = verify_candidates(
            candidates, labeled, texts, config.shingle_words, threshold
        )
        components = materialize(connected_components(edges).toDF("label", "component"))
        return materialize(
            labeled.join(components, "label", "left")
            .withColumn("label", coalesce("component", "label"))
            .drop("component")
        )

    def find_unlinked_pairs(labeled: DataFrame) -> DataFrame:
        return leaf_candidates(
            assignments, vertices, labeled.select("vertex", "label"), config
        )

    assignments = assign_initial_nodes(vertices, config)
    groups = vertices.selectExpr("vertex", "vertex AS label", "n_shingles", "identity")
    if not (collisions := count_pivot_collisions(assignments, config)).isEmpty():
        groups = merge_groups(top_pivot_candidates(collisions), groups)
        if not (
            remaining := unlinked_pivot_candidates(
                collisions, groups.select("vertex", "label")
            )
        ).isEmpty():
            groups = merge_groups(remaining, groups)
    # Pair counts are quadratic in cluster size, but a few edges per text connect most of a loose
    # cluster. If any text exceeds the limit, compare all still-unconnected pairs in a second pass.
    limited = materialize(
        _limit_candidates(find_unlinked_pairs(groups), _INITIAL_CANDIDATE_LIMIT + 1)
    )
    groups = merge_groups(
        limited.withColumn(
            "partners", F.slice("partners", 1, _INITIAL_CANDIDATE_LIMIT)
        ),
        groups,
    )
    if not limited.filter(size("partners") > _INITIAL_CANDIDATE_LIMIT).isEmpty():
        groups = merge_groups(find_unlinked_pairs(groups), groups)
    representatives = materialize(
        groups.groupBy("label").agg(F.min("identity").alias("winner"))
    )
    by_text = groups.join(representatives, "label").select(
        "identity.text_key", "n_shingles", "winner"
    )
    return texts.join(by_text, expr("identity.text_key = text_key"), "left").selectExpr(
        "identity",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(winner, identity) AS winner",
    )


def _limit_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return one row per `vertex` with at most `count` distinct `partners`."""
    merged = array_distinct(flatten(collect_set(F.slice("partners", 1, count))))
    limited = F.slice(sort_array(merged), 1, count)
    return candidates.groupBy("vertex").agg(limited.alias("partners"))
