"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. Nulls, empty and long texts, duplicate
rows and extra columns are handled by the underlying operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripmill.llm.mixing import mix_sources
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.quality_rules import filter_by_quality
from tripmill.llm.queries import cyclic_weights, encode_with_digests, read_documents
from tripmill.llm.secret_scan import redact_secrets
from tripmill.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group (similarity >= 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute `n_chars`, keeping all rows."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights; each document appears 0-3 times with the same id."""
    return mix_sources(docs, cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as token ids, with digests of the ids and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
