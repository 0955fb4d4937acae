"""Queries that run the corpus operators on the `documents` table, given `(spark, data_dir)`."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tripmill.llm.bpe import encode_documents
from tripmill.llm.chosen_path import NearDuplicateConfig
from tripmill.llm.columns import doc_id, text_or_empty
from tripmill.llm.language_model import train_language_model
from tripmill.llm.mixing import plan_mix
from tripmill.llm.near_dedup import near_duplicate_groups
from tripmill.llm.quality_rules import assess_quality
from tripmill.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tripmill.llm.sharding import ShardingConfig, assign_shards
from tripmill.llm.suffix_dedup import remove_duplicate_substrings
from tripmill.llm.token_counts import count_tokens
from tripmill.llm.tokenizer_files import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2... to sources ordered by name, nulls last."""
    row_number = F.row_number().over(Window.orderBy(col("source").asc_nulls_last()))
    return (
        docs.select("source").distinct().withColumn("weight", (row_number - 1) % 3 + 1)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, with_lead=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(
        read_documents(spark, data_dir).select(doc_id(), "text"), rules
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a word-bigram Jaccard threshold of 0.8 and flag the representatives."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), NearDuplicateConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and failed rules. `base_failed` flags short or repetitive text."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit(["too_short", "repeated_phrases"])
    return assess_quality(read_documents(spark, data_dir)).select(
        doc_id(),
        *(f"quality.counts.{field}" for field in count_fields),
        arrays_overlap("quality.failed", base_rules).alias("base_failed"),
        "quality.kept",
        array_join("quality.failed", ",").alias("failed_rules"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's word-level BPE token ids and decoded text."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode `docs` with word-level BPE, adding digests to verify the ids and decoded text."""
    return encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 6/7 split of the documents, then score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by bytes, words and rows."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded = assign_shards(
        read_documents(spark, data_dir), ShardingConfig(40), [doc_id(), checksum]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 50+ bytes seen in earlier documents."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix using `cyclic_weights`."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs), share=1.0, max_repeats=3).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
