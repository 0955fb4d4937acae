"""Build an inverted index from trigrams to documents and run Boolean queries against it.

Posting lists are stored as bitmaps, with one long per block of 64 consecutive ids. This distributes
a common trigram's posting list across the cluster and makes intersection a bitwise AND.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
)

from tripmill.llm.columns import doc_id, let, text_or_empty
from tripmill.llm.trigram_query import TrigramQuery

_CHUNK_BYTES = 8192


def bitmap_block(id_col: Column) -> Column:
    """Return the number of the bitmap block that contains a document id."""
    return shiftright(id_col.cast("long"), 6)


def bitmap_position(id_col: Column) -> Column:
    """Return the bit position of a document id within its block."""
    return id_col.bitwiseAND(63).cast("int")


def trigram_index(docs: DataFrame) -> DataFrame:
    """Index the lowercased texts as rows of `trigram` (three bytes in hex), `block` and `bitmap`.

    For repeated searches, write the index sorted by trigram. If it is left lazy, Spark builds only
    the posting lists that a search needs. Rows with the same id share a bit; null ids are dropped.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, _CHUNK_BYTES + 2))

    lowercase_bytes = lower(text_or_empty()).cast("binary")
    doc_bitmask = call_function(
        "shiftleft", lit(1).cast("long"), bitmap_position(col("doc_id"))
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(
            doc_id(), explode(let(lowercase_bytes, split_into_chunks)).alias("chunk")
        )
        .filter("length(chunk) >= 3")
        .selectExpr(
            "doc_id", "chunk", "explode(sequence(1, length(chunk) - 2)) AS start"
        )
        .selectExpr("doc_id", "hex(substring(chunk, start, 3)) AS trigram")
        .groupBy("trigram", bitmap_block(col("doc_id")).alias("block"))
        .agg(bit_or(doc_bitmask).alias("bitmap"))
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each `block` with a match, and in `hits` one bitmap of matching documents per query.

    Every query must contain a trigram, because texts without trigrams are not indexed.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    hex_by_trigram = {trigram: trigram.encode().hex().upper() for trigram in trigrams}

    def compile_query(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return coalesce(
                try_element_at("postings", lit(hex_by_trigram[query])), lit(0)
            )
        bitmaps = map(compile_query, query.parts)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b), bitmaps
        )

    return (
        index.filter(col("trigram").isin(list(hex_by_trigram.values())))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            array(*map(compile_query, queries)).cast("array<long>").alias("hits"),
        )
        .filter(exists("hits", lambda bitmap: bitmap != 0))
    )
