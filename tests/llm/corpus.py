"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = "an ber co dü el fi gon hé is ju ka lo mer no pa ri su te vo za".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row group lane draw size tokens rows shard slot part copies target position block hits secrets"
    " quality tree kept identity label vertex node place owner variant offset data spans entry"
    " n_tokens n_bytes text_key leaf score a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences containing English stop words, 12 words per line."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        if rng.random() < 0.25:
            word = rng.choice(["the", "of", "and", "to", "in"])
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return word + (".\n" if index % 12 == 11 else " ")

    return "".join(map(generate_word, range(num_words))).rstrip()


def edge_case_rows() -> list[Row]:
    """Return null, empty and very long texts; null, duplicate and extreme ids; duplicate rows."""
    return [
        (-(2**63), generate_text(900, 70)),
        (2**63 - 2, generate_text(901, 70)),
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f"),
        (1004, "one"),
        (1005, "Ünï 😀 \x00 çode\u00a0sp\u2028ace İ ſ\r\n\r\nnext\u0085line"),
        (None, generate_text(902, 60)),
        (None, generate_text(903, 60)),
        (None, None),
        (1006, generate_text(904, 80)),
        (1006, generate_text(904, 80)),
        (1006, generate_text(905, 80)),
        (1007, generate_text(906, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the string columns in `extra_columns`."""
    types = {"doc_id": pa.int64(), "text": pa.string()} | dict.fromkeys(
        extra_columns, pa.string()
    )
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column to `docs` for each name in `CONFLICTING_COLUMN_NAMES`."""
    return docs.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
