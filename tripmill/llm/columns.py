"""Text and array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column, replacing nulls with empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`, as defined by `words`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def text_key(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a grouping or join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(array_col: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of an integer array under `merge`.

    Appending to an array copies it, so the scan works in blocks and appends to short arrays.
    """

    def append_element(acc: Column, x: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), x)))

    def scan(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            carry = array(element_at(acc, -1))
            block = aggregate(
                F.slice(values, start, _SCAN_BLOCK_SIZE), carry, append_element
            )
            return concat(acc, F.slice(block, 2, _SCAN_BLOCK_SIZE))

        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return aggregate(starts, array(lit(0)).cast("array<long>"), append_block)

    return let(array_col, scan)
