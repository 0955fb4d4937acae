"""Hash functions for composite keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schemas import Schema


def surrogate_key(key_schema: Schema) -> Column:
    """Return the hex MD5 of the `|`-delimited key values, treating nulls as empty strings."""
    # Adding zero normalizes -0.0 to 0.0: they are the same key value and must hash identically.
    value_exprs = (
        f"{name} + 0D" if dtype == "double" else name
        for name, dtype in key_schema.items()
    )
    strings_sql = ", ".join(
        f"coalesce(CAST({expr} AS STRING), '')" for expr in value_exprs
    )
    return F.expr(f"md5(concat_ws('|', {strings_sql}))")


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a fast 64-bit hash of the columns, for uses that tolerate rare collisions."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    )
