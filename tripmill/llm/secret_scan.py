"""Detect and redact credentials using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigrams runs on every document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    bit_get,
    col,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tripmill.llm.columns import let, prefix_scan
from tripmill.llm.trigram_index import (
    bitmap_position,
    bitmap_block,
    search_index,
    trigram_index,
)
from tripmill.llm.trigram_query import MATCH_ALL, build_trigram_query
from tripmill.operators.combine import broadcast_if_small
from tripmill.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the Java regex `value` immediately after the prefix `lead`.

    Matches are leftmost and non-overlapping; those whose value is shorter than `min_length`
    characters are then dropped. `lead` must have no capturing groups, and `value` must not match
    the empty string. The reported span covers the value, or the full match if `with_lead` is set.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    with_lead: bool = False

    @property
    def pattern(self) -> str:
        """The full regex, with the secret value in capture group 1."""
        return f"(?:{self.lead})({self.value})"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.~=-]{16,}", lead=r"(?i:authorization: bearer )"
    ),
    SecretRule("url_password", r"[^\s/:@]++(?=@)", lead=r"://[^\s/:@]++:"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) structs, sorted by start and then by rule.

    Offsets are zero-based code points with an exclusive end; spans from different rules may
    overlap. `index` is an optional precomputed `trigram_index` of `docs`.

    Null or empty text has no secrets. Each row is scanned independently: duplicate ids only add
    candidates, and rows with a null id bypass the index. An existing `secrets` column is replaced.
    """
    scanned_df = _scan_documents(docs, rules, index)
    return scanned_df.select(
        col("row").withField("secrets", col("secrets")).alias("row")
    ).select("row.*")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in the `text` column with `marker`; overlapping secrets share one marker.

    All rows and other columns are preserved. Text without secrets, including null, is unchanged.
    """
    text = col("row.text")
    secrets = col("secrets")
    redacted_text = when(
        size(secrets) > 0, _redact_spans(text, secrets, marker)
    ).otherwise(text)
    scanned_df = _scan_documents(docs, rules, index)
    return scanned_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a `row` struct alongside its detected `secrets`."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    postings_df = trigram_index(docs) if index is None else index
    hits_df = materialize(
        search_index(postings_df, [queries[rule] for rule in indexed_rules])
    )
    doc_id = col("row.doc_id").cast("long")

    def may_match(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return lit(True)
        bitmap = col("hits")[indexed_rules.index(rule)]
        return doc_id.isNull() | (
            bit_get(bitmap, bitmap_position(doc_id)) == 1
        ).eqNullSafe(True)

    text = col("row.text").cast("string")
    spans_by_rule = [
        when(
            may_match(rule) & text.rlike(rule.pattern),
            _match_spans(text, rule, rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    secrets = transform(
        sort_array(flatten(array_compact(array(*spans_by_rule)))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return (
        docs.select(struct("*").alias("row"))
        .join(broadcast_if_small(hits_df), bitmap_block(doc_id) == col("block"), "left")
        .select("row", secrets.alias("secrets"))
    )


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans where `rule` matches.

    Spark does not expose match offsets, so they come from a prefix sum of gap and match lengths.
    """
    matches, values = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, 1)
    )
    end_deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    ends = F.filter(
        prefix_scan(array_compact(end_deltas), operator.add), lambda end: end > 0
    )
    match_structs = arrays_zip(matches.alias("whole"), values.alias("value"))

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match["whole" if rule.with_lead else "value"])).alias(
                "start"
            ),
            lit(rule_index).alias("rank"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(length(match["value"]) >= rule.min_length, span)

    return array_compact(zip_with(match_structs, ends, build_span))


def _redact_spans(text: Column, secrets: Column, marker: str) -> Column:
    """Replace the `secrets` spans with `marker`, slicing in UTF-32 for constant-time indexing."""
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def split_on_secrets(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_start = (4 * start + 1).cast("int")
            byte_count = (4 * (end - start)).cast("int")
            data = concat(
                byte_order_mark, substring(utf32_text, byte_start, byte_count)
            )
            return when(end >= start, decode(data, "UTF-32"))

        slice_ends = array_append(secrets["start"], length(text).cast("long"))
        return zip_with(prefix_scan(secrets["end"], greatest), slice_ends, decode_slice)

    return array_join(
        let(encode(make_valid_utf8(text), "UTF-32"), split_on_secrets), marker
    )
