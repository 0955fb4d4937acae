"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The signals follow the published filters of Gopher (Rae et al., 2021). Nothing is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripmill.llm.columns import WORD_PATTERN, let, text_or_empty, words

# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}

# Each ratio as its numerator and denominator. A threshold may name a ratio or a count.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "cut_off_line_share": ("n_cut_off_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The closed range in which `signal` must lie; with `languages`, only for those."""

    name: str
    signal: str
    at_least: float = float("-inf")
    at_most: float = float("inf")
    languages: tuple[str, ...] = ()


THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_phrases", "repeat_word_share", at_most=0.5),
    Threshold("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    Threshold("too_many_symbols", "symbols_per_word", at_most=0.1),
    Threshold("too_few_letters", "letter_word_share", at_least=0.7),
    Threshold(
        "no_stop_words", "stop_word_share", at_least=0.01, languages=tuple(STOP_WORDS)
    ),
    Threshold("repeated_lines", "dup_line_share", at_most=0.5),
    Threshold("mostly_bullets", "bullet_line_share", at_most=0.9),
    Threshold("cut_off_lines", "cut_off_line_share", at_most=0.5),
)

_NGRAM_SIZE = 3


def assess_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """`docs` with the struct `quality`: its `counts`, the names of `failed` rules, and `kept`.

    A null or empty text has counts of 0, and a ratio with a denominator of 0 is 0. A value on a
    threshold passes. A rule for certain languages skips rows whose `lang` is another, null or
    absent. Each row is judged alone, whatever its id; a column named `quality` is replaced.
    """
    return docs.withColumn("quality", _build_quality_struct(docs, thresholds))


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """The rows that `assess_quality` keeps, unchanged in all columns and with their repeats."""
    return docs.filter(_build_quality_struct(docs, thresholds)["kept"])


def _build_quality_struct(docs: DataFrame, thresholds: Sequence[Threshold]) -> Column:
    language = col("lang") if "lang" in docs.columns else lit(None)

    def judge(counts: Column) -> Column:
        names = [
            when(_violates_rule(rule, counts, language), rule.name)
            for rule in thresholds
        ]
        failed = array_compact(array(*names).cast("array<string>"))
        return struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (size(failed) == 0).alias("kept"),
        )

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(words(text).alias("words"), lines.alias("lines"))
    return let(
        let(parts, lambda part: _quality_counts(text, part["words"], part["lines"])),
        judge,
    )


def _violates_rule(rule: Threshold, counts: Column, language: Column) -> Column:
    if rule.signal in RATIOS:
        numerator, denominator = RATIOS[rule.signal]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.signal]
    outside = ~value.between(rule.at_least, rule.at_most)
    return outside & language.isin(*rule.languages) if rule.languages else outside


def _quality_counts(text: Column, all_words: Column, lines: Column) -> Column:
    listed = {word for language in STOP_WORDS.values() for word in language.split()}
    stop_words = sorted(listed | {word.capitalize() for word in listed})

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_in_dots(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"\.{3}|…$")

    counts = {
        "n_words": size(all_words),
        "word_chars": length(concat_ws("", all_words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letter_words": regexp_count(text, lit(rf"(?=\p{{L}}){WORD_PATTERN}")),
        "n_stop_words": size(F.filter(all_words, lambda word: word.isin(stop_words))),
        "n_repeat_words": _count_words_in_repeated_ngrams(all_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_cut_off_lines": size(F.filter(lines, ends_in_dots)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_ngrams(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Sorting makes those neighbours."""

    def window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(all_words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["phrase"] for step in (-1, 1))
            return (own["phrase"] == before) | (own["phrase"] == after)

        starts = F.filter(windows, has_twin)["start"]
        places = transform(
            starts, lambda start: sequence(start, start + _NGRAM_SIZE - 1)
        )
        return size(array_distinct(flatten(places)))

    last_start = size(all_words) - _NGRAM_SIZE
    windows = sort_array(transform(sequence(lit(0), last_start), window))
    return when(last_start > 0, let(windows, covered)).otherwise(0)
