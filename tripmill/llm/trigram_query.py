"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

Trigrams are lowercase ASCII, so one index supports patterns with and without `(?i)`.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 32
# Syntax that Python accepts but interprets differently from Java, which executes the patterns.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\\[v0-9]|&&|\[[^\]]*\[|\(\?[a-zA-Z-]*[auxL]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `parts` if `needs_all` is true, otherwise an OR. String parts are trigrams."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(needs_all=True, parts=())

# The result of analyzing a subpattern: either the exact set of strings it can match, or a query.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for the Java regex `pattern`.

    Return `MATCH_ALL` if the pattern requires no trigrams or uses unsupported syntax.
    """
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, Warning):
        return MATCH_ALL


def _and_query(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _or_query(
        _and_query(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact_strings = [], {""}
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            conjuncts += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _and_query(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _or_query(map(_to_query, alternatives))


def _analyze_node(opcode: int, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] < 128:
            return {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL
