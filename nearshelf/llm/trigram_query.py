"""Boolean trigram queries that any text matching a regular expression must satisfy (Cox, 2012).

A query may produce false positives, but never false negatives. Trigrams are lowercase printable
ASCII; any other character is treated as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that matches more strings than this is not selective enough to be worth looking up.
_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_PRINTABLE_ASCII = range(0x20, 0x7F)
# Numeric escapes and nested or intersected character classes, which Spark parses differently from ``re``.
_UNSUPPORTED_SYNTAX = re.compile(r"\\\d|&&|\[(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the query for a pattern, or ``MATCH_ALL`` if it has no required trigram or uses unsupported syntax."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern, re.ASCII))
    except (re.error, ValueError):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if isinstance(query, query_type) else [query])
    )
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else query_type(terms)


def _query_from_strings(strings: set[str]) -> Query:
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (s[i : i + 3] for i in range(len(s) - 2)))
            for s in strings
        ),
    )


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(
    string_sets: Iterable[set[str] | None], max_size: int = _MAX_EXACT_STRINGS
) -> set[str] | None:
    strings: set[str] = set()
    for string_set in string_sets:
        if string_set is None or len(strings := strings | string_set) > max_size:
            return None
    return strings


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    strings: set[str] | None = {""}
    for node in nodes:
        strings = _concat_string_sets(strings, _expand_node(node))
    return strings


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings that a parse tree node can match, or ``None`` if they are unknown or too many."""
    match node:
        case syntax.LITERAL, codepoint if codepoint in _PRINTABLE_ASCII:
            return {chr(codepoint).lower()}
        case syntax.RANGE, (low, high):
            return _union_string_sets(
                (
                    _expand_node((syntax.LITERAL, codepoint))
                    for codepoint in range(low, high + 1)
                ),
                _MAX_CHAR_CLASS_SIZE,
            )
        case syntax.IN, members:
            return _union_string_sets(map(_expand_node, members), _MAX_CHAR_CLASS_SIZE)
        case syntax.BRANCH, (_, alternatives):
            return _union_string_sets(map(_expand_sequence, alternatives))
        case syntax.SUBPATTERN, (*_, body):
            return _expand_sequence(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_count,
            max_count,
            body,
        ) if (
            max_count <= 8
        ):
            return _union_string_sets(
                _expand_sequence([*body] * count)
                for count in range(min_count, max_count + 1)
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {""}
    return None


def _build_node_query(node: tuple) -> Query:
    """Build the query for a node that matches too many strings to enumerate."""
    match node:
        case syntax.BRANCH, (_, alternatives):
            return _combine_queries(AnyOf, map(_build_sequence_query, alternatives))
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _build_sequence_query(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_count,
            _,
            body,
        ):
            return _build_sequence_query([*body] * min(min_count, 3))
    return MATCH_ALL


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Split a sequence into segments that each expand to a small string set, and require one string from each."""
    clauses, segment = [], {""}
    for node in nodes:
        strings = _expand_node(node)
        if extended := _concat_string_sets(segment, strings):
            segment = extended
        else:
            clauses += [
                _query_from_strings(segment),
                _build_node_query(node) if strings is None else MATCH_ALL,
            ]
            segment = strings or {""}
    return _combine_queries(AllOf, [*clauses, _query_from_strings(segment)])
