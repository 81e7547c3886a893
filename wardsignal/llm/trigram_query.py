"""Extraction of the trigrams a text must contain to match a regular expression (Cox, 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import Any, NamedTuple

_MAX_ALTERNATIVES = 16
# Java interprets these differently: nested classes, \v, octal escapes and Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*u")


class Query(NamedTuple):
    """An AND or OR over ``parts``, each of which is a lowercase trigram or a subquery."""

    needs_all: bool
    parts: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            part.trigrams() if isinstance(part, Query) else {part}
            for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: the small set of strings it can match, or else a query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies after ASCII lowercasing.

    Returns ``MATCH_ALL`` if the pattern has no required trigram or uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    conjuncts: list[_MatchInfo] = []
    exact_strings = {""}
    for known in (_analyze_element(*element) for element in elements):
        if isinstance(known, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, known], {""}
        elif len(exact_strings) * len(known) > _MAX_ALTERNATIVES:
            conjuncts, exact_strings = [*conjuncts, exact_strings], known
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in known
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_element(opcode: Any, operand: Any) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if operand < 128:
            return {chr(operand).lower()}
        case syntax.RANGE if operand[1] - operand[0] < _MAX_ALTERNATIVES:
            return _analyze_alternation(
                [
                    _analyze_element(syntax.LITERAL, c)
                    for c in range(operand[0], operand[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation(
                [_analyze_element(*member) for member in operand]
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(operand)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            known = _analyze_sequence(list(body) * min(min_repeats, 3))
            return known if min_repeats == max_repeats <= 3 else _as_query(known)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        return strings if len(strings) <= _MAX_ALTERNATIVES else _as_query(strings)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)
