"""Which three-letter substrings a text must hold for a regular expression to match."""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

# A condition is a list of alternatives; each is a set of trigrams that must
# all occur. An alternative without trigrams is true of every text.
Condition = list[frozenset[str]]

# More spellings than this are not followed; the condition then says less.
MAX_SPELLINGS = 24


def _spellings(op, value) -> set[str] | None:
    """All strings that one element can match, or None if they are many."""
    if op is ops.LITERAL:
        return {chr(value)}
    if op is ops.IN:
        chars: set[str] = set()
        for kind, what in value:
            if kind is ops.LITERAL:
                chars.add(chr(what))
            elif kind is ops.RANGE and what[1] - what[0] < MAX_SPELLINGS:
                chars |= {chr(c) for c in range(what[0], what[1] + 1)}
            else:
                return None
        return chars if len(chars) <= MAX_SPELLINGS else None
    if op is ops.SUBPATTERN:
        return _sequence_spellings(value[-1])
    if op is ops.BRANCH:
        parts = [_sequence_spellings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        inner = _sequence_spellings(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_spellings(sequence) -> set[str] | None:
    out = {""}
    for op, value in sequence:
        part = _spellings(op, value)
        if part is None or len(out) * len(part) > MAX_SPELLINGS:
            return None
        out = {a + b for a in out for b in part}
    return out


def _condition_of(strings: set[str]) -> Condition:
    return [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)]


def _both(a: Condition, b: Condition) -> Condition:
    """A condition for two parts of a sequence; the weaker one goes if they are many."""
    if len(a) * len(b) > MAX_SPELLINGS:
        return a if min(map(len, a)) >= min(map(len, b)) else b
    return [x | y for x in a for y in b]


def required_trigrams(pattern: str) -> Condition:
    """The lower-case trigrams that any text matching ``pattern`` must hold.

    Literal stretches are spelled out across optional parts, small character
    sets and alternatives; anything else ends a stretch. A result with an
    empty alternative means that the pattern has no mandatory trigram.
    """
    condition: Condition = [frozenset()]
    stretch = {""}
    for op, value in parser.parse(pattern):
        part = _spellings(op, value)
        if part is not None:
            part = {s.lower() for s in part}
        if part is None or len(stretch) * len(part) > MAX_SPELLINGS:
            condition = _both(condition, _condition_of(stretch))
            stretch = {""} if part is None else part
        else:
            stretch = {a + b for a in stretch for b in part}
    condition = _both(condition, _condition_of(stretch))
    # An alternative that asks for more than another one adds nothing.
    return [x for x in dict.fromkeys(condition) if not any(y < x for y in condition)]

