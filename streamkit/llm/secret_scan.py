"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

The patterns find keys by their form alone.  The lexer reads assignments as source code and
configuration files write them (``name = "x"``, ``name: x``, ``"name": "x"``, ``NAME=x``),
follows constants that are assigned on by name or joined with ``+``, and scores each
literal by the names it ends up in.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .spans import farthest_end

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind string, start int, end int, base boolean>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A name and the operator after it; names are read from their beginning only, so long runs are read once.
_NAMED = re.compile(r"""(?<![\w.\-])([\w.\-]++)["'`\]]{0,2}[ \t]*+(?::=|=>|[:=](?!>))(?![:=])""")
# A quoted value, or a bare one.  Bare values end before the next assignment in a run such as
# a=b&c=d; only at the end of a run they may hold equals signs, as base64 does.
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'
                        |([^\s"'`,;(){}\[\]+&?=]+(?:=+(?=[\s"'`,;(){}\[\]+&?]|\Z))?))""", re.VERBOSE)
_PLUS = re.compile(r"[ \t]*\+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"[$<%{*]|(?:change|replace|your|example|dummy|none|null|true|false|xxx)", re.IGNORECASE)
# How far a part of a name suggests that the value is secret.
_SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
              "credential": 0.9, "credentials": 0.9, "private": 0.5, "access": 0.4, "auth": 0.6, "api": 0.4,
              "key": 0.5, "signing": 0.5}
_MIN_SCORE = 1.4


def _base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns; a match that is too short still uses up its characters."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


class Value:
    """What the strength of a value depends on: its beginning, and how often it has each character.

    Values that are joined again and again thus stay small.
    """

    def __init__(self, start: str = "", counts: Counter | None = None):
        self.start, self.counts = start[:8], counts if counts is not None else Counter()

    def __add__(self, other: Value) -> Value:
        return Value(self.start + other.start if len(self.start) < 8 else self.start, self.counts + other.counts)

    def strength(self) -> float:
        """0 for values that cannot be secrets, up to 1 for long random ones."""
        length = sum(self.counts.values())
        if length < 6 or len(self.counts) == 1 or _PLACEHOLDER.match(self.start):
            return 0.0
        bits = -sum(n / length * math.log2(n / length) for n in self.counts.values())
        kinds = sum(any(map(test, self.counts)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
        return min(1.0, bits / 8 + (kinds - 1) / 4)


def _assignments(text: str):
    """Yield ``(name, parts)`` of each assignment; a part is a literal's span or a constant's name."""
    read = 0
    for named in _NAMED.finditer(text):
        # Colons within a bare value assign nothing.
        if named.end() <= read:
            continue
        parts, at = [], named.end()
        while value := _VALUE.match(text, at):
            group = value.lastindex
            parts.append((value.group(group), *value.span(group), group < 3))
            at = value.end()
            if group == 3:
                read = at
            plus = _PLUS.match(text, at)
            if not plus:
                break
            at = plus.end()
        if parts:
            yield named.group(1), parts


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or over constants."""
    # Each assignment keeps its own literals and the numbers of the assignments it builds on,
    # so a value appended to many times is not copied each time.
    made: list[tuple[Value, list[tuple[int, int]], list[int]]] = []
    constants: dict[str, int] = {}
    found, seen = set(), set()
    for name, parts in _assignments(text):
        whole, literals, sources = Value(), [], []
        for value, start, end, quoted in parts:
            if quoted or value not in constants:
                whole += Value(value, Counter(value))
                literals.append((start, end))
            else:
                whole += made[constants[value]][0]
                sources.append(constants[value])
        constants[name] = len(made)
        made.append((whole, literals, sources))
        weight = sum(_SENSITIVE.get(p.lower(), 0) for p in _NAME_PARTS.findall(name))
        if weight and min(1.0, weight) + whole.strength() >= _MIN_SCORE:
            todo = [constants[name]]
            while todo:
                at = todo.pop()
                if at not in seen:
                    seen.add(at)
                    found.update((start, end) for start, end in made[at][1] if end > start)
                    todo += made[at][2]
    return sorted(found)


def secrets_of(text: str | None) -> list[dict]:
    """All spans of a whole text (null: none) by start, then by kind in the order of ``KINDS``."""
    text = text or ""
    base = _base_spans(text)
    covered = farthest_end((s, e) for _, s, e in base)
    added = [("literal", s, e) for s, e in (assigned_secrets(text) if "=" in text or ":" in text else ()) if covered(s + 1) < e]
    spans = sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": s, "end": e, "base": k != "literal"} for k, s, e in spans]


def find_secrets(text: Column) -> Column:
    """Column with the secrets of each text.

    ``base`` marks spans of the fixed patterns.  A literal inside such a span is not
    listed again.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array([secrets_of(t.as_py()) for t in texts], pa.list_(kind))

    return scan(text)
