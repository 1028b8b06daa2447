"""Personal data in texts by weak supervision.

Patterns propose spans.  Several labelers then vote on each one, for or against it being
personal data, or abstain: its exact form, checksums and ranges, lists of known prefixes,
and the words and characters around it.  Expectation-maximisation estimates from all votes
together how reliable each labeler is, and so how likely each pattern of votes means a
true span.  These likelihoods train a small classifier over the spans' features, which
decides about proposals beyond the four fixed kinds.

Only counts of vote patterns and features reach the driver; there are a few hundred.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import keep
from .spans import farthest_end

BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds that the classifier decides about: numbers without country code, identity numbers
# written 123-45-6789, bank accounts, and addresses with the at sign spelled out.
ADDED_KINDS = ("local_phone", "national_id", "bank_account", "spelled_email")
KINDS = BASE_KINDS + ADDED_KINDS
LABELERS = 5
SPANS = "array<struct<kind string, start int, end int, base boolean, votes int, features int>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDED = re.compile(r"""(?<![\w+])(?:
    (?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})
  | (?P<local_phone>\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})
  | (?P<bank_account>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?)
  )(?!\w)""", re.VERBOSE)
_SPELLED = re.compile(r"[ ]?[(\[]at[)\]][ ]?[A-Za-z0-9-]+(?:(?:\.|[ ]?[(\[]dot[)\]][ ]?)[A-Za-z0-9-]+)+", re.IGNORECASE)

_FOR = re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|e-?mail|mail|contact|card|visa|ssn|iban|account|address)\b", re.IGNORECASE)
_AGAINST = re.compile(r"\b(?:version|build|release|isbn|invoice|order|part|serial|figure|table|section)\b", re.IGNORECASE)
_CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "2")
_TOP_DOMAINS = frozenset("com org net edu gov io info de fr es uk eu it nl ch at".split())
# Length of bank account numbers by country.
_ACCOUNT_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
                    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
                    "LV": 21, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26}
# Identity numbers printed in advertisements, and area codes and exchanges that no subscriber has.
_SPECIMENS = ("078051120", "219099999", "123456789", "457555462")
_SERVICE_CODES = ("211", "311", "411", "511", "555", "611", "711", "811", "911")
_CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49",
                  "52", "54", "55", "61", "62", "63", "64", "65", "81", "82", "86", "90", "91")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    """Addresses from left to right: the characters before each at sign, and a domain after it."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            used = domain.end()
        at = text.find("@", max(at + 1, used))


def _base_spans(text: str):
    yield from (("email", s, e) for s, e in _emails(text))
    yield from (("ip", *m.span()) for m in _IP.finditer(text)
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15)


def _added_spans(text: str):
    yield from ((m.lastgroup, *m.span()) for m in _ADDED.finditer(text))
    used = 0
    for m in _SPELLED.finditer(text):
        start = m.start()
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield "spelled_email", start, m.end()
            used = m.end()


def _check(kind: str, value: str, digits: str) -> int:
    """Checksums and ranges."""
    if kind == "card":
        return 1 if _luhn(digits) else -1
    if kind == "national_id":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    if kind == "bank_account":
        plain = value.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    if kind == "local_phone":
        code, exchange = digits[:3], digits[3:6]
        return 1 if code[0] > "1" and exchange[0] > "1" else -1
    return 0


def _known(kind: str, value: str, digits: str) -> int:
    """Lists of known prefixes, endings, lengths and specimens."""
    if kind in ("email", "spelled_email"):
        return 1 if re.split(r"[.)\] ]", value)[-1].lower() in _TOP_DOMAINS else -1
    if kind == "ip":
        return -1 if value.split(".")[0] in ("0", "127", "255") else 1
    if kind == "bank_account":
        return 1 if _ACCOUNT_LENGTHS.get(value[:2]) == len(value.replace(" ", "")) else -1
    if kind == "national_id":
        return -1 if digits in _SPECIMENS else 1
    if kind == "local_phone":
        return -1 if digits[:3] in _SERVICE_CODES or digits[3:6] in _SERVICE_CODES else 1
    return 1 if digits.startswith(_CARD_PREFIXES if kind == "card" else _CALLING_CODES) else -1


def _described(text: str, kind: str, start: int, end: int) -> dict:
    value = text[start:end]
    digits = "".join(filter(str.isdigit, value))
    before, after = text[max(0, start - 40):start], text[end:end + 1]
    cut = before[-1:].isalnum() or after.isalnum()
    hint = 1 if _FOR.search(before) else -1 if _AGAINST.search(before) else 0
    plain = len(set(digits)) <= 2 and bool(digits)
    form = -1 if plain else 1 if kind in ("email", "ip", "phone") or len({c for c in value if not c.isalnum()}) == 1 else 0
    votes = (form, _check(kind, value, digits), _known(kind, value, digits), hint, -1 if cut else 0)
    features = (KINDS.index(kind), hint + 1, int(cut), int(plain), _check(kind, value, digits) + 1)
    return {"kind": kind, "start": start, "end": end, "base": kind in BASE_KINDS,
            "votes": sum((v + 1) * 3 ** i for i, v in enumerate(votes)),
            "features": sum(f * 10 ** i for i, f in enumerate(features))}


def proposals_of(text: str | None) -> list[dict]:
    """Proposed spans of a whole text (null: none) by kind in the order of ``KINDS``, then start."""
    text = text or ""
    base = list(_base_spans(text))
    taken = farthest_end((s, e) for _, s, e in base)
    added = [a for a in _added_spans(text) if taken(a[2]) <= a[1]]
    return [_described(text, *s) for s in sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))]


def propose(text: Column) -> Column:
    """Column with the proposed spans of each text, their votes and features."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()),
                          ("votes", pa.int32()), ("features", pa.int32())])
        return pa.array([proposals_of(t.as_py()) for t in texts], pa.list_(kind))

    return scan(text)


def label_likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labelers' reliabilities and what their votes mean together.

    ``votes`` has a row per pattern with -1, 0 or 1 for each labeler, and ``counts`` how
    often it occurs.  Returns each pattern's likelihood of a true span, and for each
    labeler the chance of each vote (-1, 0, 1) on false and on true spans.
    """
    chosen = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    # Begin with the majority, so that "true" means what most votes for it say.
    true = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        share = np.stack([1 - true, true]) * counts
        tables = np.einsum("cp,plv->clv", share, chosen) + 0.5
        tables /= tables.sum(axis=2, keepdims=True)
        prior = (share.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(tables), chosen)
        true = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return true, tables


@dataclass(frozen=True)
class SpanClassifier:
    """Feature codes that the classifier takes for personal data, and the labelers' reliabilities."""

    accepted: tuple[int, ...]
    reliabilities: np.ndarray


def train_classifier(proposals: DataFrame, column: str = "found", rounds: int = 500) -> SpanClassifier:
    """Train on all proposals of a table with a column made by ``propose``."""
    seen = proposals.select(F.explode(column).alias("s")).groupBy("s.votes", "s.features").count().collect()
    if not seen:
        return SpanClassifier((), np.empty((2, LABELERS, 3)))
    seen = np.array(sorted(map(tuple, seen)), dtype=np.int64)
    votes = np.stack([seen[:, 0] // 3 ** i % 3 - 1 for i in range(LABELERS)], axis=1)
    true, tables = label_likelihoods(votes, seen[:, 2])
    digits = np.stack([seen[:, 1] // 10 ** i % 10 for i in range(5)], axis=1)
    inputs = np.concatenate([np.eye(10)[digits].reshape(len(seen), -1), np.ones((len(seen), 1))], axis=1)
    weights, share = np.zeros(inputs.shape[1]), np.sqrt(seen[:, 2]) / np.sqrt(seen[:, 2]).sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (guess - true)) + 1e-4 * weights)
    return SpanClassifier(tuple(sorted({int(f) for f, z in zip(seen[:, 1], inputs @ weights) if z > 0})), tables)


def personal_spans(found: Column, classifier: SpanClassifier) -> Column:
    """The proposals to keep: those of the four fixed kinds, and others that the classifier accepts."""
    accepted = F.array(*map(F.lit, classifier.accepted)).cast("array<int>")
    return F.filter(found, lambda s: s["base"] | F.array_contains(accepted, s["features"]))


def keep_proposals(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Proposals of every document, ``(key, found)``, written once so that texts are read once."""
    return keep(docs.select(key, propose(F.col(text)).alias("found")), "proposals")
