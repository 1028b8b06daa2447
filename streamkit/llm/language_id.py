"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its letters by
multiplying their vectors, each rotated by the letter's place; a text's vector bundles
(adds) those of all its n-grams; a language's prototype bundles the unit vectors of its
training texts.  A text belongs to the language whose prototype has the largest cosine.

Vectors of different n-grams are nearly orthogonal, so a text's vector is as long as its
n-gram counts say.  Its cosines then need only each n-gram's product with the prototypes,
which is worked out once, and the number of dimensions hardly matters for the time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that share no n-gram with a language still reach a cosine of about 1 / sqrt(DIMENSIONS), 0.0055.
DIMENSIONS = 32768
# Texts per language that a prototype is learned from, at most (about; chosen by hash).
TRAINING_TEXTS = 2000
UNDETERMINED = "und"

_SPACE = 32
_SLICE = 1 << 20
_BLOCK = 256
_MAX_CACHED_GRAMS = 500_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> itself for letters, a space for everything else."""
    return np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], dtype=np.int64)


@lru_cache(maxsize=2_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _gram_vectors(grams: np.ndarray):
    """Yield blocks of three-letter sequences as slices, with their vectors."""
    for i in range(0, len(grams), _BLOCK):
        block, made = slice(i, i + _BLOCK), None
        for shift, turn in ((42, 2), (21, 1), (0, 0)):
            codes, at = np.unique((grams[block] >> shift) & 0x1FFFFF, return_inverse=True)
            letters = np.stack([np.roll(_letter_vector(c), turn) for c in codes.tolist()])[at]
            made = letters if made is None else made * letters
        yield block, made.astype(np.float32)


def _bundle(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS, dtype=np.float64)
    for block, vectors in _gram_vectors(grams):
        total += weights[block].astype(np.float32) @ vectors
    return total


def _summed(grams: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct n-gram once, with the sum of its weights."""
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(weights))


def gram_weights(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Three-letter sequences of a whole text and their counts, scaled to length 1; None when it has no letter.

    Letters are lower-cased; each run of other characters counts as one space.  Long
    texts are read in slices, so memory follows their distinct sequences only.
    """
    found = None
    tail = np.array([_SPACE], dtype=np.int64)
    text = text or ""
    for begin in range(0, len(text), _SLICE):
        part = text[begin:begin + _SLICE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.concatenate([tail, _letters()[np.frombuffer(part, dtype="<u4")]])
        if begin + _SLICE >= len(text):
            codes = np.append(codes, _SPACE)
        codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
        tail = codes[-2:]
        if len(codes) > 2:
            new = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
            found = new if found is None else _summed([found[0], new[0]], [found[1], new[1]])
    return found and (found[0], found[1] / np.linalg.norm(found[1]))


def text_vector(text: str | None) -> np.ndarray | None:
    """Unit vector of a whole text, or None when it has no letter."""
    found = gram_weights(text)
    total = _bundle(*found) if found else None
    return total / np.linalg.norm(total) if found else None


class _Products:
    """Products of n-gram vectors with the prototypes, for the n-grams met so far."""

    def __init__(self, prototypes: np.ndarray):
        self.prototypes = prototypes.T / np.float32(np.sqrt(DIMENSIONS))
        self._forget()

    def _forget(self) -> None:
        self.keys, self.rows = np.empty(0, dtype=np.int64), np.empty((0, self.prototypes.shape[1]), dtype=np.float32)

    def of(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, grams)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == grams[known]
        if not known.all():
            if len(self.keys) > _MAX_CACHED_GRAMS:
                self._forget()
                known[:] = False
            new = grams[~known]
            rows = np.concatenate([self.rows, *[vectors @ self.prototypes for _, vectors in _gram_vectors(new)]])
            keys = np.concatenate([self.keys, new])
            order = np.argsort(keys)
            self.keys, self.rows = keys[order], rows[order]
            at = np.searchsorted(self.keys, grams)
        return self.rows[at]


@lru_cache(maxsize=1)
def _products_with(prototypes: bytes) -> _Products:
    """Products kept by the worker, so that its later tasks find them."""
    return _Products(np.frombuffer(prototypes, dtype=np.float32).reshape(-1, DIMENSIONS))


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in order, and the unit prototype vector of each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @cached_property
    def _products(self) -> _Products:
        return _products_with(self.prototypes.astype(np.float32).tobytes())

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and its cosine, cut to 0..1; ``und`` and 0 for a text without letters."""
        found = gram_weights(text) if self.languages else None
        if found is None:
            return UNDETERMINED, 0.0
        cosines = found[1] @ self._products.of(found[0])
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def learn_profiles(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang",
                   texts_per_language: int = TRAINING_TEXTS) -> LanguageProfiles:
    """Prototypes of all languages named in ``labelled``.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of
    ``key``; rarer languages use all of theirs.  Rows without a text or language are
    ignored, and no rows give profiles that leave every text undetermined.  The driver
    receives one vector per language and task.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageProfiles((), np.empty((0, DIMENSIONS)))
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    chance = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(chance < F.element_at(shares, F.col(lang))).select(text, lang)

    def bundle(batches):
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            found: dict[str, list] = {name: [s] for name, s in sums.items()}
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                weights = gram_weights(t)
                if weights is not None:
                    found.setdefault(name, []).append(weights)
            sums = {name: _summed(*map(list, zip(*parts))) for name, parts in found.items()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([_bundle(*s).astype(np.float32).tobytes() for s in sums.values()], pa.binary())],
            names=["lang", "vector"])

    sums: dict[str, np.ndarray] = {}
    for name, vector in sample.repartition(16).mapInArrow(bundle, "lang string, vector binary").collect():
        sums[name] = sums.get(name, 0) + np.frombuffer(vector, dtype=np.float32).astype(np.float64)
    names = tuple(sorted(sums))
    stacked = np.array([sums[n] / np.linalg.norm(sums[n]) for n in names]).reshape(len(names), DIMENSIONS)
    return LanguageProfiles(names, stacked)


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """Column ``struct<lang string, score double>`` with the prediction for each whole text."""

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return predict(text)
