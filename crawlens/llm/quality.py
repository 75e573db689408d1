"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A text has two kinds of terms: its words, and their writing patterns (case, digits and
punctuation, as in ``Aa,`` or ``A!!``), each alone and in pairs, with marks for words and
lines that repeat.  Each kind is hashed into columns of its own and weighs the same.
Labelled texts give the latent space (singular vectors of their weighted term matrix) and
are the voters: every text is compared with all of them by exact cosine, in blocks, and
the nearest vote with their similarity as weight.  What a text has outside the latent
space lowers its similarities, so a text of unknown words stays undecided.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns for writing patterns, and for words.
PATTERNS, WORDS = 1024, 3072
COLUMNS = PATTERNS + WORDS
BLOCK = 512
#: Neighbours less similar than this weigh less than doubt does.
DOUBT = 0.55


class _Kinds(dict):
    """Character to the letter that stands for its kind; punctuation stands for itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        self[code] = out = "A" if kind == "Lu" else "a" if kind[0] in "LM" else "9" if kind[0] == "N" else char
        return out


class _Hashes(dict):
    """Word to a hash, remembered for about 100,000 words."""

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > 100_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), "int64", len(words))


class _PatternHashes(_Hashes):
    """A pattern's runs of one kind count as one character, and its first six tell it."""

    def __missing__(self, word: str) -> int:
        short = "".join(c for c, before in zip(word, " " + word) if c != before or not c.isalnum())
        self[word] = out = zlib.crc32(short[:6].encode(errors="replace"))
        return out


class _WordHashes(_Hashes):
    """Punctuation around a word and its case don't count."""

    def __missing__(self, word: str) -> int:
        self[word] = out = zlib.crc32(word.strip(string.punctuation).lower().encode(errors="replace"))
        return out


_KINDS, _PATTERN_HASHES, _WORD_HASHES = _Kinds(), _PatternHashes(), _WordHashes()


def _counts(hashes: np.ndarray, columns: int) -> np.ndarray:
    """How often single terms and pairs of neighbours fall into each column."""
    pairs = (hashes[:-1] * 31 + hashes[1:] + 1) % 4_294_967_291
    return np.bincount(np.concatenate([hashes, pairs]) % columns, minlength=columns)


def term_matrix(texts: pd.Series) -> np.ndarray:
    """One row per text: the logarithm of each column's term count as a share of the text."""
    out = np.zeros((len(texts), COLUMNS), "float32")
    for i, text in enumerate(texts):
        words = text.split() if text else []
        if not words:
            continue
        lines = text.split("\n")
        out[i, :PATTERNS] = _counts(_PATTERN_HASHES.of(text.translate(_KINDS).split()), PATTERNS)
        out[i, 0] += sum(map(eq, words, words[1:]))
        out[i, 1] += (len(lines) - len(set(lines))) * len(words) // len(lines)
        out[i, PATTERNS:] = _counts(_WORD_HASHES.of(words), WORDS)
        out[i] *= 1000 / len(words)
    return np.log1p(out)


@dataclass
class QualityModel:
    """Column weights, the latent basis, the voters' unit vectors and their labels."""

    weights: np.ndarray
    basis: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pd.Series) -> np.ndarray:
        """Share of the similarity-weighted votes for label 1; near 0.5 where nothing is similar."""
        out = np.full(len(texts), 0.5)
        if not len(self.voters):
            return out
        k = min(self.neighbours, len(self.voters))
        for at in range(0, len(texts), BLOCK):
            cosine = weighted_terms(term_matrix(texts.iloc[at : at + BLOCK]), self.weights) @ self.basis @ self.voters.T
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 0, 1).astype("float64") ** 8
            doubt = k * DOUBT**8
            out[at : at + BLOCK] = ((weight * self.labels[nearest]).sum(axis=1) + doubt / 2) / (weight.sum(axis=1) + doubt)
        return np.clip(out, 0, 1)


def weighted_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors in which patterns and words have equal parts."""
    out = terms * weights
    for part in (out[:, :PATTERNS], out[:, PATTERNS:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9) * 2**0.5
    return out


def latent_basis(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors of ``rows``, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 16)).astype("float32")
    for _ in range(8):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turn[:dimensions].T


def fit_quality(examples: DataFrame, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Fit the latent space and the voters from (text, label) rows; label 1 is good.

    All examples become voters, so their number should be bounded by the caller (each
    costs ``dimensions`` floats in every task).  Without examples every text scores 0.5.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                yield pd.DataFrame({"terms": [row.astype("float16").tobytes() for row in term_matrix(part["text"])], "label": (part["label"] == 1).astype("float64")})

    found = examples.mapInPandas(rows, "terms binary, label double").toPandas().sort_values(["terms", "label"])
    labels = found["label"].to_numpy("float64")
    terms = np.frombuffer(b"".join(found["terms"]), "float16").reshape(-1, COLUMNS).astype("float32")
    if not len(terms):
        return QualityModel(np.ones(COLUMNS, "float32"), np.zeros((COLUMNS, 1), "float32"), np.zeros((0, 1), "float32"), labels, neighbours)
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype("float32") + 1
    vectors = weighted_terms(terms, weights)
    basis = latent_basis(vectors, dimensions)
    voters = vectors @ basis
    voters /= np.maximum(np.linalg.norm(voters, axis=1, keepdims=True), 1e-9)
    return QualityModel(weights, basis, voters, labels, neighbours)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is good.  A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.vote(texts))

    return score(text)
