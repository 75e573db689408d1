"""Toxic texts by a weighted lexicon.

The lexicon holds beginnings of words.  It is learnt from labelled texts: a beginning
enters when toxic texts hold it significantly more often than clean ones, with its
log-odds as weight.  Texts are folded first (case, look-alike letters of other scripts,
digits written for letters), then searched for all entries at once with an Aho-Corasick
automaton.  Exception phrases cancel the entries they cover.  The summed weight,
normalised by the text's length, becomes a probability through a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed

#: Lengths of the beginnings tried, and in how many texts one must occur to be tried.
SHORTEST, LONGEST, LEAST_TEXTS = 4, 12, 5
#: Letters of other scripts, and digits and signs, that stand for a Latin letter.  l, 1 and i look alike and fold together.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "ӏ": "i",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ⅼ": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i",
}


class _Folding(dict):
    """Character to folded character; anything that is no letter separates words."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        folded = LOOKALIKES.get(char) or (char if char.isalpha() or unicodedata.category(char) == "Mn" else " ")
        self[code] = folded
        return folded


_FOLDING = _Folding()
_FOLDING.update({code: None for code in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)})  # invisible characters


def fold(text: str) -> str:
    """The text as the lexicon sees it, with a space before and after every word."""
    return f" {unicodedata.normalize('NFKC', text).lower().translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Entry weights, exception phrases (folded) and the logistic curve over the normalised weight."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    intercept: float = 0.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def weigh(self, texts: pd.Series) -> np.ndarray:
        """Summed weight of each text's matches over the logarithm of its length in words."""
        automaton = self.automaton()
        out = np.zeros(len(texts))
        if not len(automaton):
            return out
        for i, text in enumerate(texts):
            if not text:
                continue
            folded = fold(text)
            hits, covered = [], []
            for end, (length, weight) in automaton.iter(folded):
                (covered if weight is None else hits).append((end - length + 1, end, weight))
            if hits:
                longest: dict[int, float] = {}
                for start, end, weight in hits:  # ends ascend, so the longest entry at a start stays
                    if not any(a <= start and end <= b for a, b, _ in covered):
                        longest[start] = weight
                out[i] = sum(longest.values()) / math.log(math.e + folded.count(" "))
        return out

    def probability(self, weighed: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * weighed + self.intercept, -50, 50)))


def _beginnings(text: str) -> set[str]:
    """Beginnings of the text's words; the whole word also counts with its closing space."""
    return {word[:n] for word in {f" {w} " for w in fold(text).split()} for n in range(SHORTEST + 1, min(len(word), LONGEST + 1) + 1)}


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label == 1)].update(_beginnings(text))
        for label, count in counts.items():
            yield pd.DataFrame({"entry": list(count), "toxic": np.int64(label) * np.fromiter(count.values(), "int64", len(count)), "clean": np.int64(1 - label) * np.fromiter(count.values(), "int64", len(count))})


def _surprise(k: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of k toxic among n texts when ``share`` of all texts are toxic."""
    part = lambda count, expected: count * np.log(np.maximum(count, 1) / np.maximum(n * expected, 1e-9))
    return part(k, share) + part(n - k, 1 - share)


def _count_contexts(examples: DataFrame, entries: list[str]) -> pd.DataFrame:
    """By entry: before how many different words' ends it stands in toxic and in clean texts.

    A word of a passage that many texts copy always follows the same word; an insult doesn't.
    """
    finder = ToxicityModel(dict.fromkeys(entries, 1.0))

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = finder.automaton()
        for batch in batches:
            found = set()
            for text, label in zip(batch["text"], batch["label"]):
                folded = " ".join(["", *fold(text).split(), ""])
                for end, (length, _) in automaton.iter(folded):
                    start = end - length + 1
                    found.add((folded[start : end + 1], int(label == 1), folded[folded.rfind(" ", 0, start) + 1 : start]))
            yield pd.DataFrame(list(found), columns=["entry", "label", "before"])

    seen = examples.mapInPandas(contexts, "entry string, label int, before string").distinct()
    return seen.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toPandas()


def fit_toxicity(examples: DataFrame, exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """Learn the lexicon and the curve from (text, label) rows; label 1 is toxic.

    An entry must stand out against chance even after all beginnings that occur in
    ``LEAST_TEXTS`` texts were tried (Bonferroni at 5%), in its texts and in the
    different contexts it has there.  Of nested beginnings the longest that keeps the
    texts of the shorter one is kept.  A longer beginning of an entry that marks clean
    texts becomes an exception; callers may add exception phrases.  Without examples of
    both labels, or without a beginning that stands out, the lexicon is empty and every text scores the share of toxic examples,
    or 0.5 without examples.
    """
    totals = {r["label"]: r["n"] for r in examples.groupBy((F.col("label") == 1).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    model = ToxicityModel({}, [fold(x).rstrip() for x in exceptions], 0.0, math.log(share / (1 - share)))
    if not toxic or not clean:
        return model
    counts = examples.mapInPandas(_count_beginnings, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    tried = checkpointed(counts.where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS))
    limit = math.log(20 * max(1, tried.count()))
    uneven = tried.where((F.col("toxic") > 2 * share * (F.col("toxic") + F.col("clean"))) | (F.col("toxic") < 0.5 * share * (F.col("toxic") + F.col("clean")))).toPandas()
    standing_out = lambda x: x[_surprise(x["toxic"].to_numpy("float64"), (x["toxic"] + x["clean"]).to_numpy("float64"), share) >= limit]
    marked = standing_out(uneven)
    if marked.empty:  # no beginning tells toxic texts from clean ones
        return model
    marked = standing_out(_count_contexts(examples, list(marked["entry"])))[["entry"]].merge(marked, on="entry")
    rate = marked["toxic"] / (marked["toxic"] + marked["clean"])
    bad = marked[rate > max(0.5, 2 * share)]
    longer: dict[str, int] = {}
    for entry, n in zip(bad["entry"], bad["toxic"]):
        longer[entry[:-1]] = max(longer.get(entry[:-1], 0), n)
    for entry, t, c in zip(bad["entry"], bad["toxic"], bad["clean"]):
        if longer.get(entry, 0) < 0.9 * t:
            model.weights[entry] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    model.exceptions += [e for e in marked[rate < share]["entry"] if any(e[:n] in model.weights for n in range(len(e)))]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": model.weigh(batch["text"]), "y": (batch["label"] == 1).astype("float64")})

    points = examples.mapInPandas(weigh, "x double, y double").toPandas()
    model.slope, model.intercept = _logistic(points["x"].to_numpy(), points["y"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a small penalty so that separable data converge."""
    features = np.column_stack([x, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2), features.T @ (p - y) + ridge * w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic.  A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(model.weigh(texts)))

    return score(text)
