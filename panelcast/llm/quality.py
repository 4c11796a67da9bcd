"""Score text quality by positive-unlabelled learning.

Only trusted good documents and unlabelled ones are compared. Unlabelled text is a mix of
good and bad, and the share of good is estimated from these same documents: among the texts
that look best, hardly any are bad, so there the mix holds its share of good ones. The risk of a linear model on the
bad part is its risk on the mix less that on the good part, and is kept from falling
below zero, which would mean overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.labelled import labelled_texts

#: Good documents, and unlabelled ones, that a model is fitted on at most.
MAX_SAMPLE = 8000
STEPS = 1500

_CLASSES = 9


def _byte_classes() -> bytes:
    """Lower, upper, digit, blank, line end, mark, symbol, bracket or quote, and non-ASCII."""
    table = []
    for b in range(256):
        c = chr(b)
        if b >= 128:
            table.append(8)
        elif c.isalpha():
            table.append(int(c.isupper()))
        elif c.isdigit():
            table.append(2)
        else:
            kinds = (" \t", "\n\r", ".,;:-", "\"'()[]{}")
            table.append(next((k for k, s in zip((3, 4, 5, 7), kinds) if c in s), 6))
    return bytes(table)


_TABLE = _byte_classes()
N_FEATURES = _CLASSES * _CLASSES + 7


def text_features(text: str | None) -> np.ndarray:
    """How often each kind of byte follows another, and how much the words repeat."""
    out = np.zeros(N_FEATURES, np.float32)
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().split()
    if not words:
        return out
    kinds = np.frombuffer(data.translate(_TABLE), np.uint8)
    pairs = np.bincount(kinds[:-1] * _CLASSES + kinds[1:], minlength=_CLASSES**2)
    out[: _CLASSES**2] = np.sqrt(pairs / len(data))
    n, different = len(words), len(set(words))
    out[_CLASSES**2 :] = (
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        different / n,
        np.log(different) / np.log(n + 1),
        len(data) / n / 10,
        np.log1p(n) / 10,
        1.0,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model on scaled features."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.middle) / self.spread, -10, 10)
        return x @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with logistic loss, where ``prior`` of ``mixed`` is good."""
    middle = mixed.mean(axis=0)
    spread = np.maximum(mixed.std(axis=0), 0.02)
    g, m = (np.c_[np.clip((x - middle) / spread, -10, 10), np.ones(len(x))] for x in (good, mixed))
    w = np.zeros(g.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        on_good, on_mixed = (np.clip(x @ w, -30, 30) for x in (g, m))
        # Slopes of the loss as good, log(1 + exp(-z)), and as bad, log(1 + exp(z)).
        p_good, p_mixed = (1 / (1 + np.exp(-z)) for z in (on_good, on_mixed))
        as_good = g.T @ (p_good - 1) / len(g)
        as_bad = m.T @ p_mixed / len(m) - prior * (g.T @ p_good) / len(g)
        bad_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        slope = prior * as_good + as_bad if bad_risk >= 0 else -as_bad
        slope = slope + 1e-3 * np.r_[w[:-1], 0.0]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - 0.02 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    # The mean score of the mix is the share of good text in it.
    low, high = -30.0, 30.0
    for _ in range(50):
        shift = (low + high) / 2
        mean = (1 / (1 + np.exp(-np.clip(m @ w + shift, -30, 30)))).mean()
        low, high = (shift, high) if mean < prior else (low, shift)
    w[-1] += shift
    return QualityModel(middle, spread, w)


def estimate_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in ``mixed``, between 0.05 and 0.95, from features alone.

    Models of both halves score the other half. Above any score, the mix has at least the good
    texts' part times their share; the score is taken where this bound, with its sampling error,
    is tightest.
    """
    if min(len(good), len(mixed)) < 2:
        return 0.5
    halves = [(good[i::2], mixed[i::2]) for i in (0, 1)]
    rankings = [fit_positive_unlabelled(*half, 0.5) for half in reversed(halves)]
    g, m = (
        np.sort(np.concatenate([r.margin(half[i]) for r, half in zip(rankings, halves)])) for i in (0, 1)
    )
    of_good = 1 - np.arange(len(g)) / len(g)
    of_mixed = 1 - np.searchsorted(m, g, side="left") / len(m)
    error = np.sqrt(np.log(40) / 2 / len(g)) + np.sqrt(np.log(40) / 2 / len(m))
    best = np.argmin((of_mixed + error) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.05, 0.95))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [text_features(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": rows})


def fit_quality(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> QualityModel:
    """A model from good documents (quality 1 in ``labels``) and unlabelled ``docs``.

    Up to ``max_sample`` of each are used, the same in each run. Labels of bad documents
    aren't needed and change nothing. Without any good document every text scores 0.5.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where("doc_id IS NOT NULL")
    good = known.where("quality = 1").select("doc_id").distinct().orderBy(order).limit(max_sample)
    mixed = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(order).limit(max_sample)
    drawn = good.withColumn("label", F.lit(1)).union(mixed.distinct().withColumn("label", F.lit(0)))
    rows = (
        labelled_texts(docs, drawn)
        .mapInPandas(_features, "doc_id long, label int, x array<float>")
        .toPandas()
        .sort_values(["label", "doc_id"])
    )
    by_label = [np.array(rows.loc[rows["label"] == y, "x"].tolist(), float) for y in (1, 0)]
    if not len(by_label[0]) or not len(by_label[1]):
        zero = np.zeros(N_FEATURES)
        return QualityModel(zero, zero + 1, np.r_[zero, 0.0])
    return fit_positive_unlabelled(*by_label, estimate_share(*by_label))


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """Add each whole text's score, 0 to 1, higher for better text.

    Null and empty texts share one score. Every row is scored by itself, so
    repeated rows agree. A column called ``name`` is replaced.
    """

    def of(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts], float).reshape(-1, N_FEATURES)
        return pd.Series(model.score(rows))

    return docs.withColumn(name, F.pandas_udf(of, "double")("text"))
