"""A text quality classifier learned from trusted positives and unlabelled text.

Good documents are labelled; the rest of the web text is not, and holds good and
bad alike. The classifier minimises the non-negative unbiased risk of positive-
unlabelled learning: the loss on unlabelled text as if it were all bad, less the
part of it that good documents cause, which is known from the labelled ones. That
difference estimates a loss and is kept from falling below zero, which would be
overfitting. The share of good documents in unlabelled text, the class prior, is
estimated from the data as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import held_out

#: At most this many labelled and as many unlabelled documents are used to fit.
FIT_ROWS = 20_000
SPACE, UPPER, LOWER, DIGIT = b" \t\n\x0b\x0c\r", range(65, 91), range(97, 123), range(48, 58)
STOPS, MARKS = b".,;:?'\"-()", b"#*$%&|<>!@^~=_+{}[]\\/`"
N_FEATURES = 13


def text_features(text: bytes | None) -> list[float]:
    """Shape of a whole text: character classes, and how much its words repeat. Zeros without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * N_FEATURES
    n = len(words)
    c = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    seen = max(int(c.sum() - c[list(SPACE)].sum()), 1)
    upper, letters = c[UPPER].sum(), max(c[UPPER].sum() + c[LOWER].sum(), 1)
    kinds = len(set(words))
    same = sum(a == b for a, b in zip(words, words[1:]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log1p(n), min(seen / n, 30.0), upper / letters, c[DIGIT].sum() / seen, c[list(STOPS)].sum() / seen,
            min(c[list(MARKS)].sum() / n, 3.0), min(c[ord("|")] / n, 1.0), min(c[ord("!")] / n, 3.0),
            same / n, kinds / n, np.log(kinds) / np.log(n + 1), 1 - len(set(lines)) / len(lines), 1.0 * (n < 20)]


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(np.c_[np.clip(x, -20, 20), np.ones(len(x))] @ self.weights, -30, 30)))


def _minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500) -> np.ndarray:
    """Logistic weights of least non-negative positive-unlabelled risk, by Adam on all rows."""
    w = np.zeros(positive.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, rounds + 1):
        p, u = 1 / (1 + np.exp(-positive @ w)), 1 / (1 + np.exp(-unlabelled @ w))
        bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        bad = (unlabelled.T @ u) / len(u) - prior * (positive.T @ p) / len(p)
        good = -prior * (positive.T @ (1 - p)) / len(p)
        grad = (good + bad if bad_risk >= 0 else -bad) + 1e-4 * w  # below zero: step back out of the overfit
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        w = w - 0.02 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of a classifier that tells the two sets apart.

    Where only positives score, the unlabelled are as dense as their share of positives
    says. The smallest ratio of the two densities over wide score ranges is that share.
    """
    ratios = [(unlabelled >= t).mean() / max((positive >= t).mean(), 1e-9)
              for t in np.quantile(positive, np.linspace(0.05, 0.8, 16))]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fits to feature rows of trusted positives and of unlabelled text.

    Without rows of either kind nothing can be learned, and every text scores 0.5.
    """
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)
    centre, spread = positive.mean(axis=0), positive.std(axis=0) + 0.02
    ready = lambda x: np.c_[np.clip((x - centre) / spread, -20, 20), np.ones(len(x))]
    p, u = ready(positive), ready(unlabelled)
    apart = _minimise(p, u, 0.5, rounds=400)
    prior = class_prior(p @ apart, u @ apart)
    return QualityModel(centre, spread, _minimise(p, u, prior), prior)


def _feature_rows(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the documents with these ids, ``rows`` at most."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    # The ids are bounded by the caller's limit; repeated documents are bounded again by this one.
    found = (docs.join(F.broadcast(ids), "doc_id", "left_semi")
             .select(features(F.col("text").cast("binary")).alias("x"))
             .orderBy(F.xxhash64("x")).limit(rows).toPandas()["x"])
    return np.array(found.tolist(), float).reshape(-1, N_FEATURES)


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learns from documents labelled ``quality`` = 1 and from unlabelled ones, held-out documents excepted.

    Both samples are the ids of least hash, ``fit_rows`` at most, so reruns agree.
    """
    draw = lambda ids: (ids.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    return fit(_feature_rows(docs, draw(labels.where("quality = 1")), fit_rows), _feature_rows(docs, draw(docs), fit_rows))


def with_quality(docs: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Adds the probability that the whole text is good; NULL and empty texts score as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts], float).reshape(-1, N_FEATURES)
        return pd.Series(model.score(rows))

    return docs.withColumn(into, score(F.col("text").cast("binary")))
