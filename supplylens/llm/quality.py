"""Text quality learned from trusted good documents and unlabelled web text.

The model minimises the non-negative unbiased risk of positive-unlabelled learning: with class
prior p, the risk of calling unlabelled text bad, less p times that of calling good text bad,
estimates the risk on bad text and is never allowed below zero. No bad labels are used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words
from supplylens.llm.texts import column_of, map_columns, sampled

#: Characters that get a class of their own, beside lower case, upper case, digits and the rest.
_MARKS = b" \n.,!?|#*%&$"
_KINDS = len(_MARKS) + 5


def _kinds() -> np.ndarray:
    kind = np.full(256, len(_MARKS), np.int64)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = (len(_MARKS) + i for i in range(1, 5))
    kind[list(_MARKS)] = range(len(_MARKS))
    return kind


_KIND = _kinds()


def features(text: str | None) -> np.ndarray:
    """Shares of neighbouring character kinds, and how much words and phrases repeat."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kind = _KIND[data]
    pairs = np.bincount(kind[:-1] * _KINDS + kind[1:], minlength=_KINDS**2) if len(kind) > 1 else np.zeros(_KINDS**2)
    hashes, starts, ends = words.word_hashes(text)
    n = max(1, len(hashes))
    phrases = words.shingle_hashes(hashes, 3)
    more = [
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n,
        len(np.unique(phrases)) / max(1, len(phrases)),
        np.log1p((ends - starts).mean() if len(hashes) else 0),
        np.log1p(len(hashes)) / 10,
    ]
    return np.concatenate((np.sqrt(pairs / max(1, len(data))), more)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features, and the class prior it was fitted with."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(((rows - self.centre) / self.scale).clip(-8, 8) @ self.weights + self.bias)


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int) -> tuple[np.ndarray, float]:
    """Adam on the non-negative risk; without a prior, it tells positive from unlabelled."""
    w = np.zeros(positive.shape[1] + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    p1, u1 = (np.hstack((x, np.ones((len(x), 1), np.float32))) for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        p, u = _sigmoid(p1 @ w), _sigmoid(u1 @ w)
        if prior is None:
            grad = p1.T @ (p - 1) / len(p) + u1.T @ u / len(u)
        else:
            bad = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
            grad = u1.T @ u / len(u) - prior * (p1.T @ p) / len(p)
            # Below zero the bad-text risk is overfitted: step back up along it.
            grad = prior * (p1.T @ (p - 1)) / len(p) + grad if bad >= 0 else -grad
        grad += 1e-3 * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled, from scores of both.

    Above any score, the unlabelled hold at least (prior x the positives' share) of their rows.
    The least ratio of the two shares is therefore an upper bound; a margin for chance keeps thin tails
    from setting it. Too high a prior lets bad text pass, so the estimate is the bound less that margin.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.98, 49))
    p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    margin = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((u + margin) / np.maximum(p, 1e-9))
    return float(np.clip((u[best] - margin) / p[best], 0.05, 0.98))


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> QualityModel:
    """Fits the model to feature rows of good and of unlabelled documents.

    The prior comes from two first models: each tells one half of the rows apart and scores the other.
    """
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (((x - centre) / scale).clip(-8, 8) for x in (positive, unlabelled))
    priors = []
    for half in (0, 1) if min(len(p), len(u)) > 1 else ():
        w, b = _descend(p[half::2], u[half::2], None, steps // 2)
        priors.append(estimate_prior(p[1 - half :: 2] @ w + b, u[1 - half :: 2] @ w + b))
    prior = float(np.mean(priors or [0.5]))
    w, b = _descend(p, u, prior, steps)
    return QualityModel(centre, scale, w, float(b), prior)


def train(documents: DataFrame, trusted: DataFrame, most: int = 12_000) -> QualityModel | None:
    """Learns from the texts of ``trusted`` (doc_id) and of ``documents`` (doc_id, text).

    Each side is a sample of at most ``most`` documents. Only their features reach the driver, where they
    are put in an order that doesn't depend on how the table is stored. Returns None when either side has no document.
    """
    good = sampled(trusted.where("doc_id IS NOT NULL").select("doc_id").distinct(), "doc_id", most)
    texts = documents.select("doc_id", "text")
    chosen = texts.join(F.broadcast(good), "doc_id", "left_semi")
    sides = [
        map_columns(rows.select(F.xxhash64("doc_id", "text"), "text"), lambda key, t: [key, [features(x).tolist() for x in t]], "key long, f array<float>").toArrow().sort_by("key")
        for rows in (chosen, sampled(texts, "doc_id", most))
    ]
    if not all(x.num_rows for x in sides):
        return None
    return fit(*(np.array(x.column("f").to_pylist(), np.float32) for x in sides))


def quality_score(model: QualityModel | None) -> Column:
    """The probability that column ``text`` is good text; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)
    return column_of(lambda texts: model.score(np.stack([features(x) for x in texts])).tolist(), "double")("text")


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Each document's probability of being good text: doc_id, score.

    Null text counts as empty, which has a score like any other text. Repeated rows each keep
    their row. Without a model every score is 0.5.
    """
    return documents.select("doc_id", quality_score(model).alias("score"))
