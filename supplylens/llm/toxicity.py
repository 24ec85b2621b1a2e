"""Toxic text: a small convolutional network over hashed word embeddings, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm import words
from supplylens.llm.texts import map_columns, sampled

_BUCKETS, _DIM, _FILTERS, _WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
#: A word's vector is the sum of three: of the word and of its first so many bytes, which catch inflected forms.
_HEADS = (4, 6)
#: A word counts as seen in this many further texts, toxic or not as often as any.
_DOUBT = 10
#: The score from which text counts as toxic; each language's own threshold is moved here.
CUT = 0.3

#: Frequent function words tell the languages apart that get thresholds of their own.
FUNCTION_WORDS = {
    "en": "the of and in to is that it for with",
    "fr": "le la les de et des du que est un une",
    "de": "der die das und den von zu ist mit ein",
    "es": "el la los las de que y en por con una",
}


def _profile() -> tuple[np.ndarray, np.ndarray]:
    known = sorted({w for line in FUNCTION_WORDS.values() for w in line.split()})
    member = np.array([[w in line.split() for line in FUNCTION_WORDS.values()] for w in known], float)
    hashes = np.array([words.word_hashes(w, words.LETTERS)[0][0] for w in known])
    order = np.argsort(hashes)
    return hashes[order], member[order]


_KNOWN, _MEMBER = _profile()


def language_group(hashes: np.ndarray) -> int:
    """The language whose function words are most frequent; the last number when none occurs."""
    at = np.minimum(np.searchsorted(_KNOWN, hashes), len(_KNOWN) - 1)
    hits = _MEMBER[at[_KNOWN[at] == hashes]].sum(0)
    return int(hits.argmax()) if hits.any() else len(FUNCTION_WORDS)


def encode(text: str | None) -> tuple[int, np.ndarray]:
    """The text's language group, and for each word the buckets of its three vectors."""
    hashes, _, _, *heads = words.word_hashes(text, words.LETTERS, _HEADS)
    parts = [(h >> np.uint64(20 + 3 * i)).astype(np.int64) & (_BUCKETS - 1) for i, h in enumerate((hashes, *heads))]
    return language_group(hashes), np.stack(parts, 1)


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class ToxicityModel:
    """Embeddings, filters of several widths, output weights and a shift for each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    shift: np.ndarray

    def pooled(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest answer over the text, where it was, and the word vectors."""
        n = len(buckets)
        vectors = np.zeros((n + max(_WIDTHS) - 1, _DIM), np.float32)
        vectors[:n] = sum(self.embeddings[b] for b in buckets.T)
        best, where = [], []
        for width, kernel in zip(_WIDTHS, self.filters):
            answers = sum(vectors[k : k + n] @ kernel[k] for k in range(width))
            at = answers.argmax(0)
            best.append(answers[at, np.arange(_FILTERS)]), where.append(at)
        return np.concatenate(best), np.concatenate(where), vectors

    def logit(self, buckets: np.ndarray) -> float:
        if not len(buckets):
            return self.bias
        return float(np.maximum(self.pooled(buckets)[0], 0) @ self.output + self.bias)

    def score(self, text: str | None) -> float:
        group, buckets = encode(text)
        return float(_sigmoid(self.logit(buckets) + self.shift[group]))


def _start(texts: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Embeddings whose first number is how much likelier toxic texts hold the bucket's words."""
    seen = np.zeros((2, _BUCKETS))
    for buckets, label, weight in zip(texts, toxic, weights):
        seen[int(label), np.unique(buckets)] += weight
    share = (weights[toxic].sum() + 1) / (weights.sum() + 2)
    toward = (seen[1] + _DOUBT * share) / (seen.sum(0) + _DOUBT)
    odds = np.log(toward / (1 - toward)) - np.log(share / (1 - share))
    chance = np.random.default_rng(7)
    embeddings = chance.normal(0, 0.05, (_BUCKETS, _DIM)).astype(np.float32)
    embeddings[:, 0] = odds.clip(-4, 4) / 4
    filters = [chance.normal(0, 0.1, (w, _DIM, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for kernel in filters:
        kernel[:, 0] += 1 / len(kernel)
    return ToxicityModel(embeddings, filters, np.full(len(_WIDTHS) * _FILTERS, 0.1), -2.0, np.zeros(len(FUNCTION_WORDS) + 1))


def fit(texts: list[np.ndarray], groups: np.ndarray, toxic: np.ndarray, weights: np.ndarray, epochs: int = 6, rate: float = 0.05) -> ToxicityModel:
    """Trains on encoded texts and labels with AdaGrad; every fifth text only sets the thresholds.

    A text counts as often as its weight says; the weights' mean is 1.
    """
    keep = np.arange(len(texts)) % 5 > 0
    model = _start([t for t, k in zip(texts, keep) if k], toxic[keep], weights[keep])
    rows, chance = np.flatnonzero(keep), np.random.default_rng(11)
    past = [np.full(x.shape, 1e-2) for x in (model.embeddings, *model.filters, model.output)]
    past_bias = 1e-2
    for _ in range(epochs):
        for i in chance.permutation(rows):
            if not len(texts[i]):
                continue
            best, where, vectors = model.pooled(texts[i])
            error = float(_sigmoid(np.maximum(best, 0) @ model.output + model.bias)) - toxic[i]
            if abs(error) < 1e-3:
                continue
            error *= weights[i]
            back = error * model.output * (best > 0)
            grad = error * np.maximum(best, 0)
            past[-1] += grad**2
            model.output -= rate * grad / np.sqrt(past[-1])
            past_bias += error**2
            model.bias -= rate * error / past_bias**0.5
            for n, (width, kernel) in enumerate(zip(_WIDTHS, model.filters)):
                part = slice(n * _FILTERS, (n + 1) * _FILTERS)
                for k in range(width):
                    at = where[part] + k
                    real = at < len(texts[i])
                    step = (vectors[at] * back[part, None]).T
                    to_words = (kernel[k] * back[part]).T[real]
                    past[n + 1][k] += step**2
                    kernel[k] -= rate * step / np.sqrt(past[n + 1][k])
                    for bucket in texts[i].T:
                        rows_at = bucket[at[real]]
                        np.add.at(past[0], rows_at, to_words**2)
                        np.add.at(model.embeddings, rows_at, -0.2 * rate * to_words / np.sqrt(past[0][rows_at]))
    _calibrate(model, np.array([model.logit(texts[i]) for i in np.flatnonzero(~keep)]), groups[~keep], toxic[~keep], weights[~keep])
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between scores that gives the best F1."""
    order = np.argsort(-logits)
    logits, hits = logits[order], np.cumsum((weights * toxic)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + hits[-1])
    best = int(f1.argmax())
    return float((logits[best] + logits[best + 1]) / 2) if best + 1 < len(logits) else float(logits[best] - 0.5)


def _calibrate(model: ToxicityModel, logits: np.ndarray, groups: np.ndarray, toxic: np.ndarray, weights: np.ndarray, least: int = 20) -> None:
    """Moves each language's best threshold to CUT; languages with few toxic texts use the common one."""
    if not toxic.any():
        return
    target = np.log(CUT / (1 - CUT))
    model.shift[:] = target - _threshold(logits, toxic, weights)
    for group in range(len(model.shift)):
        own = groups == group
        if toxic[own].sum() >= least and (~toxic[own]).sum() >= least:
            model.shift[group] = target - _threshold(logits[own], toxic[own], weights[own])


def train(documents: DataFrame, labels: DataFrame, most: int = 4000, most_letters: int = 1 << 25) -> ToxicityModel | None:
    """Learns from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``most`` toxic and ``most`` other documents are used, whole, and of each kind no more than fit
    into ``most_letters``, shorter ones first; their word buckets reach the driver. Each kind weighs as much as all its
    labelled documents, so the thresholds don't depend on these bounds. Returns None when either kind is missing.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = sampled(known.where("toxic = 1"), "doc_id", most).union(sampled(known.where("toxic = 0"), "doc_id", most))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    shorter = Window.partitionBy("toxic").orderBy("letters", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    lengths = texts.select("doc_id", "toxic", F.coalesce(F.length("text"), F.lit(0)).alias("letters")).withColumn("total", F.sum("letters").over(shorter))
    too_long = lengths.groupBy("toxic").agg(F.min(F.when(F.col("total") > most_letters, F.col("letters"))).alias("letters")).dropna().collect()
    for row in too_long:
        texts = texts.where((F.col("toxic") != row.toxic) | F.col("text").isNull() | (F.length("text") < row.letters))

    def run(ids: list, texts: list, toxic: list) -> list:
        coded = [encode(t) for t in texts]
        return [ids, [g for g, _ in coded], [b.ravel().tolist() for _, b in coded], toxic]

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = map_columns(texts, run, f"doc_id {kind}, language int, buckets array<int>, toxic int").toArrow().sort_by("doc_id")
    toxic = rows.column("toxic").to_numpy() == 1
    if not toxic.any() or toxic.all():
        return None
    coded = [np.asarray(x.values, np.int64).reshape(-1, 1 + len(_HEADS)) for x in rows.column("buckets")]
    weights = np.where(toxic, *(max(1, counts[kind] / (toxic == kind).sum()) for kind in (1, 0)))
    return fit(coded, rows.column("language").to_numpy(), toxic, weights / weights.mean())


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Each document's toxicity from 0 to 1, over its whole text: doc_id, score.

    A score of at least 0.3 means toxic in every language. Null text counts as empty, which
    scores by the model's bias. Repeated rows each keep their row. Without a model every score is 0.
    """
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(
        documents.select("doc_id", "text"), lambda ids, texts: [ids, [model.score(t) for t in texts]], f"doc_id {kind}, score double"
    )
