"""Language of mixed texts: script ranges narrow the candidates, then Viterbi labels the words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.texts import map_columns

#: First and last code point of letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F)],
    "armenian": [(0x531, 0x58F)],
    "hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
#: Letters outside all ranges share one further script.
_OTHER = len(SCRIPTS) + 1
#: No code point from here on is a letter.
_TOP = 0x323B0
_GRAMS = 1 << 16
#: A word costs this much more in a language that isn't written in its script.
_FOREIGN = 50.0


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its script (0: no letter) and its lower-case code point."""
    script = np.array([_OTHER if chr(c).isalpha() else 0 for c in range(_TOP)], np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = script[first : last + 1]
            part[part > 0] = number
    lower = np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(_TOP)], np.uint32)
    return script, lower


def letter_grams(text: str | None) -> tuple[np.ndarray, ...]:
    """A bucket for each letter with its neighbours, then each word's script, first gram, first and end character."""
    script, lower = _letters()
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    points = np.where(points < _TOP, points, 0)
    kind = script[points]
    inside = np.concatenate(([False], kind > 0, [False]))
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = bounds[::2], bounds[1::2]
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = np.where(kind > 0, lower[points], 0)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    grams = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    first = np.concatenate(([0], np.cumsum(ends - starts)))[:-1]
    return grams[kind > 0], kind[starts], first, starts, ends


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each gram in each language, and the languages written in each script."""

    languages: tuple[str, ...]
    grams: np.ndarray
    foreign: np.ndarray
    switch: float

    def word_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams, script, first, starts, ends = letter_grams(text)
        if not len(first):
            return np.zeros((0, len(self.languages)), np.float32), starts, ends
        return np.add.reduceat(self.grams[grams], first, axis=0) - self.foreign[script], starts, ends


def viterbi(scores: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """The best label of every word of each text, where each change of label costs ``switch``.

    All texts advance together, longest first, one word at a time.
    """
    sizes = np.array([len(s) for s in scores])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    if not len(sizes) or not sizes[0]:
        return [np.zeros(0, np.int64) for _ in scores]
    flat = np.concatenate([scores[i] for i in order])
    offsets = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    changed = np.zeros(flat.shape, bool)
    source = np.zeros(len(flat), np.int64)
    total = flat[offsets[: live[0]]].astype(np.float64)
    for t in range(1, sizes[0]):
        n = live[t]
        at, now = offsets[:n] + t, total[:n]
        best = now.argmax(1)
        other = now[np.arange(n), best][:, None] - switch
        changed[at], source[at] = other > now, best
        total[:n] = np.maximum(now, other) + flat[at]
    labels = np.zeros(len(flat), np.int64)
    state = np.zeros(len(sizes), np.int64)
    state[: live[0]] = total.argmax(1)
    for t in range(sizes[0] - 1, -1, -1):
        n = live[t]
        at = offsets[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(changed[at, state[:n]], source[at], state[:n])
    out: list = [None] * len(scores)
    for i, start, size in zip(order, offsets, sizes):
        out[i] = labels[start : start + size]
    return out


def _of_each_language(known: DataFrame, most: int) -> DataFrame:
    """At most ``most`` documents of each language: those whose doc_id has the smallest hash."""
    hashed = known.select("lang", F.xxhash64("doc_id").alias("h"))
    first = hashed.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("place") <= most)
    last = first.groupBy("lang").agg(F.max("h").alias("last"))
    return known.join(last, "lang").where(F.xxhash64("doc_id") <= F.col("last"))


def train(documents: DataFrame, most: int = 5000, switch: float = 12.0) -> LanguageModel | None:
    """Learns from ``text`` and non-null ``lang`` of at most ``most`` documents of each language.

    Spark adds up the grams of each language. The driver gets one number for each gram and
    language. Returns None when no document has a language and a letter.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")

    def count(texts: list, langs: list) -> list:
        out: list[list] = [[], [], []]
        for text, lang in zip(texts, langs):
            grams, script, first, starts, ends = letter_grams(text)
            letters = np.bincount(script, ends - starts, minlength=_OTHER + 1)
            values, times = np.unique(grams, return_counts=True)
            used = np.flatnonzero(letters)
            out[0] += [lang] * (len(values) + len(used))
            out[1] += values.tolist() + (used + _GRAMS).tolist()
            out[2] += times.tolist() + letters[used].astype(int).tolist()
        return out

    counted = map_columns(_of_each_language(known, most).select("text", "lang"), count, "lang string, gram int, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return None
    names = rows.column("lang").to_pylist()
    languages = tuple(sorted(set(names)))
    place = {x: i for i, x in enumerate(languages)}
    counts = np.zeros((_GRAMS + _OTHER + 1, len(languages)))
    counts[rows.column("gram").to_numpy(), [place[x] for x in names]] = rows.column("n").to_numpy()
    grams, scripts = counts[:_GRAMS] + 0.5, counts[_GRAMS:]
    written = scripts >= 0.01 * scripts.sum(0)
    foreign = np.where(written | ~written.any(1, keepdims=True), 0, _FOREIGN).astype(np.float32)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), foreign, switch)


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Spans of one language in each document, and the language that most letters are in.

    Returns doc_id, lang_pred, score (that language's share of the letters) and spans
    (first and end character, language). Text that is null or has no letter is ``und`` with
    score 0 and no spans, as is all text without a model. Ties go to the first language by name.
    Repeated rows each keep their row.
    """

    def run(ids: list, texts: list) -> list:
        if model is None:
            return [ids, ["und"] * len(ids), [0.0] * len(ids), [[] for _ in ids]]
        words = [model.word_scores(t) for t in texts]
        best, share, spans = [], [], []
        for (_, starts, ends), labels in zip(words, viterbi([w[0] for w in words], model.switch)):
            if not len(labels):
                best.append("und"), share.append(0.0), spans.append([])
                continue
            letters = np.bincount(labels, ends - starts)
            best.append(model.languages[letters.argmax()])
            share.append(float(letters.max() / letters.sum()))
            cuts = np.flatnonzero(np.diff(labels)) + 1
            runs = zip(starts[np.r_[0, cuts]], ends[np.r_[cuts - 1, -1]], labels[np.r_[0, cuts]])
            spans.append([{"start": int(a), "end": int(b), "lang": model.languages[k]} for a, b, k in runs])
        return [ids, best, share, spans]

    kind = documents.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start: int, end: int, lang: string>>"
    return map_columns(documents.select("doc_id", "text"), run, f"doc_id {kind}, lang_pred string, score double, spans {span}")
