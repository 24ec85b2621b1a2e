"""Periodic runs of words, such as a phrase said over and over, found in one pass over the words.

In a run with period q, each word equals the word q places (its lag) before it. So the words are read
in order, earlier occurrences of each lengthen the matches of their lags, and a match that ends is a
run if it is long enough. Only occurrences that can matter are looked at: a word must come with the same
phrase before it, and of a phrase at least as long as the lag, the nearest occurrence is enough. If a
nearer one existed inside the run, the run would have a smaller period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from supplylens.llm.texts import map_columns
from supplylens.llm.words import mix

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The shortest match of a run: its words without the first period.
_PHRASE = min(max(LEAST_WORDS, LEAST_PERIODS * q) - q for q in range(1, LEAST_WORDS))
#: A run of period q matches at least this many periods, so phrases may grow by this factor from step to step.
_GROWTH = LEAST_PERIODS - 1


def _recurrences(words: np.ndarray) -> Iterator[tuple[int, list[int], list[int]]]:
    """Phrase length, ends of the phrases that occurred before, and the lags to their last occurrence.

    Each step takes longer phrases, and only the lags that no shorter phrase covered.
    """
    size, covered = _PHRASE, 0
    phrases = words
    for _ in range(_PHRASE - 1):
        phrases = mix(phrases[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[len(words) - len(phrases) + 1 :])
    while len(phrases) > 1:
        order = np.argsort(phrases, kind="stable")
        again = np.flatnonzero(phrases[order[1:]] == phrases[order[:-1]])
        if not len(again):
            return
        ends, lags = order[again + 1], order[again + 1] - order[again]
        own = (lags > covered) & (lags <= size)
        ends, lags = ends[own], lags[own]
        place = np.argsort(ends)
        yield size, (ends[place] + size - 1).tolist(), lags[place].tolist()
        covered, longer = size, phrases[: max(0, len(phrases) - size * (_GROWTH - 1))]
        for k in range(1, _GROWTH):
            longer = mix(longer * np.uint64(0x9E3779B97F4A7C15) + phrases[k * size : k * size + len(longer)])
        phrases, size = longer, size * _GROWTH


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period.

    A run is a stretch with smallest period q and at least max(6, 4q) words that no word beside it extends.
    """
    runs = []

    def ended(end: int, matched: int, lag: int) -> None:
        if matched + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((end - matched - lag + 1, matched + lag, lag))

    if len(words) >= LEAST_WORDS:
        for size, ends, lags in _recurrences(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
            last, active, matched = -2, 0, 0
            for at, lag in zip(ends, lags):
                if lag == active and at == last + 1:
                    matched += 1
                else:
                    ended(last, matched, active)
                    active, matched = lag, size
                last = at
            ended(last, matched, active)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs in each document (doc_id, text): doc_id, n_words, runs and collapsed.

    ``runs`` has start (word number from 0), length and period of each run in words, by start, then
    period; see ``find_runs``. ``collapsed`` is the text with one space between words and only the first
    period of each run. Words are anything without ASCII white space, and equal by 64-bit hashes. Null
    text counts as empty, which has no words and no runs. Repeated rows each keep their row.
    """

    def search(ids: list, texts: list) -> list:
        out: list[list] = [ids, [], [], []]
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = find_runs(words)
            out[1].append(len(words))
            out[2].append([{"start": start, "length": length, "period": period} for start, length, period in runs])
            out[3].append(collapsed(words, runs))
        return out

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return map_columns(documents.select("doc_id", "text"), search, f"doc_id {doc_id}, n_words long, runs {runs}, collapsed string")
