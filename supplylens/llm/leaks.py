"""Benchmark passages in documents, found by the q-gram lemma and checked by banded alignment.

A passage of m letters copied with at most k edits still shares m + 1 - q - kq of its q-grams with
the copy, all on nearby diagonals (place in the document less place in the passage). Shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach this bound are aligned.
Case, white space and punctuation are left out on both sides.

Long passages are also searched by overlapping regions, which finds copies of a part. Short ones must be copied
exactly and between other words, since a few edits would make them ordinary text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.components import stored
from supplylens.llm.texts import map_columns
from supplylens.llm.words import LETTERS

#: Letters in a q-gram, which fit one 64-bit number.
_Q = 8
#: Bytes of benchmark text that are indexed and broadcast at a time.
_PART = 16 << 20
_FILTER_BITS = 22
#: Letters in a region of a long passage; neighbouring regions share half.
_REGION = 200
_WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+")


def _letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's letters as lower-case bytes, and where each stands in its UTF-8 bytes."""
    code = LETTERS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    places = np.flatnonzero(code)
    return code[places], places


def _qgrams(letters: np.ndarray) -> np.ndarray:
    if len(letters) < _Q:
        return np.zeros(0, np.uint64)
    data, grams = letters.tobytes(), np.empty(len(letters) - _Q + 1, np.uint64)
    for first in range(min(_Q, len(grams))):
        grams[first::_Q] = np.frombuffer(data, "<u8", -(-(len(grams) - first) // _Q), first)
    return grams


def _words(text: str) -> list[bytes]:
    return [w.lower() for w in _WORD.findall(text.encode("utf-8", "replace"))]


def _regions(letters: np.ndarray) -> list[np.ndarray]:
    """The passage itself and, if it is long, regions of it that overlap by half."""
    if len(letters) < 2 * _REGION:
        return [letters]
    step = _REGION // 2
    return [letters, *(letters[at : at + _REGION] for at in range(0, len(letters) - _REGION + 1, step)), letters[-_REGION:]]


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


@dataclass
class PassageIndex:
    """Every q-gram of the passages and their regions, with the one and the place that it comes from."""

    names: list
    #: Whether each is a whole passage, and whether it is so short that only exact copies count.
    whole: np.ndarray
    exact: np.ndarray
    passages: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    #: Passages without any q-gram, by their words.
    tiny: dict[tuple[bytes, ...], list]

    @classmethod
    def build(cls, names: list, texts: list[str], edits: float, short: int) -> PassageIndex:
        kept, tiny = [], {}
        for name, text in zip(names, texts):
            letters = _letters(text or "")[0]
            if len(letters) >= _Q:
                kept += [(name, part, i == 0) for i, part in enumerate(_regions(letters))]
            elif len(letters):
                tiny.setdefault(tuple(_words(text)), []).append(name)
        passages = [part for _, part, _ in kept]
        sizes = np.array([len(p) for p in passages], np.int64)
        # Fewer edits where more would leave a copy without any shared q-gram for certain.
        budgets = np.where(sizes < short, 0, np.minimum((sizes * edits).astype(np.int64), (sizes - _Q) // _Q))
        each = [_qgrams(p) for p in passages]
        grams = np.concatenate(each) if each else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(each)), [len(g) for g in each])
        place = np.concatenate([np.arange(len(g)) for g in each]) if each else owner
        order = np.argsort(grams, kind="stable")
        unique, first = np.unique(grams[order], return_index=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[_slots(unique)] = True
        needed = sizes + 1 - _Q - _Q * budgets
        whole = np.array([w for _, _, w in kept], bool)
        return cls([n for n, _, _ in kept], whole, sizes < short, passages, budgets, needed, unique, np.append(first, len(grams)), owner[order], place[order], seen, tiny)

    def _search_tiny(self, text: str) -> list[dict]:
        data = text.encode("utf-8", "replace")
        places = [(m.start(), m.end()) for m in _WORD.finditer(data)]
        words = [data[a:b].lower() for a, b in places]
        found = []
        for width in {len(w) for w in self.tiny}:
            for at in range(len(words) - width + 1):
                for name in self.tiny.get(tuple(words[at : at + width]), ()):
                    start, end = (len(data[:p].decode("utf-8", "ignore")) for p in (places[at][0], places[at + width - 1][1]))
                    found.append({"item_id": name, "start": start, "end": end, "edits": 0})
        return found

    def search(self, text: str | None) -> list[dict]:
        """The passages in ``text``, each with its first and end character and its edits."""
        return self._search_long(text or "") + (self._search_tiny(text) if self.tiny and text else [])

    def _search_long(self, text: str) -> list[dict]:
        letters, places = _letters(text)
        grams = _qgrams(letters)
        hits = np.flatnonzero(self.filter[_slots(grams)])
        if not len(hits) or not len(self.grams):
            return []
        at = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[at] == grams[hits]
        hits, at = hits[real], at[real]
        many = self.first[at + 1] - self.first[at]
        source = np.repeat(self.first[at] - np.concatenate(([0], np.cumsum(many)))[:-1], many) + np.arange(many.sum())
        owner, diagonal = self.owner[source], np.repeat(hits, many) - self.place[source]
        # Most texts share too few q-grams with any passage, whatever the diagonal.
        likely = (np.bincount(owner, minlength=len(self.needed)) >= self.needed)[owner]
        if not likely.any():
            return []
        owner, diagonal = owner[likely], diagonal[likely]
        # All q-grams of one copy lie within 2k + 1 diagonals, and so within one band of twice that width.
        step = 2 * self.budgets[owner] + 1
        low = np.floor_divide(diagonal, step)
        bands = np.stack((np.tile(owner, 2), np.concatenate((low, low - 1)), np.tile(step, 2)), 1)
        bands, counts = np.unique(bands, axis=0, return_counts=True)
        enough = counts >= self.needed[bands[:, 0]]
        found: dict[tuple, dict] = {}
        for number, band, width in bands[enough].tolist():
            passage, most = self.passages[number], int(self.budgets[number])
            edits, end = _align(passage, letters, band * width - most, 2 * width + 2 * most)
            if edits > most:
                continue
            begin = max(0, end - len(passage))
            inside = (begin > 0 and places[begin - 1] + 1 == places[begin]) or (end < len(places) and places[end - 1] + 1 == places[end])
            if self.exact[number] and inside:
                continue
            data = text.encode("utf-8", "replace")
            start, stop = (len(data[: int(p)].decode("utf-8", "ignore")) for p in (places[begin], places[end - 1] + 1))
            near = next((k for k in found if k[0] == number and abs(k[1] - end) <= width), (number, end))
            if near not in found or edits < found[near]["edits"]:
                found[near] = {"item_id": self.names[number], "start": start, "end": stop, "edits": edits}
        return self._joined([(self.whole[number], hit) for (number, _), hit in found.items()])

    @staticmethod
    def _joined(hits: list[tuple[bool, dict]]) -> list[dict]:
        """Whole passages, and stretches of regions where no whole one of the same item was found."""
        out = [hit for whole, hit in hits if whole]
        parts = sorted((hit for whole, hit in hits if not whole), key=lambda hit: (str(hit["item_id"]), hit["start"]))
        stretch: dict = {}
        for hit in parts:
            if any(o["item_id"] == hit["item_id"] and o["start"] < hit["end"] and hit["start"] < o["end"] for o in out if o is not stretch):
                continue
            if stretch and stretch["item_id"] == hit["item_id"] and hit["start"] <= stretch["end"]:
                stretch |= {"end": max(stretch["end"], hit["end"]), "edits": max(stretch["edits"], hit["edits"])}
            else:
                stretch = hit
                out.append(stretch)
        return out


def _align(passage: np.ndarray, letters: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a stretch of ``letters``, and that stretch's end.

    Only diagonals from ``low`` on, ``width`` of them, are looked at.
    """
    padded = np.zeros(len(passage) + width, np.int16) - 1
    first, last = max(0, low), min(len(letters), low + len(padded))
    if last <= first:
        return len(passage), 0
    padded[first - low : last - low] = letters[first:last]
    step = np.arange(width)
    costs = np.zeros(width, np.int64)
    for row, letter in enumerate(passage):
        costs = np.minimum(costs + (padded[row : row + width] != letter), np.append(costs[1:], len(passage)) + 1)
        costs = np.minimum.accumulate(costs - step) + step
    ends = low + len(passage) + step
    costs[(ends < 1) | (ends > len(letters))] = len(passage)
    best = int(costs.argmin())
    return int(costs[best]), int(ends[best])


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = 0.1, short: int = 40) -> DataFrame:
    """Copies of benchmark passages (item_id, text) in documents: doc_id, item_id, start, end, edits.

    A copy may differ from the passage by ``edits`` of its letters; a passage under ``short`` letters must be copied
    exactly, as words of their own. Of a passage with 400 letters or more, copies of any 300 in a row are found as
    well, with the most edits of any region of 200. Offsets are characters of the document, the start give
    or take the edits. Null text, and text without a letter or digit, matches nothing on either side; repeated rows
    give repeated results.

    The benchmark is searched in parts of bounded size, one after the other, so only one index is in memory.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // _PART + 1
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, start int, end int, edits int"
    found = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        index = spark.sparkContext.broadcast(PassageIndex.build(rows["item_id"].to_pylist(), rows["text"].to_pylist(), edits, short))

        def run(ids: list, texts: list, index=index) -> list:
            hits = [(i, x) for i, text in zip(ids, texts) for x in index.value.search(text)]
            return [[i for i, _ in hits], *([x[c] for _, x in hits] for c in ("item_id", "start", "end", "edits"))]

        found.append(stored(map_columns(documents.select("doc_id", "text"), run, schema), "benchmark-leaks"))
        index.unpersist()
    return reduce(DataFrame.union, found)
