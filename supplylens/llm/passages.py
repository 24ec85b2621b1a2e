"""Passages that repeat across documents, found by MinHash bands of their paragraphs.

Passages may start anywhere in a line, so paragraphs are cut by content: 24 words from each anchor,
where an anchor is a word whose three-word phrase has the least hash of 24 in a row. Any 50 words
that two documents share therefore hold a paragraph that both have.

A paragraph's MinHash bands are all pairs of its four least hashes of five-word shingles. Paragraphs with a
Jaccard similarity of 0.75 or more share 18 of their 20 shingles, so the two least that they share are among
the four least of both: every such pair collides in a band. Documents with colliding paragraphs are
then compared exactly. For 24 words, 0.75 means 22 equal words in a row, as each changed word further
inside costs up to five shingles.

Each document is only compared with the earliest of a band, which may share no more than two phrases with it.
A paragraph's three runs of 22 words are therefore keys as well: all documents of such a key hold the same words,
so that comparing them with the earliest loses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm import words
from supplylens.llm.components import components, having_ids, stored
from supplylens.llm.texts import map_columns, ready_for_texts

#: Words in a paragraph, and phrases in a row of which one is an anchor.
PARAGRAPH = 24
#: Equal words in a row that make a repeat.
RUN = 22
#: Words in a shingle.
SHINGLE = 5
#: Least hashes of a paragraph whose pairs are its bands: two more than a band has, for the two shingles that may differ.
SKETCH = 4
#: Characters whose words are hashed at a time.
LETTERS = 1 << 18


def paragraphs(hashes: np.ndarray, sizes: list[int] | None = None) -> np.ndarray:
    """The first word of each paragraph; a text under 24 words has none, one without room for a window has its first word.

    ``hashes`` may hold the words of several texts in a row, with ``sizes`` words each.
    """
    sizes = np.array([len(hashes)] if sizes is None else sizes, np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    begins = ends - np.repeat(sizes, sizes)
    if len(hashes) < PARAGRAPH:
        return np.zeros(0, np.int64)
    at = np.arange(len(hashes))
    # Phrases that would reach into the next text never are the least, and only windows inside one text count.
    phrases = np.full(len(hashes) + PARAGRAPH - 1, ~np.uint64(0))
    phrases[: len(hashes) - 2] = words.mix(words.shingle_hashes(hashes, 3))
    phrases[: len(hashes)][at + 3 > ends] = ~np.uint64(0)
    least = words.sliding_min(phrases, PARAGRAPH)
    least[at + PARAGRAPH + 2 > ends] = 0
    # The largest of the minima around a phrase equals its own hash if it is one of them. Minima of other texts differ from it.
    around = ~words.sliding_min(np.concatenate((np.full(PARAGRAPH - 1, ~np.uint64(0)), ~least)), PARAGRAPH)
    only = (at == begins) & (at + PARAGRAPH + 2 > ends)
    return np.flatnonzero(((around == phrases[: len(hashes)]) | only) & (at + PARAGRAPH <= ends))


def bands(hashes: np.ndarray, starts: np.ndarray, texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys (bands and runs) of each text's paragraphs at ``starts``, and the number of the text that each is from."""
    texts = np.zeros(len(starts), np.int64) if texts is None else texts
    shingles = words.shingle_hashes(hashes, SHINGLE)[starts[:, None] + np.arange(PARAGRAPH - SHINGLE + 1)]
    _, distinct = np.unique(words.mix(shingles.sum(axis=1)) + texts.astype(np.uint64), return_index=True)
    least = np.sort(np.partition(shingles[distinct], SKETCH, axis=1)[:, :SKETCH], axis=1)
    keys = [words.mix(least[:, a] * np.uint64(3) + least[:, b]) for a, b in combinations(range(SKETCH), 2)]
    runs = words.run_hashes(hashes, RUN)
    keys = np.concatenate([*keys, *(runs[starts[distinct] + i] for i in range(PARAGRAPH - RUN + 1))])
    texts = np.resize(texts[distinct], len(keys))
    _, distinct = np.unique(keys + texts.astype(np.uint64), return_index=True)
    return keys[distinct], texts[distinct]


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``LETTERS`` characters, or one longer text."""
    first = letters = 0
    for i, text in enumerate(texts):
        if i > first and letters + len(text) > LETTERS:
            yield first, i
            first, letters = i, 0
        letters += len(text)
    if texts:
        yield first, len(texts)


def _band_keys(documents: DataFrame) -> DataFrame:
    """The keys of each document's paragraphs: key, doc_id."""
    ready_for_texts(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
            for first, end in _groups(texts):
                part = texts[first:end]
                hashes, at, _ = words.word_hashes("\n".join(part))
                bounds = np.cumsum([len(text.encode("utf-8", "replace")) + 1 for text in part])
                owner = np.searchsorted(bounds, at, side="right")
                starts = paragraphs(hashes, np.bincount(owner, minlength=len(part)))
                if len(starts):
                    keys, owners = bands(hashes, starts, owner[starts])
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[first:end][owners])], ["key", "doc_id"])

    return documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "key long, doc_id long")


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """The spans in order, with those that meet or overlap made one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _spans(runs: np.ndarray, known: np.ndarray) -> list[dict]:
    """All words of a text in runs that another text holds too, as spans; both are given by their runs' hashes."""
    equal = np.flatnonzero(np.isin(runs, known))
    breaks = np.flatnonzero(np.diff(equal) > RUN) + 1
    return [{"start": int(part[0]), "end": int(part[-1]) + RUN} for part in np.split(equal, breaks) if len(part)]


def _compare(ids: list, firsts: list, text_hashes: list, texts: list, earlier: list) -> list:
    """The columns of each pair of documents with the spans of the later one that the earlier one holds too."""
    runs = lru_cache(64)(lambda text: words.run_hashes(words.word_hashes(text)[0], RUN))
    return [ids, firsts, text_hashes, [_spans(runs(a), runs(b)) for a, b in zip(texts, earlier)]]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of each document (doc_id, text) that an earlier document holds too.

    Returns doc_id, first_doc_ids (the earliest documents that hold the passages), spans (first and
    end word of each passage, words being runs without white space), component_id (the smallest doc_id
    that a chain of shared passages reaches) and text_hash (xxhash64 of the text that the spans belong to).
    The smallest doc_id that holds a passage keeps its copy. Documents without repeats have no row, and
    neither do null, empty or short texts and null doc_ids. Of rows that repeat a doc_id, the one with the
    least text counts. Passages that no earlier document holds may repeat inside one document.

    Each passage is compared with the earliest documents whose paragraphs collide with its own. Where a later
    one holds more words at its ends, those can stay unreported if no paragraph of their own reaches them.
    """
    # The least doc_id of a key is found before the shuffle in each task, and joined back where there are several.
    keys = _band_keys(documents)
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = stored(firsts.where("first <> last").drop("last"), "shared-bands")
    pairs = stored(keys.join(firsts, "key").where("doc_id <> first").select("doc_id", "first").distinct(), "passage-pairs")

    def texts_of(column: str) -> DataFrame:
        ids = stored(pairs.select(F.col(column).alias("doc_id")).distinct(), "ids")
        texts = having_ids(documents.select(F.col("doc_id").cast("long"), "text"), ids).groupBy("doc_id").agg(F.min("text").alias("text"))
        return texts.select(F.col("doc_id").alias(column), F.col("text").alias(f"{column}_text"))

    both = pairs.join(texts_of("first"), "first").join(texts_of("doc_id"), "doc_id")
    both = both.select("doc_id", "first", F.xxhash64("doc_id_text").alias("text_hash"), "doc_id_text", "first_text")
    spans = "array<struct<start: int, end: int>>"
    found = map_columns(both, _compare, f"doc_id long, first long, text_hash long, spans {spans}")
    found = stored(found.where("size(spans) > 0"), "shared-passages")
    clusters = components(found.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    marked = found.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("first")).alias("first_doc_ids"), F.flatten(F.collect_list("spans")).alias("spans"))
    marked = marked.join(clusters, "doc_id").select("doc_id", "first_doc_ids", "spans", "component", "text_hash")

    def merge(ids: list, firsts: list, spans: list, *others: list) -> list:
        return [ids, firsts, [_joined([(s["start"], s["end"]) for s in own]) for own in spans], *others]

    return map_columns(marked, merge, f"doc_id long, first_doc_ids array<long>, spans {spans}, component_id long, text_hash long")


def without_spans(text: str | None, spans: list[dict] | None) -> str | None:
    """The text without these runs of words."""
    if not text or not spans:
        return text
    _, starts, ends = words.word_hashes(text)
    data, out, at = text.encode("utf-8", "replace"), [], 0
    for span in spans:
        out.append(data[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*out, data[at:]]).decode()
