"""Vectors compressed to a code for each of their parts, with exact whole-number arithmetic.

Codebooks are found by rounds of assigning parts to their nearest entry and moving each entry to the
mean of its parts. To find the nearest entry, the distances from each part to a few fixed pivots are
computed once. In each round, the difference between these and an entry's distances to the pivots is
a lower bound of the part's distance to the entry. Entries are tried by rising bound, up to the first
whose bound is beyond the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.components import stored
from supplylens.llm.texts import SLICE, ready_for_texts

_PIVOTS = 4
#: Larger whole numbers would let squared distances leave 64 bits.
_LARGEST = 1 << 28


@dataclass(frozen=True)
class Compressed:
    """``codes`` has vec_id, label, code and error; ``codebooks`` has axes for part, entry and place in the part."""

    codes: DataFrame
    codebooks: np.ndarray


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From each point to each of the others."""
    return np.sqrt(((points[:, None] - others[None]) ** 2).sum(-1, dtype=np.float64))


def spread_pivots(entries: np.ndarray, most: int = _PIVOTS) -> np.ndarray:
    """Entries far from each other: the first, then always the one farthest from those taken."""
    taken = [0]
    while len(taken) < min(most, len(entries)):
        taken.append(int(_distances(entries, entries[taken]).min(1).argmax()))
    return entries[taken]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry (ties: the first), the squared distance, and how many distances that took."""
    gaps = np.abs(to_pivots[:, None] - _distances(entries, pivots)[None]).max(-1)
    # Rounding must never make a bound larger than the distance.
    bounds = np.maximum(0, gaps * (1 - 1e-9) - 1e-3) ** 2
    order = np.argsort(bounds, 1, kind="stable")
    best, which = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    live, tried = np.arange(len(parts)), 0
    for rank in range(len(entries)):
        entry = order[live, rank]
        near = bounds[live, entry] <= best[live]
        live, entry = live[near], entry[near]
        if not len(live):
            break
        away = ((parts[live] - entries[entry]) ** 2).sum(1)
        better = (away < best[live]) | ((away == best[live]) & (entry < which[live]))
        best[live[better]], which[live[better]] = away[better], entry[better]
        tried += len(live)
    return which, best, tried


def _usable(scale: int) -> Column:
    """Whether a vector has only finite numbers that stay exact; infinite and missing ones fail the comparison."""
    return F.expr(f"vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) * {scale} < {_LARGEST})")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Compressed:
    """Codes of ``vectors`` (vec_id, vector, label): two hex digits for each of ``parts`` equal parts.

    Each number x counts as floor(scale * x). A part's codebook starts with that part of the vectors with
    the smallest vec_ids. After each round an entry becomes the mean of its parts, rounded down; an entry
    without parts stays. ``error`` is the sum of squared distances between parts and their entries.

    Vectors take no part when they or their vec_id are null, when they hold a missing, infinite or
    null number, or one beyond 2^28 / scale, and when their length differs from that of the smallest
    vec_id. A length that ``parts`` doesn't divide is filled up with zeros. Repeated rows count each. With
    fewer vectors than ``entries``, the codebooks are shorter; without any, they and the codes are empty.
    The driver gets one sum for each number of the codebooks.
    """
    spark = vectors.sparkSession
    ready_for_texts(spark)
    kinds = [f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    kept = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), "label").where(_usable(scale))
    first = kept.orderBy("vec_id", "vector").limit(1).collect()
    if not first:
        return Compressed(spark.createDataFrame([], f"{', '.join(kinds)}, code string, error long"), np.zeros((parts, 0, 0), np.int64))
    length = len(first[0].vector)
    width = -(-length // parts)
    kept = kept.where(F.size("vector") == length)

    def whole(rows: np.ndarray) -> np.ndarray:
        """Vectors as whole numbers, with an axis for parts."""
        filled = np.pad(np.floor(rows.reshape(-1, length) * scale).astype(np.int64), ((0, 0), (0, parts * width - length)))
        return filled.reshape(-1, parts, width)

    start = kept.orderBy("vec_id", "vector").limit(entries).collect()
    books = np.ascontiguousarray(whole(np.array([row.vector for row in start])).swapaxes(0, 1))
    pivots = np.stack([spread_pivots(book) for book in books])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                numbers = whole(rows["vector"].flatten().to_numpy())
                away = np.stack([_distances(numbers[:, p], pivots[p]) for p in range(parts)], 1)
                binary = [pa.array([x.tobytes() for x in values], pa.binary()) for values in (numbers.astype(np.int32), away)]
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], *binary], ["vec_id", "label", "numbers", "to_pivots"])

    measured = stored(kept.mapInArrow(measure, f"{', '.join(kinds)}, numbers binary, to_pivots binary"), "vector-parts")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, batch.num_rows, SLICE):
            rows = batch.slice(at, SLICE)
            numbers, away = (np.frombuffer(b"".join(rows[c].to_pylist()), kind).reshape(rows.num_rows, parts, -1) for c, kind in (("numbers", np.int32), ("to_pivots", np.float64)))
            numbers = numbers.astype(np.int64)
            found = [nearest_entries(numbers[:, p], away[:, p], books[p], pivots[p]) for p in range(parts)]
            yield rows, numbers, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                for _, numbers, which, _ in assigned(batch, books):
                    for p in range(parts):
                        np.add.at(totals[p, :, :width], which[:, p], numbers[:, p])
                        totals[p, :, width] += np.bincount(which[:, p], minlength=books.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

        sums = measured.select("numbers", "to_pivots").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros(books.size // width * (width + 1), np.int64)
        totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        totals = totals.reshape(parts, -1, width + 1)
        books = np.where(totals[..., width:] > 0, totals[..., :width] // np.maximum(1, totals[..., width:]), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, which, away in assigned(batch, books):
                codes = [x.tobytes().hex() for x in which.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], pa.array(codes), pa.array(away.sum(1))], ["vec_id", "label", "code", "error"])

    return Compressed(measured.mapInArrow(encode, f"{', '.join(kinds)}, code string, error long"), books)
