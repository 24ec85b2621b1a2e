"""Exact Jaccard join of documents on word n-grams, by rare-first prefix filtering.

All documents sort their n-grams in one order, rare ones first. Two similar documents then share
an n-gram among their first few. Only documents that do are compared, once for each pair, and only
if length, positions and a bitmap of the whole set leave the pair a chance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from supplylens.llm import words
from supplylens.llm.components import components, having_ids, stored
from supplylens.llm.texts import SLICE, map_columns, ready_for_texts

#: Cells that count n-grams for the common order. Any order is right; a finer one leaves fewer pairs.
_CELLS = 1 << 22
#: Cells that travel together, as one compressed array.
_CHUNK = 1 << 16
#: Hubs of a document whose bitmaps are looked at, and those it is then compared with. Any numbers are
#: right, since the last step finds all that is missing.
_HUBS, _NEAREST = 4, 2
#: Bytes of a document's bitmap.
_BITMAP = 256
#: Columns that hold a document's parities, 64 in each.
_PARITIES = ["odd0", "odd1", "odd2", "odd3"]


def ngrams(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram, an empty one has none."""
    return np.unique(words.shingle_hashes(words.word_hashes(text)[0], width))


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) & (_CELLS - 1)


def _least_common(size: int, percent: int) -> int:
    """N-grams that a similar set must share with one of ``size``."""
    return -(-size * percent // 100)


def _order(counts: DataFrame) -> np.ndarray:
    """From arrays of counts for each chunk of cells, how common each cell is: eight steps for each doubling."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, data in zip(batch["cell"].to_pylist(), batch["bits"].to_pylist()):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(zlib.decompress(data), np.uint32).astype(np.int64)
        for chunk, total in totals.items():
            steps = (8 * np.log2(total + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([steps.tobytes()], pa.binary())], ["cell", "bits"])

    order = np.zeros((_CELLS // _CHUNK, _CHUNK), np.uint8)
    summed = counts.repartition("cell").mapInArrow(add_up, "cell int, bits binary").toArrow()
    for chunk, steps in zip(summed["cell"].to_pylist(), summed["bits"].to_pylist()):
        order[chunk] = np.frombuffer(steps, np.uint8)
    return order.ravel()


def _parities(grams: np.ndarray) -> np.ndarray:
    """Whether the number of n-grams in each of 256 cells is odd; two sets differ in at least as many n-grams as parities."""
    odd = np.bincount((grams >> np.uint64(8)).astype(np.int64) & 255, minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(documents: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set size, a digest of the set, its bitmap and parities; and how common the n-grams of each cell are."""
    ready_for_texts(documents.sparkSession)
    target = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.int64()), ("bits", pa.binary()), ("cell", pa.int32()), *((c, pa.int64()) for c in _PARITIES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                sizes, digests, bits, odd = [], [], [], np.zeros((part.num_rows, len(_PARITIES)), np.int64)
                for i, text in enumerate(part["text"].to_pylist()):
                    grams = ngrams(text, width)
                    np.add.at(cells, _cell(grams), 1)
                    odd[i] = _parities(grams)
                    sizes.append(len(grams)), digests.append(int(words.mix(grams).sum().astype(np.int64))), bits.append(_bitmap(grams))
                columns = [part["doc_id"], sizes, digests, bits, [None] * len(sizes), *odd.T]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, target.types)], schema=target)
        chunks = [zlib.compress(chunk.tobytes(), 1) for chunk in cells.reshape(-1, _CHUNK)]
        nothing = [None] * len(chunks)
        columns = [nothing, nothing, nothing, chunks, range(len(chunks)), *[nothing] * len(_PARITIES)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, target.types)], schema=target)

    rows = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(target)), "ngram-sets")
    return rows.where("cell IS NULL").drop("cell"), _order(rows.where("cell IS NOT NULL").select("cell", "bits"))


def _prefixes(documents: DataFrame, order: np.ndarray, width: int, percent: int) -> DataFrame:
    """The first n-grams of each document in the common order: gram, doc_id, n, at, reach.

    ``reach`` tells how far in that order the document's first n-grams go. Documents with the same set as an earlier one in the task are left out; their digests link them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = shared.value, set()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                out: list[list] = [[], [], [], [], []]
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    grams = ngrams(text, width)
                    digest = int(words.mix(grams).sum())
                    if doc_id is None or not len(grams) or (len(grams), digest) in seen:
                        continue
                    seen.add((len(grams), digest))
                    n = len(grams)
                    count = order[_cell(grams)]
                    first = grams[np.lexsort((grams, count))][: n - _least_common(n, percent) + 1]
                    reach = int(order[_cell(first[-1:])][0]) << 8 | int(first[-1]) >> 56
                    for column, value in zip(out, (first.view(np.int64), np.full(len(first), doc_id), np.full(len(first), n), np.arange(len(first)), np.full(len(first), reach))):
                        column.append(value)
                if out[0]:
                    gram, doc, *small = map(np.concatenate, out)
                    yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(doc.astype(np.int64)), *(pa.array(x.astype(np.int32)) for x in small)], ["gram", "doc_id", "n", "at", "reach"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "gram long, doc_id long, n int, at int, reach int")


def _bitmap(grams: np.ndarray) -> bytes:
    """A bit for each cell of n-gram hashes that the set has any in."""
    bits = np.zeros(_BITMAP * 8, np.uint8)
    bits[(grams >> np.uint64(20)).astype(np.int64) & (_BITMAP * 8 - 1)] = 1
    return np.packbits(bits).tobytes()


def _possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, na, b, nb) whose bitmaps allow the similarity, with the largest number of n-grams in common.

    Each bit that only one set has is an n-gram that the other lacks.
    """
    sides = (profiles.select(F.col("doc_id").alias(x), F.col("bits").alias(f"{x}_bits")) for x in "ab")
    for x, side in zip("ab", sides):
        pairs = pairs.join(side, x)

    def test(a: list, na: list, b: list, nb: list, a_bits: list, b_bits: list) -> list:
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, _BITMAP) for x in (a_bits, b_bits))
        only = [np.bitwise_count(x & ~y).sum(1, dtype=np.int64) for x, y in ((left, right), (right, left))]
        na, nb = np.array(na), np.array(nb)
        common = np.minimum(na - only[0], nb - only[1])
        keep = np.flatnonzero(100 * common >= percent * (na + nb - common))
        return [np.array(x)[keep] for x in (a, na, b, nb, common)]

    return map_columns(pairs.select("a", "na", "b", "nb", "a_bits", "b_bits"), test, "a long, na int, b long, nb int, common int")


def _linked(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, judged on their whole sets. Only their own texts are shuffled."""
    pairs = stored(pairs.select("a", "b"), "likely-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    texts = having_ids(documents.select(F.col("doc_id").cast("long"), "text"), ids)

    def test(a: list, b: list, a_text: list, b_text: list) -> list:
        grams = lru_cache(256)(lambda text: ngrams(text, width))
        keep = []
        for i, (x, y) in enumerate(zip(a_text, b_text)):
            x, y = grams(x), grams(y)
            common = np.intersect1d(x, y, assume_unique=True).size
            if 100 * common >= percent * (len(x) + len(y) - common):
                keep.append(i)
        return [[a[i] for i in keep], [b[i] for i in keep]]

    for x in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")), x)
    return map_columns(pairs.select("a", "b", "a_text", "b_text"), test, "a long, b long")


#: How many n-grams can follow the one that documents x and y meet at, in both.
_AFTER = "least(x.n - x.at, y.n - y.at) - 1L"


def _near(percent: int, before: str) -> str:
    """Whether sizes and places let x and y be similar if they share at most ``before`` earlier n-grams."""
    return f"""100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)
        AND (100 + {percent}) * ({before} + 1 + {_AFTER}) >= {percent} * (x.n + y.n)"""


def _unlike(percent: int) -> str:
    """Whether parities or n-grams that only one of x and y can have rule out that they are similar.

    ``open`` counts a document's first n-grams that other components have too. If y's first n-grams reach
    farther than x's, y has none of x's others.
    """
    differ = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in _PARITIES)
    most = (f"{a}.n - if({a}.reach < {b}.reach, greatest({a}.n - ({a}.n * {percent}L + 99) div 100 + 1 - {a}.open, 0), 0)" for a, b in ("xy", "yx"))
    return f"""(100 + {percent}) * ({differ}) > (100 - {percent}) * (x.n + y.n)
        OR (100 + {percent}) * least({', '.join(most)}) < {percent} * (x.n + y.n)"""


def _met(both: DataFrame) -> DataFrame:
    """Pairs (a, na, b, nb) of x and y, the number of n-grams shared, and how many can follow the last."""
    pair = (F.col(c).alias(name) for c, name in (("x.doc_id", "a"), ("x.n", "na"), ("y.doc_id", "b"), ("y.n", "nb")))
    return both.groupBy(*pair).agg(F.count("*").alias("shared"), F.min(F.expr(_AFTER)).alias("rest"))


def _once(pairs: DataFrame) -> DataFrame:
    """Each pair in one order only, with what both orders share."""
    ends = F.array_sort(F.array(F.struct("a", "na"), F.struct(F.col("b").alias("a"), F.col("nb").alias("na"))))
    return pairs.select(ends[0].alias("p"), ends[1].alias("q"), "shared", "rest").select(
        F.col("p.a").alias("a"), F.col("p.na").alias("na"), F.col("q.a").alias("b"), F.col("q.na").alias("nb"), "shared", "rest"
    ).groupBy("a", "na", "b", "nb").agg(F.sum("shared").alias("shared"), F.min("rest").alias("rest"))


def near_copies(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents (doc_id, text) that chains of similar pairs connect: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of word n-grams have a Jaccard similarity of at least
    ``percent`` / 100, decided on 64-bit hashes. component_id is the smallest doc_id reachable. Null or
    empty text has no n-grams and no links. A repeated row is its own document with the same id; a
    null doc_id keeps its row and has no component.

    Equal sets are linked by their digests, and one document stands for all of them. Among the rest, each shared n-gram proposes one
    hub to all who have it, and every document is compared with the likeliest of its hubs. That
    connects most of a large group. Then only documents in different components are compared,
    which finds every missing connection without all pairs of a group.
    """
    sets, order = _sets(documents, width)
    alike = sets.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "digest")
    first = alike.groupBy("n", "digest").agg(F.min("doc_id").alias("b"))
    same = alike.join(first, ["n", "digest"]).select(F.col("doc_id").alias("a"), "b")
    bitmaps = sets.select("doc_id", "bits")
    # An id may repeat with other text. It only stays out if another document stands for each of its texts.
    copies = stored(same.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.col("a") != F.col("b")).alias("all")).where("all").select("doc_id"), "copies")
    singles = having_ids(documents.select(F.col("doc_id").cast("long"), "text"), copies, "left_anti")

    # One shuffle finds the n-grams that several documents have, and a hub for each of them. Without the
    # repartition, Spark would add what the hubs are chosen by to the rows before it shuffles them. The hub is the
    # document with the fewest rare n-grams: of a group of near copies the one closest to all others.
    of_gram = Window.partitionBy("gram")
    hub = F.max_by(F.struct("doc_id", "n", "at"), F.struct("reach", F.bitwise_not("doc_id"))).over(of_gram)
    prefixes = _prefixes(singles, order, width, percent).repartition("gram").select("*", F.count("*").over(of_gram).alias("documents"), hub.alias("x"))
    grams = stored(prefixes.where("documents > 1").drop("documents"), "shared-ngrams")

    def first_of(pairs: DataFrame, order: list, most: int) -> DataFrame:
        return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("b").orderBy(*order))).where(F.col("rank") <= most)

    to_hubs = grams.select("x", F.struct("doc_id", "n", "at").alias("y")).where(f"x.doc_id <> y.doc_id AND {_near(percent, 'least(x.at, y.at)')}")
    likely = first_of(_met(to_hubs), [F.desc("shared"), "a"], _HUBS)
    likely = first_of(_possible(likely, bitmaps, percent), [F.desc(F.col("common") / (F.col("na") + F.col("nb"))), "a"], _NEAREST)
    likely = likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(same.union(_linked(likely, documents, width, percent)), "links")
    found = components(links)
    placed = grams.drop("x").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).repartition("gram")
    placed = placed.withColumn("size", F.count("*").over(Window.partitionBy("gram", "component")))
    main, least, most = F.max_by("component", F.struct("size", "component")), F.min("component"), F.max("component")
    mixed = placed.select("*", *(f.over(of_gram).alias(c) for f, c in ((main, "main"), (least, "least"), (most, "most")))).where("least < most")
    mixed = stored(mixed.select("gram", "doc_id", "n", "at", "reach", "component", "main"), "mixed-ngrams")
    mixed = mixed.withColumn("open", F.count("*").over(Window.partitionBy("doc_id"))).join(sets.select("doc_id", *_PARITIES), "doc_id")
    # Similar documents meet at the first n-gram that they share, so nothing is shared before it. From there on
    # all shared n-grams are counted up to the last that can be such a first one.
    apart = mixed.where("component <> main").alias("x").join(mixed.alias("y"), (F.col("x.gram") == F.col("y.gram")) & F.expr(f"x.component <> y.component AND {_near(percent, '0')} AND NOT ({_unlike(percent)})"))
    apart = _once(_met(apart)).where((100 + percent) * (F.col("shared") + F.col("rest")) >= percent * (F.col("na") + F.col("nb")))
    more = _linked(_possible(apart, bitmaps, percent), documents, width, percent)
    found = components(links.union(more))
    return sets.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
