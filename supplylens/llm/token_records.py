"""Token ids in length-delimited binary records, with an offset index for shuffled reads.

A record is the sequence's length in bytes (8 bytes), the masked CRC-32C of those 8 bytes (4),
the ids, and the masked CRC-32C of the ids (4), all little-endian. Ids take 2 bytes where the
vocabulary allows it and else 4. Beside each ``part-N.records`` lies ``part-N.index.parquet``
with doc_id, offset (of the record) and n_tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplylens.llm.byte_pairs import WordMemory
from supplylens.llm.checksums import masked_crc32c
from supplylens.llm.texts import SLICE, open_folder, ready_for_texts

#: Bytes read from a record file at a time, at least.
_READ = 4 << 20
#: Words encoded as one text; each call costs more than a word.
_JOINED = 500
#: Words remembered by a worker.
_REMEMBERED = 800_000


def frame(sequences: list[bytes]) -> list[bytes]:
    """Each sequence as a record."""
    sizes = [len(s).to_bytes(8, "little") for s in sequences]
    heads, bodies = (masked_crc32c(x).astype("<u4") for x in (sizes, sequences))
    return [n + h.tobytes() + s + b.tobytes() for n, h, s, b in zip(sizes, heads, sequences, bodies)]


def _bodies(records: list[bytes]) -> list[bytes]:
    """The sequences of whole records; raises ValueError where a checksum differs."""
    sizes, bodies = [r[:8] for r in records], [r[12:-4] for r in records]
    for parts, found in ((sizes, [r[8:12] for r in records]), (bodies, [r[-4:] for r in records])):
        if masked_crc32c(parts).astype("<u4").tobytes() != b"".join(found):
            raise ValueError("a record's checksum differs")
    return bodies


def unframe(source) -> Iterator[list[bytes]]:
    """The sequences of an open record file, some at a time; raises ValueError where a checksum differs."""
    rest = b""
    while data := source.read(_READ):
        rest += data
        at, records = 0, []
        while len(rest) >= at + 12:
            end = at + 16 + int.from_bytes(rest[at : at + 8], "little")
            if len(rest) < end:
                break
            records.append(rest[at:end])
            at = end
        yield _bodies(records)
        rest = rest[at:]
    if rest:
        raise ValueError("the last record is cut off or its length is damaged")


def _in_one_text(words: list[str], encode: Callable[[list[str]], list[np.ndarray]], sizes: np.ndarray) -> list[bytes]:
    """Encodes words that each start with a space, many in one text, and cuts the ids apart by the bytes they stand for.

    ``sizes`` has the bytes of each id. A word with white space elsewhere at its ends could join its neighbour, so it is encoded alone.
    """
    plain = [w[:1] == " " and w.strip() == w[1:] != "" for w in words]
    joined = [w for w, p in zip(words, plain) if p]
    alone = iter(encode([w for w, p in zip(words, plain) if not p]))
    if joined:
        ids = np.concatenate(encode(["".join(joined[at : at + _JOINED]) for at in range(0, len(joined), _JOINED)]))
        reach, ends = np.cumsum(sizes[ids]), np.cumsum([len(w.encode()) for w in joined])
        cuts = np.searchsorted(reach, ends)
        if cuts[-1] != len(ids) - 1 or (reach[cuts] != ends).any():
            return [x.tobytes() for x in encode(words)]
        data, cuts = ids.tobytes(), [0, *((cuts + 1) * ids.itemsize).tolist()]
        parts = iter([data[start:end] for start, end in pairwise(cuts)])
    return [next(parts) if p else next(alone).tobytes() for p in plain]


@cache
def _encoder(path: str):
    """Encodes texts with the tokenizers library, as little-endian unsigned 32-bit ids.

    With a plain byte-level tokenizer, words are remembered; any other one gets whole texts.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    described = json.loads(tokenizer.to_str())
    split = described["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if plain and not described["normalizer"] and not described["truncation"] and not described["padding"]:
        # A byte-level token has a character for each byte.
        vocabulary = tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return WordMemory(lambda words: _in_one_text(words, encode, sizes), _REMEMBERED), tokenizer.get_vocab_size()
    return lambda texts: [x.tobytes() for x in encode([t or "" for t in texts])], tokenizer.get_vocab_size()


def write_records(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Writes each document's ids and ``end_id`` into ``folder``, in ascending order of doc_id.

    ``tokenizer`` is the path of a tokenizer file that all executors can open. Null text counts
    as empty and has only the end id. Null doc_ids come first, and repeated rows stay. A task
    that runs again replaces its own files. Returns a row for each file: part, n_documents, n_tokens.
    """
    ready_for_texts(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, store = TaskContext.get(), open_folder(folder)
        encode, words = _encoder(tokenizer)
        width = "<u2" if max(words - 1, end_id) < 1 << 16 else "<u4"
        name = f"part-{context.partitionId():06d}"
        draft = f"{store[1]}/_{name}-{context.taskAttemptId()}"
        ids, offsets, counts, at, out = [], [], [], 0, None
        store[0].create_dir(store[1])
        for batch in batches:
            out = out or store[0].open_output_stream(draft)
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                sequences = [np.append(np.frombuffer(x, "<u4"), end_id).astype(width) for x in encode(part["text"].to_pylist())]
                for record, sequence in zip(frame([s.tobytes() for s in sequences]), sequences):
                    out.write(record)
                    offsets.append(at), counts.append(len(sequence))
                    at += len(record)
                ids.append(part["doc_id"])
        if out is None:
            return
        out.close()
        index = pa.table({"doc_id": pa.chunked_array(ids), "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        pq.write_table(index, f"{draft}.index", filesystem=store[0])
        store[0].move(draft, f"{store[1]}/{name}.records")
        store[0].move(f"{draft}.index", f"{store[1]}/{name}.index.parquet")
        yield pa.RecordBatch.from_pydict({"part": [name], "width": [width], "n_documents": [len(counts)], "n_tokens": [sum(counts)]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part string, width string, n_documents long, n_tokens long")
    written.write.parquet(f"{folder}/files")
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_records(spark: SparkSession, folder: str, doc_id: str = "long") -> DataFrame:
    """Reads the records back in order: doc_id, start (ids before the document), ids (32-bit, binary).

    Every checksum is tested. Each file is read by one task, a few records at a time.
    """
    ready_for_texts(spark)
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "width", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = pq.read_table(f"{path}/{row['part']}.index.parquet", columns=["doc_id"], filesystem=store)["doc_id"]
                start, at = row["start"], 0
                with store.open_input_stream(f"{path}/{row['part']}.records") as source:
                    for bodies in unframe(source):
                        sequences = [np.frombuffer(b, row["width"]).astype("<u4") for b in bodies]
                        starts = start + np.concatenate(([0], np.cumsum([len(s) for s in sequences])))
                        own = ids.slice(at, len(bodies)).combine_chunks()
                        data = pa.array([s.tobytes() for s in sequences], pa.binary())
                        yield pa.RecordBatch.from_arrays([own, pa.array(starts[:-1], pa.int64()), data], ["doc_id", "start", "ids"])
                        start, at = int(starts[-1]), at + len(bodies)

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "part")
    return spread.mapInArrow(read, f"doc_id {doc_id}, start long, ids binary")


def read_shuffled(spark: SparkSession, folder: str, seed: int = 0, doc_ids: DataFrame | None = None) -> DataFrame:
    """Reads records in an order drawn by ``seed``, each at its offset: doc_id, ids (32-bit, binary).

    Only the index is shuffled and sorted, never the ids. With ``doc_ids`` (doc_id), only the records of
    those documents are read. Repeated rows each have a record; a null doc_id matches none of ``doc_ids``.
    """
    ready_for_texts(spark)
    widths = spark.read.parquet(f"{folder}/files").select("part", "width")
    index = spark.read.parquet(f"{folder}/*.index.parquet").withColumn("part", F.regexp_extract("_metadata.file_name", r"^(part-\d+)", 1))
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    kind = index.schema["doc_id"].dataType.simpleString()
    drawn = index.join(widths, "part").withColumn("place", F.xxhash64(F.lit(seed), "part", "offset"))
    drawn = drawn.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "part", "width", "offset", "n_tokens")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                rows, records = part.to_pylist(), [b""] * part.num_rows
                source, name = None, None
                for at in sorted(range(len(rows)), key=lambda i: (rows[i]["part"], rows[i]["offset"])):
                    row = rows[at]
                    if row["part"] != name:
                        name = row["part"]
                        source = store.open_input_file(f"{path}/{name}.records")
                    records[at] = source.read_at(16 + row["n_tokens"] * np.dtype(row["width"]).itemsize, row["offset"])
                ids = [np.frombuffer(b, r["width"]).astype("<u4").tobytes() for b, r in zip(_bodies(records), rows)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return drawn.mapInArrow(read, f"doc_id {kind}, ids binary")
