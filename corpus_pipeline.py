"""From raw documents to token ids: quality, near copies, repeated passages, benchmark leaks, encoding.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. Its result is written as
Parquet and read again for the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import byte_pairs, leaks, near_copies, passages, quality
from supplylens.llm.components import having_ids, stored
from supplylens.llm.texts import map_columns


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects (score under 0.3)."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, labels.where("quality = 1"))
    return docs.where(quality.quality_score(model) >= 0.3)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text; only rows whose doc_id is null or repeated are shuffled."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    single = having_ids(docs.where("doc_id IS NOT NULL"), repeated, "left_anti")
    several = having_ids(docs, repeated).unionByName(docs.where("doc_id IS NULL"))
    return single.unionByName(several.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each group of near copies the document with the smallest doc_id.

    Rows that repeat both doc_id and text stay once. Documents with a null doc_id are only compared
    with each other, and only for equal text.
    """
    docs = _without_repeated_rows(docs)
    groups = near_copies.near_copies(docs)
    return having_ids(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages out of all documents but the first that holds them. Documents stay, and n_chars follows the text.

    Where texts differ under one doc_id, only the least of them is cut.
    """
    found = stored(passages.repeated_passages(docs).select("doc_id", "text_hash", "spans"), "passage-spans")
    ids = stored(found.select("doc_id"), "ids")
    # The documents' own columns travel as one, so that their names clash with none of the spans' columns.
    rows = having_ids(docs, ids).select("doc_id", F.struct("*").alias("row")).join(found, "doc_id")
    spans = F.when(F.xxhash64("row.text") == F.col("text_hash"), F.col("spans"))
    changed = rows.select(*(F.col("row")[c].alias(f"c{i}") for i, c in enumerate(docs.columns)), spans.alias("spans"))
    place = docs.columns.index("text")

    def cut(*columns: list) -> list:
        *values, spans = columns
        values[place] = [passages.without_spans(t, s) for t, s in zip(values[place], spans)]
        return values

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shorter = map_columns(changed, cut, schema)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return having_ids(docs, ids, "left_anti").select(*docs.columns).union(shorter)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark passage."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return having_ids(docs, stored(found.select("doc_id").distinct(), "leaks"), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, ids (little-endian unsigned 32-bit, binary) and n_tokens.

    The tokenizer's ranks are in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_pairs.encode_documents(docs, ranks)
    return coded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
