"""The text operators applied to whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import byte_pairs, language, leaks, near_copies, passages, quality, token_records, top_products, toxicity
from supplylens.llm.chat_templates import digest_conversations, format_conversations
from supplylens.llm.components import stored
from supplylens.llm.periodic_runs import periodic_runs
from supplylens.llm.texts import in_fold
from supplylens.llm.vector_codes import compress_vectors
from supplylens.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _decided(documents: DataFrame, scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one document in five is held out of training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learn = ~in_fold("doc_id", 5, 0)
    model = quality.train(documents.where(learn), labels.where(learn & (F.col("quality") == 1)))
    return _decided(documents, quality.score_quality(documents, model), 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one document in four is held out of training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learn = ~in_fold("doc_id", 4, 2)
    model = toxicity.train(documents.where(learn), labels.where(learn))
    return _decided(documents, toxicity.score_toxicity(documents, model), 4, 2)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of every document; one document in four is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.train(documents.where(~held_out))
    labelled = language.label_languages(documents, model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, encoded and decoded by byte-level BPE; ``tokenizers`` defaults to TOKENIZER_DIR."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.digest_documents(_table(spark, folder, "documents"), ranks)


def document_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes every document's token ids as binary records and describes what the files hold."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents, target = _table(spark, folder, "documents"), run_folder(spark, "token-records")
    token_records.write_records(documents, path, 2, target)
    records = token_records.read_records(spark, target, documents.schema["doc_id"].dataType.simpleString())
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least three quarters of their five-word shingles."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with an earlier document."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark passages in documents."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in 64ths rounded down."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 64).cast("double"))).alias("vector")
    )
    return top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) for training and describes what the output holds."""
    return digest_conversations(format_conversations(conversations))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings compressed to eight codes each, with each vector's error and that of all with its label."""
    found = compress_vectors(_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"))
    codes = stored(found.codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    books = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("own"))).select("vec_id", "code", "error", "label_error", F.lit(books).alias("codebooks_sha256"))


def document_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in documents (doc_id, text): their number, the longest one, and digests.

    runs_sha256 covers a line ``start,length,period`` for each run, collapsed_sha256 the text with one period of each.
    """
    longest = F.expr("reduce(runs, CAST(NULL AS struct<start: long, length: long, period: long>), (best, r) -> CASE WHEN r.length <= best.length THEN best ELSE r END)")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs(documents).withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
