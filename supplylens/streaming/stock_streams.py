"""Streaming forms of the stock queries: deduplicated records and monthly reporter counts.

Both read stock extracts as they land in a folder (Parquet files with the stock schema)
and keep their progress in a checkpoint folder, so a stopped job restarts where it left
off without losing or repeating a record. Extracts may arrive in any order; a row for an
earlier month that comes late still counts, because neither query relies on event time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .month_folders import add_unseen, publish, read_months, read_published

# Keyed state that outgrows executor memory must live in RocksDB rather than on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stock_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stock extracts landing in ``source_dir`` as a stream with the declared stock schema."""
    reader = spark.readStream.schema(schemas.STOCK).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stock_stream_distinct_records(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Continuously add each never-seen 16-column stock record to a table in month folders.

    Each micro-batch first removes its own repeats, then the records that earlier batches stored for
    the same months (NULL equal to NULL). No record is kept in streaming state. A batch replayed after
    a restart writes the same files again. With ``available_now`` the call processes everything that
    has landed and returns the finished query; otherwise it returns the running query.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        add_unseen(batch, schemas.STOCK.fields, out_dir, batch_id)

    stream = read_stock_stream(spark, source_dir, file_glob, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), available_now)


def read_distinct_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows stored by :func:`stock_stream_distinct_records`."""
    return read_months(spark, out_dir, schemas.STOCK).select(*schemas.STOCK.fieldNames())


PRESENCE_FIELDS = [T.StructField(name, T.StringType()) for name in ("country", "period", "facility")]

COUNTS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("facilities", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _update_reporting_counts(out_dir: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        # The batch is read for its months, its new facilities and its row counts. A lost block is
        # recomputed from the replayable source.
        narrow = batch.select("country", "period", "facility").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Facilities repeat in many rows, so these are collapsed before they are compared.
            new = add_unseen(narrow.distinct(), PRESENCE_FIELDS, f"{out_dir}/presence", batch_id)
            none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
            totals = (
                read_published(batch.sparkSession, f"{out_dir}/counts", COUNTS_SCHEMA, before=batch_id)
                .unionByName(new.select("country", "period", one.alias("facilities"), none.alias("rows")))
                .unionByName(narrow.select("country", "period", none.alias("facilities"), one.alias("rows")))
                .groupBy("country", "period")
                .agg(F.sum("facilities").alias("facilities"), F.sum("rows").alias("rows"))
            )
            publish(totals, f"{out_dir}/counts", batch_id)
        finally:
            narrow.unpersist()

    return update


def stock_stream_reporting_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep facilities (distinct names, NULL one name) and rows per country and month up to date.

    Each micro-batch stores the (country, month, facility) triples it is first to see, and publishes
    new totals: those of the batch before plus its own. Only the stored triples of its own months are
    read. A batch replayed after a restart starts from the same earlier totals, so nothing counts
    twice. A late month simply adds to its own group.
    """
    stream = read_stock_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_update_reporting_counts(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def read_reporting_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals published by :func:`stock_stream_reporting_counts`."""
    return read_published(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
