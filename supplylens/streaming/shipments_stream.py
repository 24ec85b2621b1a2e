"""Streaming shipped supply: months of treatment per country and fiscal quarter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets, schemas
from ..functions import fiscal_quarter, lookup_values, months_of_treatment, shipment_months
from ..operators import sum_or_zero
from .month_folders import publish, read_published
from .stock_streams import use_disk_backed_state

SUPPLY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("mer_pd", T.StringType()),
    T.StructField("MoT", T.DoubleType()),
])


def shipments_stream_supply(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    countries: Mapping[str, str] = presets.GAP_COUNTRIES,
    product_marker: str = presets.GAP_PRODUCT_MARKER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Maintain shipped months of treatment per country and quarter as shipment files land.

    A running aggregate keyed by (country, quarter) holds one small state row per key;
    each micro-batch publishes the complete result as a new version under ``out_dir``, so a
    replayed batch writes the same version again. A shipment received long ago adds to its own
    quarter whenever it arrives.
    """
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schemas.SHIPMENTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    scoped = stream.filter(F.col("country").isin(list(countries)) & F.col("product").contains(product_marker))
    labelled = scoped.select(
        lookup_values("country", countries).alias("country"),
        fiscal_quarter("receive_date").alias("mer_pd"),
        months_of_treatment(shipment_months("product"), "amount").alias("MoT"),
    )
    totals = labelled.groupBy("country", "mer_pd").agg(sum_or_zero("MoT").alias("MoT"))

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_dir, batch_id)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_stream_supply(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete table written by :func:`shipments_stream_supply`."""
    return read_published(spark, out_dir, SUPPLY_SCHEMA)
