"""Alerts for facilities that stop reporting, kept up to date as stock rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import presets
from ..functions import month_label, month_number
from .month_folders import publish, read_published
from .stock_streams import _run, read_stock_stream

FACILITY = ["country", "facility_cd"]
MONTHS_SCHEMA = "country string, facility_cd string, months array<int>"
ALERTS_SCHEMA = "country string, facility_cd string, last_period string, silent_months long, resumed_period string"


def reported_months(stock: DataFrame) -> DataFrame:
    """The months in which each facility reported, as sorted month numbers; rows without a proper month don't count."""
    dated = stock.filter(F.col("period").rlike(presets.LABEL_FORMATS["stock.period"]))
    return dated.groupBy(*FACILITY).agg(F.array_sort(F.collect_set(month_number("period"))).alias("months"))


def reporting_lapses(months: DataFrame, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` months without a report, right after a month with one.

    A lapse lasts until the facility's next report (``resumed_period``) or, without one, up to the newest month of
    any facility.
    """
    newest = months.agg(F.max(F.element_at("months", -1))).scalar()
    ends = months.select(*FACILITY, "months", F.posexplode("months").alias("at", "month"))
    resumed = F.get("months", F.col("at") + 1)
    lapses = ends.select(*FACILITY, "month", resumed.alias("resumed"), F.coalesce(resumed - 1, newest).alias("until"))
    return lapses.filter(F.col("until") - F.col("month") >= least).select(
        *FACILITY, month_label("month").alias("last_period"), (F.col("until") - F.col("month")).cast("long").alias("silent_months"),
        F.when(F.col("resumed").isNotNull(), month_label("resumed")).alias("resumed_period"),
    )


def reporting_lapse_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Publish the reporting lapses of all facilities after each batch of stock extracts.

    Kept between batches is one row for each facility with its reported months, so the work of a batch
    follows the number of facilities and not that of stored rows. A late row shortens, splits or removes
    a lapse in the next version of the alerts. Event-time timers would drop such rows, so none are used.
    A batch replayed after a restart starts from the versions before it and writes its own again.
    """
    stored = T._parse_datatype_string(MONTHS_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        both = read_published(session, f"{out_dir}/months", stored, before=batch_id).unionByName(reported_months(batch))
        merged = both.groupBy(*FACILITY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("months"))
        publish(merged, f"{out_dir}/months", batch_id)
        publish(reporting_lapses(read_published(session, f"{out_dir}/months", stored)), f"{out_dir}/alerts", batch_id)

    stream = read_stock_stream(spark, source_dir, file_glob, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), available_now)


def read_lapse_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest alerts published by :func:`reporting_lapse_alerts`; those that last have no ``resumed_period``."""
    return read_published(spark, f"{out_dir}/alerts", T._parse_datatype_string(ALERTS_SCHEMA))
