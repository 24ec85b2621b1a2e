"""One long table of every country's headline figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions import recode_values


def _measures(report: DataFrame, country: str, period: Column, columns: dict[str, str]) -> DataFrame:
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value")) for name, column in columns.items()))
    return report.select(F.col(country).alias("country"), period.cast("string").alias("period"), F.explode(values).alias("m")).select("country", "m.measure", "period", "m.value")


def country_scorecard(treatment: DataFrame, cost: DataFrame, matches: DataFrame, completeness: DataFrame, silence: DataFrame) -> DataFrame:
    """Headline figures per country, measure and period, with one spelling for each country.

    Takes the reports of planned and procured treatment and cost, of site matches, of identifier
    completeness and of silent facilities. Figures of one country under several spellings are added up.
    """
    none = F.lit(None)
    figures = [
        _measures(treatment, "Country", F.col("FiscalYear"), {"planned_mot": "PlannedMOT", "procured_mot": "ArtmisMOT"}),
        _measures(cost, "country", F.col("cop"), {"planned_cost": "planned_cost", "procured_cost": "procured_cost"}),
        _measures(matches, "operatingunit", none, {"sites": "n", "matched_sites": "matches"}),
        _measures(completeness, "country", none, {"stock_rows": "n", "stock_rows_with_uid": "uid"}),
        _measures(silence, "country", F.lit(presets.ACTIVITY_AS_OF), {"facilities": "n", "silent_facilities": "no_data_3m"}),
    ]
    spelt = reduce(DataFrame.unionByName, figures).withColumn("country", recode_values("country", presets.ORDER_COUNTRY_ALIASES))
    return spelt.groupBy("country", "measure", "period").agg(F.sum("value").alias("value"))
