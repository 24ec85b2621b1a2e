"""Stock against need: where surplus can cover shortage, what a country holds, and when stock runs out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions import fiscal_quarter, month_label, month_number, months_of_treatment, months_per_pack, order_tablets
from ..operators import left_join_mapped, sum_or_zero

DISTRICT = ("country", "snl1", "snl2", "product", "period")
SERIES = ("country", "facility_cd", "product")


def _with_policy(records: DataFrame, policy: DataFrame) -> DataFrame:
    """Records of districts, with their country's least and most months of stock; others are left out."""
    bounds = policy.filter("min_months IS NOT NULL AND max_months IS NOT NULL").select("country", "min_months", "max_months")
    return records.filter("snl2 IS NOT NULL AND soh IS NOT NULL AND ami IS NOT NULL").join(bounds, "country")


def _balance(rows: DataFrame) -> DataFrame:
    """``rows`` with their shortage below the least and their surplus above the most months of stock, in packs."""
    none = F.lit(0.0)
    return rows.withColumn("shortage", F.greatest(F.expr("min_months * ami - soh"), none)).withColumn(
        "surplus", F.greatest(F.expr("soh - max_months * ami"), none)
    )


def district_redistribution(records: DataFrame, policy: DataFrame) -> DataFrame:
    """Shortage of each district, product and month, and how much of it the district's own surplus could cover.

    ``records`` are distinct stock records, ``policy`` the months of stock that facilities should keep.
    """
    totals = _balance(_with_policy(records, policy)).groupBy(*DISTRICT).agg(F.sum("shortage").alias("shortage"), F.sum("surplus").alias("surplus"))
    return totals.filter("shortage > 0").withColumn("movable", F.least("shortage", "surplus"))


def facility_transfers(records: DataFrame, policy: DataFrame) -> DataFrame:
    """Which facility sends how many packs of a product to which other one of its district, per month.

    All surplus of a district, laid end to end by facility code, is set against all its shortage laid out the
    same way. A transfer is a stretch of both that lies within one giver and one taker. So each facility adds one
    boundary and no pairs of facilities are formed, however many a district has.
    """
    usable = _with_policy(records, policy).filter("soh >= 0 AND ami >= 0 AND min_months <= max_months")
    stocks = usable.groupBy(*DISTRICT, "facility_cd", "min_months", "max_months").agg(F.sum("soh").alias("soh"), F.sum("ami").alias("ami"))
    by_code = Window.partitionBy(*DISTRICT).orderBy("facility_cd")
    until, before = (by_code.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))
    own = F.when(F.col("surplus") > 0, F.sum("surplus").over(before)).otherwise(F.sum("shortage").over(before))
    ends = _balance(stocks).filter("shortage > 0 OR surplus > 0").select(
        *DISTRICT, "facility_cd", "shortage", "surplus", F.coalesce(own, F.lit(0.0)).alias("start"),
        F.sum("shortage").over(until).alias("need_end"), F.sum("surplus").over(until).alias("spare_end"),
    )
    group = Window.partitionBy(*DISTRICT)
    moved = ends.withColumn("moved", F.least(F.max("need_end").over(group), F.max("spare_end").over(group)))
    # A facility takes part if its stretch begins before all that can move has moved.
    end = F.least(F.when(F.col("surplus") > 0, F.col("spare_end")).otherwise(F.col("need_end")), "moved")
    taking_part = moved.filter("start < moved")
    boundaries = taking_part.groupBy(*DISTRICT, end.alias("end")).agg(
        F.max(F.when(F.col("surplus") > 0, F.col("facility_cd"))).alias("giver"), F.max(F.when(F.col("shortage") > 0, F.col("facility_cd"))).alias("taker")
    )
    # Read from the far end, the giver and the taker of a stretch are those whose boundaries came last.
    back = Window.partitionBy(*DISTRICT).orderBy(F.desc("end"))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return boundaries.select(
        *DISTRICT,
        F.last("giver", ignorenulls=True).over(so_far).alias("from_facility_cd"),
        F.last("taker", ignorenulls=True).over(so_far).alias("to_facility_cd"),
        (F.col("end") - F.lead("end", 1, 0.0).over(back)).alias("quantity"),
    ).filter("quantity > 0")


def national_stock_position(records: DataFrame, months_valid: int = 3) -> DataFrame:
    """National stock of each product per month; who missed a report counts with the last one, for a while.

    A facility's newest report of a product counts for ``months_valid`` months, its own included, until the
    next one replaces it, and no longer than the newest month of any report. The stock table is first reduced
    to one row for each facility, product and month.
    """
    reports = records.filter(F.col("soh").isNotNull() & F.col("period").rlike(presets.LABEL_FORMATS["stock.period"]))
    monthly = reports.groupBy(*SERIES, month_number("period").alias("month")).agg(
        F.sum("soh").alias("soh"), F.sum(F.when(F.col("ami").isNotNull(), F.col("soh"))).alias("soh_used"), F.sum("ami").alias("ami")
    )
    newest = reports.agg(F.max(month_number("period"))).scalar()
    following = F.lead("month").over(Window.partitionBy(*SERIES).orderBy("month"))
    until = F.least(F.col("month") + months_valid - 1, newest, following - 1)
    current = monthly.withColumn("until", until).withColumn("now", F.explode(F.sequence("month", "until")))
    carried = F.col("now") > F.col("month")
    return current.groupBy("country", "product", month_label("now").alias("period")).agg(
        F.sum("soh").alias("soh"),
        F.sum(F.when(carried, F.col("soh")).otherwise(0.0)).alias("soh_carried"),
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(carried).alias("facilities_carried"),
        F.try_divide(F.sum("soh_used"), F.sum("ami")).alias("mos"),
    )


def stock_out_forecast(records: DataFrame, weight: float = 0.2) -> DataFrame:
    """Expected monthly use of each product at each facility, and the month in which its stock will run out.

    The forecast is the mean use so far at first. Each further month moves it by ``weight`` of the
    difference, or by more while there are few months. ``last_use_forecast`` is what the months before the
    newest one gave, to compare with what was used. A facility's series holds one entry for each month.
    """
    usable = records.filter((F.col("soh") >= 0) & (F.col("ami") >= 0) & F.col("period").rlike(presets.LABEL_FORMATS["stock.period"]))
    monthly = usable.groupBy(*SERIES, "period").agg(F.sum("soh").alias("soh"), F.sum("ami").alias("use"))
    series = monthly.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("period", "soh", "use"))).alias("months"))

    def smoothed(months: str) -> str:
        return f"""aggregate({months}, named_struct('level', double(0), 'n', 0), (s, m) -> named_struct(
            'level', s.level + greatest({weight}D, 1D / (s.n + 1)) * (m.use - s.level), 'n', s.n + 1), s -> IF(s.n > 0, greatest(s.level, 0D), NULL))"""

    before = "slice(months, 1, size(months) - 1)"
    forecast = series.selectExpr(
        *SERIES, "element_at(months, -1) AS newest", f"element_at(IF(size(months) > 1, {before}, NULL), -1).use AS previous_use",
        f"{smoothed(before)} AS last_use_forecast", f"{smoothed('months')} AS expected_use",
    ).select(*SERIES, "newest.period", "newest.soh", F.col("newest.use").alias("last_use"), "previous_use", "last_use_forecast", "expected_use")
    last_month = 9999 * 12 + 11
    # The division may round a whole number of months to a neighbour.
    near = F.ceil(F.when(F.col("soh") > 0, F.least(F.try_divide("soh", "expected_use"), F.lit(2.0 * last_month))).otherwise(0.0))
    months = near + F.when((near - 1) * F.col("expected_use") >= F.col("soh"), F.when(near > 0, -1).otherwise(0)).when(near * F.col("expected_use") < F.col("soh"), 1).otherwise(0)
    out = month_number("period") + months
    return forecast.withColumn("stock_out_period", F.when(out <= last_month, month_label(out)))


def tld_resupply_need(sites: DataFrame, position: DataFrame, policy: DataFrame, product_marker: str = presets.GAP_PRODUCT_MARKER) -> DataFrame:
    """Months of treatment that each country must order to fill its stock up to policy, per fiscal quarter.

    ``sites`` are site results with their country as operating unit, ``position`` the national stock. Stock counts as
    of the quarter's last month. A country without stock rows or policy gets NULL.
    """
    quarters = sites.filter(F.col("period").rlike(presets.LABEL_FORMATS["indicators.period"]))
    patients = quarters.groupBy(F.col("operatingunit").alias("country"), "period").agg(sum_or_zero("value").alias("patients"))
    held = F.coalesce(months_of_treatment(months_per_pack(order_tablets("product")), "soh"), F.lit(0.0))
    ends_quarter = F.substring("period", 6, 2).isin("03", "06", "09", "12")
    stock = position.filter(F.col("product").contains(product_marker) & ends_quarter).groupBy(
        "country", fiscal_quarter(F.to_date(F.concat("period", F.lit("-01")))).alias("period")
    ).agg(F.sum(held).alias("stock_mot"))
    known = left_join_mapped(patients, stock, ["country", "period"], null_safe=False)
    known = left_join_mapped(known, policy.select("country", "max_months"), "country", null_safe=False)
    needed = known.withColumn("target_mot", F.col("patients") * F.col("max_months")).drop("max_months")
    short = F.col("target_mot") - F.col("stock_mot")
    return needed.withColumn("order_mot", F.when(short.isNotNull(), F.greatest(short, F.lit(0.0))))
