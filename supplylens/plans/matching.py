"""Records that probably mean the same thing under different codes or names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import folded_text, months_per_pack, order_tablets, plan_tablets
from ..operators import left_join_mapped
from ..operators.components import connected_components


def facility_register(stock: DataFrame) -> DataFrame:
    """Stock facility codes that seem to denote one facility, grouped under the smallest of them.

    Codes of a country belong together when they share a site uid, or province, district and name where one of
    them has no uid at all. Every code is tied to one other of its group only, so a name that thousands
    share makes thousands of links and not their square.
    """
    code = ["country", "facility_cd"]
    names = [folded_text(c).alias(c) for c in ("datim_code", "snl1", "snl2", "facility")]
    seen = stock.select(*code, *names).distinct()
    uids = seen.filter("datim_code IS NOT NULL").select(*code, "datim_code").distinct()
    coded = seen.groupBy(*code).agg(F.count("datim_code").alias("uids"))

    by_uid = uids.groupBy("country", "datim_code").agg(F.min("facility_cd").alias("first"))
    same_uid = uids.join(by_uid, ["country", "datim_code"])
    place = ["country", "snl1", "snl2", "facility"]
    named = seen.filter("snl1 IS NOT NULL AND snl2 IS NOT NULL AND facility IS NOT NULL").select(*place, "facility_cd").distinct().join(coded, code)
    # A code without a uid links to all codes of its name, and so connects them with each other.
    by_name = named.groupBy(*place).agg(F.min(F.when(F.col("uids") == 0, F.col("facility_cd"))).alias("first")).filter("first IS NOT NULL")
    same_name = named.join(by_name, place)

    links = same_uid.select("country", "facility_cd", "first").union(same_name.select("country", "facility_cd", "first"))
    node = lambda column: F.struct("country", F.col(column).alias("facility_cd"))
    groups = connected_components(links.select(node("facility_cd").alias("a"), node("first").alias("b"))).select("node.*", F.col("component.facility_cd").alias("register_cd"))

    placed = coded.select(*code).join(groups, code, "left").withColumn("register_cd", F.coalesce("register_cd", "facility_cd"))
    register = ["country", "register_cd"]
    codes = placed.groupBy(*register).agg(F.count(F.lit(1)).alias("codes"))
    sites = uids.join(placed, code).groupBy(*register).agg(F.count_distinct("datim_code").alias("site_uids"))
    sized = placed.join(codes, register).join(sites, register, "left")
    return sized.select(*code, "register_cd", "codes", F.coalesce("site_uids", F.lit(0)).cast("long").alias("site_uids"))


def crosswalk_suggestions(unmatched: DataFrame, scoped_orders: DataFrame, marker: str = "ARV") -> DataFrame:
    """For planned items that the crosswalk doesn't know, the ordered products with the likest names.

    Names are compared by the words that both have, among products with the same months per pack. Only names that
    share a word are paired.
    """
    def named(rows: DataFrame, name: str, months) -> DataFrame:
        words = F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{N}]+)")))
        return rows.select(name, months.alias("months"), words.alias("words"))

    items = unmatched.filter("commodity_item IS NOT NULL").groupBy("commodity_item").agg(F.sum("item_quantity").alias("item_quantity"))
    products = scoped_orders.filter(F.col("item_tracer_category").contains(marker) & F.col("product_name").isNotNull()).select("product_name").distinct()
    left = named(items, "commodity_item", months_per_pack(plan_tablets("commodity_item"))).select("commodity_item", "months", F.size("words").alias("n"), F.explode("words").alias("word"))
    right = named(products, "product_name", months_per_pack(order_tablets("product_name"))).select("product_name", "months", F.size("words").alias("m"), F.explode("words").alias("word"))
    shared = left_join_mapped(left, right, ["months", "word"], "inner").groupBy("commodity_item", "product_name", "n", "m").agg(F.count(F.lit(1)).alias("both"))
    alike = shared.select("commodity_item", "product_name", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("likeness"))
    best = alike.groupBy("commodity_item").agg(F.max("likeness").alias("likeness"))
    return alike.join(best, ["commodity_item", "likeness"]).join(items, "commodity_item").select("commodity_item", "product_name", "likeness", "item_quantity")
