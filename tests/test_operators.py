"""DataFrame operators and their NULL rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplylens.operators import (
    anti_join,
    clean_name,
    clean_names,
    count_distinct_null_as_value,
    coverage_rate,
    deduplicate,
    filter_not_in,
    find_duplicates,
    left_join_mapped,
    left_join_natural,
    pivot_presence,
    promote_hierarchy,
    semi_join,
    sort_rows,
    sum_or_zero,
    summarize_by_type,
    transform_by_type,
    union_by_name,
)


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "key string, w int")
    joined = sorted((r.v, r.w) for r in left_join_mapped(left, right, {"k": "key"}).collect())
    assert joined == [(1, 10), (2, 20), (3, None)]
    assert sorted(r.v for r in semi_join(left, right, {"k": "key"}).collect()) == [1, 2]
    assert [r.v for r in anti_join(left, right, {"k": "key"}).collect()] == [3]
    strict = sorted((r.v, r.w) for r in left_join_mapped(left, right, {"k": "key"}, null_safe=False).collect())
    assert strict == [(1, 10), (2, None), (3, None)]


def test_natural_join_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([("p", 5.0)], "product_name string, q double")
    xw = spark.createDataFrame([("p", "i1"), ("p", "i2"), ("p", "i2")], "product_name string, item string")
    assert left_join_natural(left, xw).count() == 3


def test_filter_not_in_keeps_null(spark):
    df = spark.createDataFrame([("FY18",), ("FY24",), (None,)], "y string")
    assert sorted(df.filter(filter_not_in("y", ["FY18", "FY19"])).collect(), key=str) == sorted(
        [T.Row(y="FY24"), T.Row(y=None)], key=str
    )


def test_sum_or_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", float("nan")), ("b", 2.0)], "g string, x double")
    got = dict(df.groupBy("g").agg(sum_or_zero("x").alias("s")).collect())
    assert got == {"a": 0.0, "b": 3.0}


def test_count_distinct_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "f string")
    assert df.agg(count_distinct_null_as_value("f")).first()[0] == 3


def test_duplicates_and_deduplicate(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", 2)], "x string, y int")
    assert [tuple(r) for r in find_duplicates(df, copies="copies").collect()] == [("a", None, 2)]
    assert deduplicate(df).count() == 3


def test_coverage_rate(spark):
    df = spark.createDataFrame([("z", "u1"), ("z", None), ("z", "u3"), ("g", None)], "c string, uid string")
    got = sorted(tuple(r) for r in coverage_rate(df, ["c"], F.col("uid").isNotNull(), "n", "uid_n", "pct").collect())
    assert got == [("g", 1, 0, "0%"), ("z", 3, 2, "66.7%")]


def test_pivot_presence(spark):
    df = spark.createDataFrame([("a", "2024-01"), ("a", "2024-01"), ("b", "2023-12")], "id string, p string")
    got = sorted(tuple(r) for r in pivot_presence(df, ["id"], "p", ["2023-12", "2024-01", "2024-02"]).collect())
    assert got == [("a", 0, 1, 0), ("b", 1, 0, 0)]


def test_promote_hierarchy_reads_original_row(spark):
    df = spark.createDataFrame(
        [("West Africa Region", "Ghana", "Ashanti"), ("Zambia", "Lusaka", "Kafue")],
        "operatingunit string, snu1 string, psnu string",
    )
    got = sorted(tuple(r) for r in promote_hierarchy(df, ["Ghana", "Mali"]).collect())
    assert got == [("Ghana", "Ashanti", "Ashanti"), ("Zambia", "Lusaka", "Kafue")]


def test_sort_rows_byte_order_nulls_last(spark):
    df = spark.createDataFrame([("eSwatini",), (None,), ("Zambia",), ("Angola",)], "c string")
    assert [r.c for r in sort_rows(df, ["c"]).collect()] == ["Angola", "Zambia", "eSwatini", None]


def test_union_by_name_fills_and_checks_types(spark):
    a = spark.createDataFrame([(1.0, "x")], "q double, s string")
    b = spark.createDataFrame([("y", 2.0)], "s string, cost double")
    out = union_by_name(a, b)
    assert sorted(out.columns) == ["cost", "q", "s"] and out.count() == 2
    c = spark.createDataFrame([("text",)], "q string")
    with pytest.raises(TypeError):
        union_by_name(a, c)


def test_clean_names():
    assert clean_name("Ship-To Country") == "ship_to_country"
    assert clean_name("Quantity (kits)") == "quantity_kits"
    assert clean_name("ProductCategory") == "product_category"
    assert clean_name("Côte") == "cote"


def test_clean_names_numbers_repeats(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`A b` int, `a-b` int, `SKU` int")
    assert clean_names(df).columns == ["a_b", "a_b_2", "sku"]


def test_typed_transforms(spark):
    df = spark.createDataFrame([("z", 0, 3, True)], "c string, m1 int, m2 int, flag boolean")
    present = transform_by_type(df, lambda t: isinstance(t, T.IntegerType), lambda c: (c > 0).cast("int"), ["c"])
    assert tuple(present.first()) == ("z", 0, 1, True)
    summed = summarize_by_type(present, ["c"])
    assert summed.columns == ["c", "m1", "m2"]


def test_left_join_aggregate(spark):
    from supplylens.operators import left_join_aggregate

    left = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    right = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0)], "k string, q double")
    got = sorted(
        (tuple(r) for r in left_join_aggregate(left, right, "k", [sum_or_zero("q").alias("q")]).collect()),
        key=str,
    )
    assert got == sorted([("a", 3.0), (None, 5.0), ("c", None)], key=str)


def test_restrict_to_values_prunes_and_keeps_missing(spark, scratch):
    from supplylens.operators import restrict_to_values

    rows = [("2023-01", 1), ("2023-02", 2), ("2023-03", 3), (None, 4)]
    spark.createDataFrame(rows, "period string, v int").write.partitionBy("period").parquet(f"{scratch}/stored")
    stored = spark.read.schema("v int, period string").parquet(f"{scratch}/stored")
    touched = spark.createDataFrame([("2023-02",), ("2023-03",), ("2023-03",), (None,), ("2024-01",)], "month string")
    listed = restrict_to_values(stored, "period", touched, "month")
    assert sorted((tuple(r) for r in listed.collect()), key=str) == sorted([(2, "2023-02"), (3, "2023-03"), (4, None)], key=str)
    scan = next(line for line in listed._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    assert "subquery" in scan.split("PartitionFilters")[1].split("]")[0]
