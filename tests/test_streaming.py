"""Streaming and incremental queries: any arrival order, repeats and restarts give the batch result.

The landed extracts are cut from the test tables; the late and repeated deliveries are
made up for these tests by re-sending some rows.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import folder
from pyspark.sql import functions as F

from supplylens import schemas
from supplylens.plans import demand, reporting
from supplylens.sources import tables
from supplylens.streaming import month_folders, shipments_stream, stock_streams


def _land(df, path):
    """Write one extract file (a small test table, so through pandas)."""
    arrow_schema = pa.schema([(f.name, {"string": pa.string(), "double": pa.float64(), "date": pa.date32()}[f.dataType.simpleString()]) for f in df.schema.fields])
    pq.write_table(pa.Table.from_pandas(df.toPandas(), schema=arrow_schema, preserve_index=False), path)


def _stock_deliveries(spark):
    stock = tables.load(spark, folder("odd"), "stock")
    late = stock.filter(F.col("period") <= "2022-12")
    on_time = stock.filter(F.col("period") > "2022-12")
    parts = on_time.randomSplit([1.0, 1.0, 1.0], seed=7)
    resent = on_time.filter(F.col("period") == "2024-01").limit(50)
    return [parts[0], parts[1]], [parts[2], late, resent]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_distinct_records_stream_restarts(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    first, second = _stock_deliveries(spark)
    for i, part in enumerate(first):
        _land(part, f"{landing}/extract_{i}.parquet")
    stock_streams.stock_stream_distinct_records(spark, landing, out, ckpt, max_files_per_trigger=1)
    for i, part in enumerate(second, start=len(first)):
        _land(part, f"{landing}/extract_{i}.parquet")
    stock_streams.stock_stream_distinct_records(spark, landing, out, ckpt, max_files_per_trigger=1)
    stock_streams.stock_stream_distinct_records(spark, landing, out, ckpt)
    got = stock_streams.read_distinct_records(spark, out)
    expected = reporting.stock_distinct_records(tables.load(spark, folder("odd"), "stock"))
    assert _multiset(got) == _multiset(expected)


def test_reporting_counts_stream_counts_late_months(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    first, second = _stock_deliveries(spark)
    for i, part in enumerate(first):
        _land(part, f"{landing}/extract_{i}.parquet")
    stock_streams.stock_stream_reporting_counts(spark, landing, out, ckpt, max_files_per_trigger=1)
    for i, part in enumerate(second, start=len(first)):
        _land(part, f"{landing}/extract_{i}.parquet")
    stock_streams.stock_stream_reporting_counts(spark, landing, out, ckpt, max_files_per_trigger=1)
    stock_streams.stock_stream_reporting_counts(spark, landing, out, ckpt)
    delivered = first[0]
    for part in first[1:] + second:
        delivered = delivered.unionByName(part)
    expected = reporting.facilities_reporting_long(delivered).select("country", "period", "facilities", "rows")
    assert _multiset(stock_streams.read_reporting_counts(spark, out)) == _multiset(expected)


def test_shipments_stream_matches_batch(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    shipments = tables.load(spark, folder("odd"), "shipments")
    old = shipments.filter(F.col("receive_date") < "2020-01-01")
    rest = shipments.filter(F.col("receive_date").isNull() | (F.col("receive_date") >= "2020-01-01"))
    parts = rest.randomSplit([1.0, 1.0], seed=3) + [old]
    _land(parts[0], f"{landing}/s0.parquet")
    shipments_stream.shipments_stream_supply(spark, landing, out, ckpt)
    _land(parts[1], f"{landing}/s1.parquet")
    _land(parts[2], f"{landing}/s2.parquet")
    shipments_stream.shipments_stream_supply(spark, landing, out, ckpt, max_files_per_trigger=1)
    got = shipments_stream.read_stream_supply(spark, out)
    assert _multiset(got) == _multiset(demand.shipped_supply(shipments))


def test_replayed_batch_changes_nothing(spark, scratch):
    stock = tables.load(spark, folder("odd"), "stock").limit(200)
    empty = stock.withColumn("period", F.lit(""))
    update = stock_streams._update_reporting_counts(scratch)
    for batch_id, batch in ((0, stock), (1, stock.unionByName(empty)), (1, stock.unionByName(empty))):
        update(batch, batch_id)
    expected = reporting.facilities_reporting_long(stock.unionByName(stock).unionByName(empty))
    got = stock_streams.read_reporting_counts(spark, scratch)
    assert _multiset(got) == _multiset(expected.select(got.columns))


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from supplylens import catalog

    for name in ("stock", "shipments"):
        spark.read.parquet(f"{folder('odd')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query, batch in (
        (catalog.stock_stream_distinct_records, catalog.stock_distinct_records), (catalog.shipments_stream_supply, catalog.shipped_supply),
    ):
        assert _multiset(query(spark, scratch)) == _multiset(batch(spark, folder("odd")))
    counts = catalog.stock_stream_reporting_counts(spark, scratch)
    assert _multiset(counts) == _multiset(catalog.facilities_reporting_long(spark, folder("odd")).select(counts.columns))


def test_records_are_merged_in_one_shuffle(spark):
    rows = spark.createDataFrame([("m1", "a", 0.0, 1), ("m1", "a", -0.0, 2), ("m1", None, None, 3), ("m1", None, None, 4), ("m2", "a", 0.0, 5)], "month string, name string, soh double, copies long")
    merged = month_folders.merge_records(rows, ["name", "soh"], F.sum("copies").alias("copies"))
    assert _multiset(merged) == {("m1", "a", 0.0, 3): 1, ("m1", None, None, 7): 1, ("m2", "a", 0.0, 5): 1}
    plan = merged._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")
    assert (plan[2] or plan[0]).count("Exchange") == 1


def test_new_records_are_stored_after_one_shuffle(spark, scratch, monkeypatch):
    stock, plans = tables.load(spark, folder("odd"), "stock"), []
    write = month_folders.write_months
    monkeypatch.setattr(month_folders, "write_months", lambda rows, *at: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *at)))
    for batch_id in (0, 1):
        new = month_folders.add_unseen(stock, schemas.STOCK.fields, scratch, batch_id)
        assert new.count() == (0 if batch_id else stock.distinct().count())
    assert all(plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan for plan in plans)
