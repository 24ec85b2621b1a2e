"""Connected components of links too many for one machine, and tables written to cut their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` to the shared working folder and reads them back, which cuts their lineage."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: node, component.

    ``links`` has columns a and b of one type that can be ordered. Each round first ties a node's larger
    neighbours, then its smaller ones, to its least neighbour, until every node points at its component's
    least. Nodes without a link to another node have no row.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    pairs = stored(links.where("a <> b").select(most.alias("u"), least.alias("v")).distinct(), "links")
    state = _state(pairs)
    while True:
        both = pairs.union(pairs.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(nearest).distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
