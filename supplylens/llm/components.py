"""Connected components of documents, and joins with small sets of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.operators.components import connected_components, stored

__all__ = ["BROADCAST_IDS", "components", "having_ids", "stored"]

#: At most this many ids (8 bytes each) are broadcast; beyond it both sides are shuffled.
BROADCAST_IDS = 4_000_000


def having_ids(rows: DataFrame, ids: DataFrame, kind: str = "left_semi") -> DataFrame:
    """The rows whose doc_id is among the stored ``ids``, or with "left_anti" those whose is not."""
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, "doc_id", kind)


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach: doc_id, component; see ``connected_components``."""
    return connected_components(links).withColumnRenamed("node", "doc_id")
