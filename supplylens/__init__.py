"""supplylens: reconcile health-commodity supply data and audit facility stock reporting on Spark.

Modules:

- ``functions``: column expressions (labels, periods, pack rules, percentages).
- ``operators``: DataFrame operators (null-safe joins, grouped sums, duplicates, pivots).
- ``sources``: schema-checked loads, delimited text, workbooks, landing folders, sinks.
- ``plans``: the procurement reconciliation, stock reporting audit and demand-supply gap.
- ``streaming``: incremental and streaming forms of the stock and shipment queries.
- ``catalog``: every query as a function of (session, folder of Parquet tables).
"""

__version__ = "0.1.0"
