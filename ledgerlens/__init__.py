"""Retail-bank transaction and credit-risk analytics on Apache Spark.

The library reads a star schema (a transactions fact table and the client,
product, branch and calendar dimensions) plus a raw landing feed of delivered
transaction files, and computes portfolio KPIs, revenue breakdowns, monthly
flows, default-rate matrices, client risk scores, data-quality reports and
incremental / streaming refreshes of the aggregate marts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans it and the same code runs on a
laptop or a large cluster.
"""

from ledgerlens.operators.selection import Selection

__all__ = ["Selection"]
