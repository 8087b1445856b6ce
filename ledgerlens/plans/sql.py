"""Running a caller's SQL over the star schema with bound parameters.

Tables are registered as temporary views under their stored names and the
statement runs through ``spark.sql`` with named parameters (``:name``), which
Spark binds as typed literals, never by pasting text into the statement.
List parameters are bound as arrays (test membership with
``array_contains(:list, column)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import load_star, read_feed

# Stored table name -> StarSchema attribute.
_VIEWS = {
    "transactions": "transactions",
    "client_profiles": "clients",
    "produits": "produits",
    "agences": "agences",
    "temps": "temps",
}


def register_views(spark: SparkSession, base_dir: str, with_feed: bool = False) -> None:
    star = load_star(spark, base_dir)
    for view, attr in _VIEWS.items():
        getattr(star, attr).createOrReplaceTempView(view)
    if with_feed:
        read_feed(spark, base_dir).createOrReplaceTempView("transaction_feed")


def bind(value):
    """A parameter value for ``spark.sql``: lists and tuples become arrays."""
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return value


def run_sql(spark: SparkSession, base_dir: str, statement: str, params: dict | None = None) -> DataFrame:
    """Run ``statement`` over the stored tables with named ``params``."""
    register_views(spark, base_dir)
    return spark.sql(statement, args={k: bind(v) for k, v in (params or {}).items()})


# Credit revenue per branch for a list of segments (empty: every client) and a year range.
REVENUE_FOR_SEGMENTS_SQL = """
SELECT t.agence, CAST(SUM(t.montant_eur) AS DOUBLE) AS montant_eur, COUNT(*) AS nb_credits
FROM transactions t
JOIN client_profiles c ON t.client_id = c.client_id
JOIN temps tp ON t.date_transaction = tp.date_transaction
WHERE (size(:segments) = 0 OR array_contains(CAST(:segments AS ARRAY<STRING>), c.segment_client))
  AND tp.annee BETWEEN :year_min AND :year_max
  AND t.montant_eur > 0
GROUP BY t.agence
"""


def run_parameterized_query(spark: SparkSession, base_dir: str, statement: str = REVENUE_FOR_SEGMENTS_SQL,
                            params: dict | None = None) -> DataFrame:
    """Run ``statement`` (by default credit revenue per branch for every
    client over the calendar's full year range) with ``params``."""
    if params is None:
        bounds = load_star(spark, base_dir).temps.agg(F.min("annee"), F.max("annee")).first()
        params = {"segments": [], "year_min": bounds[0], "year_max": bounds[1]}
    return run_sql(spark, base_dir, statement, params)


# The same statement with the default parameters written in, as DuckDB SQL.
PARAMETERIZED_QUERY_SQL = """
SELECT t.agence, CAST(SUM(t.montant_eur) AS DOUBLE) AS montant_eur, COUNT(*) AS nb_credits
FROM transactions t
JOIN client_profiles c ON t.client_id = c.client_id
JOIN temps tp ON t.date_transaction = tp.date_transaction
WHERE tp.annee BETWEEN (SELECT MIN(annee) FROM temps) AND (SELECT MAX(annee) FROM temps)
  AND t.montant_eur > 0
GROUP BY t.agence
"""
