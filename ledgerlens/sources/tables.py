"""Reading the star schema and the landing feed.

Tables are Parquet datasets (a file or a folder of parts) named after the
table, read with their declared schemas so the scan prunes columns and
receives pushed-down filters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``name.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its four dimensions, as lazy DataFrames."""

    transactions: DataFrame
    clients: DataFrame
    produits: DataFrame
    agences: DataFrame
    temps: DataFrame
    _answers: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def with_transactions(self, transactions: DataFrame) -> "StarSchema":
        """The same dimensions around another fact table."""
        return StarSchema(transactions, self.clients, self.produits, self.agences, self.temps)

    def fits_broadcast(self, name: str, max_rows: int) -> bool:
        """Whether dimension ``name`` has at most ``max_rows`` rows.

        Checked with a row count, once for these tables.
        """
        from ledgerlens.operators.joins import fits_broadcast

        if (name, max_rows) not in self._answers:
            self._answers[name, max_rows] = fits_broadcast(getattr(self, name), max_rows)
        return self._answers[name, max_rows]

    def hot_clients(self, policy) -> DataFrame:
        """Clients with so many transactions that a join must spread them.

        Found once for these tables, from the client column alone; a client
        hot in any selection is hot in the whole table, so every query can
        use the same answer.
        """
        from ledgerlens.operators.joins import hot_keys

        if policy not in self._answers:
            self._answers[policy] = hot_keys(self.transactions, "client_id", policy)
        return self._answers[policy]


def load_star(spark: SparkSession, base_dir: str) -> StarSchema:
    """Read the five star-schema tables stored under ``base_dir``."""
    return StarSchema(
        transactions=read_table(spark, base_dir, "transactions"),
        clients=read_table(spark, base_dir, "client_profiles"),
        produits=read_table(spark, base_dir, "produits"),
        agences=read_table(spark, base_dir, "agences"),
        temps=read_table(spark, base_dir, "temps"),
    )


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the landing feed with its declared all-text field schema."""
    return read_table(spark, base_dir, "transaction_feed")


# Stored table name of each part of the star schema.
STAR_TABLES = {
    "transactions": "transactions",
    "clients": "client_profiles",
    "produits": "produits",
    "agences": "agences",
    "temps": "temps",
}


def load_star_from_catalog(spark: SparkSession, database: str | None = None) -> StarSchema:
    """The star schema from catalog tables (or views) named as stored,
    projected and cast to the declared schemas so every operator sees the
    same column types whatever the catalog holds."""
    parts = {}
    for attr, name in STAR_TABLES.items():
        df = spark.table(f"{database}.{name}" if database else name)
        schema = S.TABLE_SCHEMAS[name]
        parts[attr] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return StarSchema(**parts)
