"""Reading a table from a relational database in parallel.

The read is split into ``num_partitions`` range queries on a numeric, date
or timestamp column, so every executor reads its own slice; rows whose split
column is NULL go to the first slice, so no row is lost or doubled. Column
types are declared (``customSchema``) rather than inferred, so decimals keep
their precision and scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    """``name type, ...`` for a JDBC ``customSchema`` option."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_options(
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    fetch_size: int = 10_000,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a partitioned JDBC read of ``table``."""
    options = {
        "url": url,
        "dbtable": table,
        "customSchema": ddl(schema),
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(int(num_partitions)),
        "fetchsize": str(int(fetch_size)),
    }
    options.update(extra or {})
    return options


def read_jdbc_table(spark: SparkSession, options: dict[str, str], schema: T.StructType) -> DataFrame:
    """Read the table described by :func:`jdbc_options`, with the declared
    column order and types."""
    df = spark.read.format("jdbc").options(**options).load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def run_read_transactions(spark: SparkSession, base_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    """The transactions table with its declared schema: from the database
    described by ``options`` (see :func:`jdbc_options`) when given, otherwise
    from the copy stored under ``base_dir``."""
    from ledgerlens.schema import TRANSACTIONS
    from ledgerlens.sources.tables import read_table

    if options:
        return read_jdbc_table(spark, options, TRANSACTIONS)
    return read_table(spark, base_dir, "transactions")


READ_TRANSACTIONS_SQL = "SELECT * FROM transactions"
