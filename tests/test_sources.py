"""Table sources: catalog tables behind the declared schemas, JDBC read
options, committed table versions and batches."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from helpers import scale_dir, spark_rows
from ledgerlens import schema as S
from ledgerlens.operators import portfolio
from ledgerlens.operators.enrich import client_activity
from ledgerlens.sources import jdbc, store
from ledgerlens.sources.tables import load_star, load_star_from_catalog


def test_catalog_tables_give_the_same_reports(spark):
    base = scale_dir("sf0.001")
    star = load_star(spark, base)
    for attr, name in (("transactions", "transactions"), ("clients", "client_profiles"), ("produits", "produits"),
                       ("agences", "agences"), ("temps", "temps")):
        getattr(star, attr).createOrReplaceTempView(name)
    from_catalog = load_star_from_catalog(spark)
    assert from_catalog.transactions.schema == S.TRANSACTIONS
    a = spark_rows(portfolio.kpi_summary(client_activity(from_catalog)))
    b = spark_rows(portfolio.kpi_summary(client_activity(star)))
    assert a == b


def test_jdbc_options_declare_types_and_split_the_read():
    # Made-up connection details; no database is contacted.
    opts = jdbc.jdbc_options("jdbc:postgresql://db.example:5432/bank", "public.transactions", S.TRANSACTIONS,
                             "date_transaction", "2019-01-01", "2025-01-01", 64)
    assert opts["numPartitions"] == "64" and opts["partitionColumn"] == "date_transaction"
    assert "montant DECIMAL(18,2)" in opts["customSchema"]
    assert "taux_change_eur DECIMAL(12,6)" in opts["customSchema"]
    assert opts["customSchema"].startswith("transaction_id STRING, client_id BIGINT")


def test_versions_ignore_uncommitted_folders(spark, scratch):
    root = f"{scratch}/t"
    first = spark.createDataFrame([(1,)], "x int")
    store.write_version(first, root)
    # A made-up half-written attempt: data without the commit marker.
    spark.createDataFrame([(9,)], "x int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=00000002")
    assert [r[0] for r in store.read_version(spark, root).collect()] == [1]
    store.write_version(spark.createDataFrame([(2,)], "x int"), root)
    assert [r[0] for r in store.read_version(spark, root).collect()] == [2]
    assert store.latest_version(spark, root).endswith("v=00000003")


def test_merges_replace_rows_by_key(spark, scratch):
    schema = StructType.fromDDL("k bigint, part string, v string")

    def merge(*rows):
        store.merge_rows(spark.createDataFrame(rows, schema), scratch, ["k", "part"])
        return sorted(map(tuple, store.read_merged(spark, scratch, schema).collect()), key=str)

    assert store.read_merged(spark, f"{scratch}/none", schema).isEmpty()
    assert merge() == []
    first = [(1, "a", "x"), (1, "b", "x"), (2, None, "x"), (None, None, "x"), (3, "a", "same key"), (3, "a", "twice")]
    assert merge(*first) == sorted(first, key=str)
    changed = [(1, "b", "y"), (None, None, "y"), (3, "a", "once"), (4, "a", None)]
    expected = sorted([*changed, (1, "a", "x"), (2, None, "x")], key=str)
    assert merge(*changed) == expected
    assert merge(*changed) == expected  # a replayed merge changes nothing
    assert merge() == expected


def test_an_interrupted_merge_is_finished(spark, scratch, monkeypatch):
    schema = StructType.fromDDL("k bigint, v string")
    store.merge_rows(spark.range(100).selectExpr("id AS k", "'old' AS v"), scratch, ["k"])

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            store.merge_rows(spark.range(50).selectExpr("id AS k", "'new' AS v"), scratch, ["k"])
    assert store.read_merged(spark, scratch, schema).where("v = 'old'").count() == 100
    store.merge_rows(spark.range(99, 101).selectExpr("id AS k", "'newest' AS v"), scratch, ["k"])
    counts = {row.v: row["count"] for row in store.read_merged(spark, scratch, schema).groupBy("v").count().collect()}
    assert counts == {"new": 50, "old": 49, "newest": 2}
    store.finish_merge(spark, scratch)  # an old merge isn't repeated over newer rows
    assert store.read_merged(spark, scratch, schema).where("v = 'newest'").count() == 2


def test_cluster_conf_sizes_partitions():
    from ledgerlens.session import cluster_conf

    big = cluster_conf(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 << 20)
    small = cluster_conf(1 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
