"""Publishing the aggregate marts and refreshing them incrementally.

``publish_marts`` writes the four marts as named tables (each a new committed
version replacing the previous one whole) so that reports and other tools
read them by name instead of recomputing them from the fact table.

``refresh_client_risk`` keeps the stored client-risk mart in step with a feed
merge without recomputing every client: only the clients the merge touched
are recomputed from the merged table and merged into the stored mart, and every
other stored row is kept as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S
from ledgerlens.functions import expressions as X
from ledgerlens.operators import feed as FD
from ledgerlens.operators import marts
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, fits_broadcast, semi_join_small
from ledgerlens.plans.loading import new_run_dir
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import store
from ledgerlens.sources.tables import StarSchema, load_star, read_feed

_COUNTS_SCHEMA = T.StructType([T.StructField("mart", T.StringType()), T.StructField("row_count", T.LongType())])


def build_marts(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    return {
        "portfolio_snapshot": marts.portfolio_snapshot(star.transactions),
        "monthly_kpis": marts.monthly_kpis(star, policy),
        "default_rates": marts.default_rates(star, policy),
        "client_risk": marts.client_risk(star, policy),
    }


def publish_marts(star: StarSchema, warehouse: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Write each mart as a new version of ``warehouse/<mart>``; returns the
    row count written per mart (read back from the committed version).

    Once its version is committed, a mart can be queried in this session under
    its name; other sessions use ``read_mart``. A failed run leaves every mart
    at its previous committed version.
    """
    spark = star.transactions.sparkSession
    counts = []
    for name, df in build_marts(star, policy).items():
        path = store.write_version(df, f"{warehouse.rstrip('/')}/{name}")
        published = spark.read.parquet(path)
        published.createOrReplaceTempView(name)
        counts.append((name, published.count()))
    return spark.createDataFrame(counts, _COUNTS_SCHEMA)


def read_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The current published version of mart ``name``, or None."""
    return store.read_version(spark, f"{warehouse.rstrip('/')}/{name}")


def run_publish_marts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    return publish_marts(load_star(spark, base_dir), warehouse or new_run_dir(spark, "publish_marts"))


PUBLISH_MARTS_SQL = f"""
SELECT 'portfolio_snapshot' AS mart, COUNT(*) AS row_count FROM ({marts.PORTFOLIO_SNAPSHOT_SQL})
UNION ALL SELECT 'monthly_kpis', COUNT(*) FROM ({marts.MONTHLY_KPIS_SQL})
UNION ALL SELECT 'default_rates', COUNT(*) FROM ({marts.DEFAULT_RATES_SQL})
UNION ALL SELECT 'client_risk', COUNT(*) FROM ({marts.CLIENT_RISK_SQL})
"""


# What the reconciliation returns.
_CENTS = "decimal(20,2)"


def reconcile_marts(star: StarSchema, warehouse: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compare the published portfolio snapshot with the published monthly and
    client marts, and explain each gap from the transactions that the other mart
    leaves out: those of days outside the calendar, or without a known client.

    One row per check, always five, with both values, their gap, the same measure
    over the left-out transactions alone and whether the two agree to the cent.
    Left-out transactions are added up per day or client before they meet the
    calendar or client table.
    """
    spark = star.transactions.sparkSession
    cents = lambda value: F.coalesce(value, F.lit(0)).cast(_CENTS)
    snapshot, monthly, clients = (read_mart(spark, warehouse, name) for name in ("portfolio_snapshot", "monthly_kpis", "client_risk"))

    by_day = star.transactions.groupBy("date_transaction").agg(X.credits_total().alias("credits"), X.debits_total().alias("debits"))
    undated = by_day.join(star.temps.select("date_transaction"), "date_transaction", "left_anti")
    by_client = star.transactions.groupBy("client_id").agg(F.count(F.lit(1)).alias("nb"), X.exact_sum(F.col("montant_eur")).alias("net"))
    unknown = by_client.join(star.clients.select("client_id"), "client_id", "left_anti")

    volume = lambda name: F.col(name).cast(_CENTS)
    checks = [
        # name, value of the snapshot, other mart, its value, transactions left out, their value
        ("credits_by_month", volume("volume_credits_eur"), monthly, F.sum(volume("total_credits_eur")), undated, F.sum("credits")),
        ("debits_by_month", volume("volume_debits_eur"), monthly, F.sum(volume("total_debits_eur")), undated, F.sum("debits")),
        ("transactions_by_client", F.col("nb_transactions_total"), clients, F.sum("nb_transactions"), unknown, F.sum("nb")),
        ("clients_by_client", F.col("nb_clients_actifs"), clients, F.count(F.lit(1)), unknown, F.count("client_id")),
        ("net_flow_by_client", volume("volume_credits_eur") - volume("volume_debits_eur"), clients, F.sum(volume("flux_net_eur")), unknown, F.sum("net")),
    ]

    def side(frame: DataFrame, place: int) -> DataFrame:
        """One aggregate over ``frame`` for all checks that read it."""
        found = [F.struct(F.lit(check[0]).alias("check_name"), cents(check[place]).alias("value")) for check in checks if check[place - 1] is frame]
        return frame.agg(F.array(*found).alias("_all")).select(F.inline("_all"))

    values = snapshot.select(F.inline(F.array(*[F.struct(F.lit(c[0]).alias("check_name"), cents(c[1]).alias("snapshot_value")) for c in checks])))
    marts_side = side(monthly, 3).union(side(clients, 3)).withColumnRenamed("value", "mart_value")
    left_out = side(undated, 5).union(side(unknown, 5)).withColumnRenamed("value", "explained")
    gap = (F.col("snapshot_value") - F.col("mart_value")).cast(_CENTS)
    joined = values.join(marts_side, "check_name").join(left_out, "check_name")
    return joined.select("check_name", "snapshot_value", "mart_value", gap.alias("gap"), "explained", (gap == F.col("explained")).alias("consistent"))


def run_reconcile_marts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reconcile the marts of ``warehouse`` with the tables; without one, marts
    are published first."""
    star = load_star(spark, base_dir)
    if warehouse is None:
        warehouse = new_run_dir(spark, "reconcile_marts")
        publish_marts(star, warehouse)
    return reconcile_marts(star, warehouse)


RECONCILE_MARTS_SQL = f"""
WITH s AS ({marts.PORTFOLIO_SNAPSHOT_SQL}), m AS ({marts.MONTHLY_KPIS_SQL}), r AS ({marts.CLIENT_RISK_SQL}),
u AS (SELECT * FROM transactions WHERE date_transaction NOT IN (SELECT date_transaction FROM temps)),
k AS (SELECT * FROM transactions WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_profiles)),
v AS (
  SELECT 'credits_by_month' AS check_name, (SELECT CAST(volume_credits_eur AS DECIMAL(20,2)) FROM s) AS a,
         (SELECT SUM(CAST(total_credits_eur AS DECIMAL(20,2))) FROM m) AS b, (SELECT SUM(montant_eur) FROM u WHERE montant_eur > 0) AS e
  UNION ALL SELECT 'debits_by_month', (SELECT CAST(volume_debits_eur AS DECIMAL(20,2)) FROM s),
         (SELECT SUM(CAST(total_debits_eur AS DECIMAL(20,2))) FROM m), (SELECT -SUM(montant_eur) FROM u WHERE montant_eur < 0)
  UNION ALL SELECT 'transactions_by_client', (SELECT nb_transactions_total FROM s), (SELECT SUM(nb_transactions) FROM r), (SELECT COUNT(*) FROM k)
  UNION ALL SELECT 'clients_by_client', (SELECT nb_clients_actifs FROM s), (SELECT COUNT(*) FROM r), (SELECT COUNT(DISTINCT client_id) FROM k)
  UNION ALL SELECT 'net_flow_by_client',
         (SELECT CAST(volume_credits_eur AS DECIMAL(20,2)) - CAST(volume_debits_eur AS DECIMAL(20,2)) FROM s),
         (SELECT SUM(CAST(flux_net_eur AS DECIMAL(20,2))) FROM r), (SELECT SUM(montant_eur) FROM k)
),
w AS (SELECT check_name, CAST(COALESCE(a, 0) AS DECIMAL(20,2)) AS a, CAST(COALESCE(b, 0) AS DECIMAL(20,2)) AS b, CAST(COALESCE(e, 0) AS DECIMAL(20,2)) AS e FROM v)
SELECT check_name, a AS snapshot_value, b AS mart_value, CAST(a - b AS DECIMAL(20,2)) AS gap, e AS explained, a - b = e AS consistent FROM w
"""


def touched_clients(transactions: DataFrame, repeated: DataFrame, latest: DataFrame, replaced_ids: DataFrame) -> DataFrame:
    """Clients whose rows a merge changes: the client of every merged line,
    the client of every stored row it replaces, and the client of every
    exact repeat the merge collapses to one row.

    ``repeated`` holds at least the transactions whose id is stored more than once
    (:func:`ledgerlens.operators.feed.split_repeated`), ``latest`` is
    :func:`ledgerlens.operators.feed.latest_per_id` of the valid feed lines and
    ``replaced_ids`` :func:`ledgerlens.operators.feed.ids_to_replace` of both."""
    replaced = semi_join_small(transactions.select("transaction_id", "client_id"), replaced_ids, "transaction_id")
    collapsed = FD.row_versions(repeated).where(F.col("_copies") > 1)
    clients = [side.select("client_id") for side in (latest, replaced, collapsed)]
    return reduce(DataFrame.unionByName, clients).where(F.col("client_id").isNotNull()).distinct()


def refresh_client_risk(
    merged_transactions: DataFrame,
    touched: DataFrame,
    clients: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The rows that a merge changes in the client-risk mart: one per touched
    client, recomputed from ``merged_transactions``. A touched client left with no
    transaction gets a row with ``nb_transactions`` 0, which is no part of the mart.

    The touched set is broadcast to select their rows when a row count
    shows it small, otherwise it is shuffle-joined.
    """
    small = fits_broadcast(touched, policy.broadcast_max_rows)
    chosen = F.broadcast(touched) if small else touched
    recomputed = marts.finish_client_risk(
        marts.client_totals(merged_transactions.join(chosen, "client_id", "left_semi")),
        clients,
        policy,
        fits_broadcast(clients, policy.broadcast_max_rows),
    )
    left = touched.join(recomputed, "client_id", "left").select(*marts.CLIENT_RISK_COLUMNS)
    return left.fillna(0, ["nb_transactions"])


def run_incremental_client_risk_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                                        policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge the feed into the transactions table and merge the changed
    clients into the stored client-risk mart in place; returns the mart.

    The mart (:func:`ledgerlens.sources.store.merge_rows`) starts from the
    transactions table when the warehouse holds none yet. Each refresh replaces the
    rows of touched clients only. Running it again, also after a stop, merges the
    same rows, which leaves the same table.
    """
    root = warehouse or new_run_dir(spark, "incremental_client_risk_refresh")
    star = load_star(spark, base_dir)
    mart_root = f"{root}/client_risk"
    store.finish_merge(spark, mart_root)
    if store.read_merged(spark, mart_root, S.CLIENT_RISK).isEmpty():
        store.merge_rows(marts.client_risk(star, policy), mart_root, ["client_id"])

    valid = FD.valid_lines(FD.parse_lines(FD.distinct_lines(read_feed(spark, base_dir))))
    # The latest line per id, the ids they replace and the rows of repeated ids each
    # serve both the merge and the touched clients.
    checkpoint_root(spark)
    latest = FD.latest_per_id(valid).checkpoint(eager=True)
    parts = FD.split_repeated(star.transactions, policy)
    replaced = FD.ids_to_replace(star.transactions, latest, policy)
    store.write_version(FD.upsert_transactions(star.transactions, valid, parts, latest, replaced, policy), f"{root}/transactions")
    touched = touched_clients(star.transactions, parts[1], latest, replaced).checkpoint(eager=True)
    merged = store.read_version(spark, f"{root}/transactions", S.TRANSACTIONS)
    store.merge_rows(refresh_client_risk(merged, touched, star.clients, policy), mart_root, ["client_id"])
    return store.read_merged(spark, mart_root, S.CLIENT_RISK).where("nb_transactions > 0")


INCREMENTAL_CLIENT_RISK_REFRESH_SQL = (
    f"WITH merged AS ({FD.UPSERT_TRANSACTIONS_FROM_FEED_SQL}),\nrisk AS ({marts.client_risk_sql('merged')})\n"
    "SELECT * FROM risk"
)
