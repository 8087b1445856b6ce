"""The whole refresh: merge the feed, extend the calendar, republish the marts.

All tables of a run belong to one release. Readers see none of them until the
release is marked complete, which is the run's last step, so figures of different
runs never mix, and after a failed run the tables of the one before stay current.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import feed as FD
from ledgerlens.operators import marts
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy
from ledgerlens.plans.loading import new_run_dir
from ledgerlens.plans.publish import build_marts
from ledgerlens.session import checkpoint_root, work_dir
from ledgerlens.sources import store
from ledgerlens.sources.tables import StarSchema, load_star, read_feed


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the newest complete release below ``root``, or None."""
    release = store.latest_release(spark, root)
    return None if release is None else spark.read.parquet(f"{release}/{name}")


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals per month before and after a refresh. A month is restated if it was
    there before and a total differs by a cent or more; one that is gone counts
    as zero now."""
    sides = [
        mart.select("annee", "mois", F.col("total_credits_eur").alias(f"credits_{name}"), F.col("total_debits_eur").alias(f"debits_{name}"), F.lit(True).alias(f"_{name}"))
        for name, mart in (("before", before), ("after", after))
    ]
    cents = lambda name: F.coalesce(F.col(name), F.lit(0.0)).cast("decimal(38,2)")
    differs = (cents("credits_before") != cents("credits_after")) | (cents("debits_before") != cents("debits_after"))
    restated = F.coalesce("_before", F.lit(False)) & differs
    values = ["credits_before", "debits_before", "credits_after", "debits_after"]
    return sides[0].join(sides[1], ["annee", "mois"], "full").select("annee", "mois", *values, restated.alias("restated"))


def refresh_marts(star: StarSchema, feed: DataFrame, root: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge ``feed`` into the transactions of ``star``, add the merged dates that
    the calendar lacks, and write a release below ``root``: ``transactions``,
    ``temps``, the ``quarantine`` of invalid lines, the four marts and
    ``changed_months``, which is returned.

    Running it again on the tables of the release with the same feed changes no
    total: a line merged twice is the same line.
    """
    spark = star.transactions.sparkSession
    release = store.new_release(spark, root)

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{release}/{name}")
        return spark.read.parquet(f"{release}/{name}")

    # Both the quarantine and the merge read the parsed lines.
    FD.parse_lines(FD.distinct_lines(feed)).write.parquet(path := work_dir(spark, "parsed-lines", uuid.uuid4().hex))
    parsed = spark.read.parquet(path)
    written("quarantine", FD.quarantined_lines(parsed))
    checkpoint_root(spark)
    latest = FD.latest_per_id(FD.valid_lines(parsed)).checkpoint(eager=True)
    transactions = written("transactions", FD.upsert_transactions(star.transactions, None, latest=latest))
    new_days = marts.build_calendar(transactions).join(star.temps.select("date_transaction"), "date_transaction", "left_anti")
    temps = written("temps", star.temps.select(*S.TEMPS.names).unionByName(new_days))

    merged = replace(star, transactions=transactions, temps=temps)
    published = {name: written(name, mart) for name, mart in build_marts(merged, policy).items()}
    changes = written("changed_months", changed_months(marts.monthly_kpis(star, policy), published["monthly_kpis"]))
    store.publish_release(spark, release)
    return changes


def run_refresh_marts_from_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the tables below ``root`` with the feed stored under ``base_dir``;
    returns the totals per month before and after. The first run starts from the
    tables of ``base_dir``, later ones from the latest release."""
    root = root or new_run_dir(spark, "refresh_marts_from_feed")
    star = load_star(spark, base_dir)
    if store.latest_release(spark, root) is not None:
        star = replace(star, transactions=current_table(spark, root, "transactions"), temps=current_table(spark, root, "temps"))
    return refresh_marts(star, read_feed(spark, base_dir), root)


REFRESH_MARTS_FROM_FEED_SQL = f"""
WITH merged AS ({FD.UPSERT_TRANSACTIONS_FROM_FEED_SQL}),
days AS (
  SELECT date_transaction, annee, mois FROM temps
  UNION SELECT date_transaction, CAST(year(date_transaction) AS INTEGER), CAST(month(date_transaction) AS INTEGER) FROM merged
  WHERE date_transaction NOT IN (SELECT date_transaction FROM temps)
),
b AS ({marts.MONTHLY_KPIS_SQL}),
a AS ({marts.MONTHLY_KPIS_SQL.replace("FROM transactions t JOIN temps tp", "FROM merged t JOIN days tp")})
SELECT COALESCE(b.annee, a.annee) AS annee, COALESCE(b.mois, a.mois) AS mois,
       b.total_credits_eur AS credits_before, b.total_debits_eur AS debits_before,
       a.total_credits_eur AS credits_after, a.total_debits_eur AS debits_after,
       b.annee IS NOT NULL AND (abs(b.total_credits_eur - COALESCE(a.total_credits_eur, 0)) > 0.005
                                OR abs(b.total_debits_eur - COALESCE(a.total_debits_eur, 0)) > 0.005) AS restated
FROM b FULL OUTER JOIN a ON b.annee = a.annee AND b.mois = a.mois
"""
