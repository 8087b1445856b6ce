"""Keeping the aggregate marts current as transactions arrive.

Each mart is a Structured Streaming query over the stream of appended
transaction rows. Running totals live in Spark's checkpointed state store
(one state row per month, per client and product, or per client), so a
restart resumes the same totals, and rows for old months are simply added to
their month whenever they arrive - nothing is dropped for lateness.

Sinks write output numbered by the micro-batch id: a batch that is replayed
after a failure rewrites its own output, so the stored mart is exactly-once
even though ``foreachBatch`` is at-least-once. Small marts are rewritten whole
(complete mode). Per-client marts receive only the clients whose totals
changed in the batch (update mode) and merge them into the stored table
(:func:`ledgerlens.sources.store.merge_rows`), which writes the partitions of
these clients again and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators import marts
from ledgerlens.operators.joins import DEFAULT_POLICY, fits_broadcast, semi_join_small, small_dimension_join
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import store
from ledgerlens.streaming.sources import run_to_completion


def _complete_mart(aggregated: DataFrame, finish, mart_root: str, checkpoint: str) -> None:
    """Rewrite a small mart whole after every micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_version_at(finish(batch), mart_root, batch_id + 1)

    run_to_completion(aggregated.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)


def _update_mart(aggregated: DataFrame, finish, keys: list[str], mart_root: str, checkpoint: str) -> None:
    """Merge the keys updated by each micro-batch into the stored mart. A batch
    that is replayed merges the same rows again, which changes nothing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge_rows(finish(batch), mart_root, keys)

    run_to_completion(aggregated.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def stream_monthly_kpis(transactions: DataFrame, temps: DataFrame, mart_root: str, checkpoint: str) -> None:
    """Monthly credit and debit totals; rows whose date is not in the
    calendar are left out, as in the batch mart."""
    days = temps.select("date_transaction", "annee", "mois")
    if fits_broadcast(days, DEFAULT_POLICY.broadcast_max_rows):
        days = F.broadcast(days)
    aggregated = (
        transactions.join(days, "date_transaction")
        .groupBy("annee", "mois")
        .agg(X.credits_total().alias("_c"), X.debits_total().alias("_d"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "annee", "mois", X.money(F.col("_c")).alias("total_credits_eur"), X.money(F.col("_d")).alias("total_debits_eur")
        )

    _complete_mart(aggregated, finish, mart_root, checkpoint)


def default_rate_partials(transactions: DataFrame) -> DataFrame:
    """Running rows and defaults per (client, product), the additive state
    behind the default-rate mart; rows with a NULL client or product can
    never join and are left out."""
    return (
        transactions.where(F.col("client_id").isNotNull() & F.col("produit").isNotNull())
        .groupBy("client_id", "produit")
        .agg(F.count(F.lit(1)).alias("_n"), X.count_true(X.is_default()).alias("_d"))
    )


def default_rates_from_partials(partials: DataFrame, clients: DataFrame, produits: DataFrame) -> DataFrame:
    """The default-rate mart from stored (client, product) partials: joined
    to the client segment and the product risk class, summed per cell."""
    joined = small_dimension_join(
        partials.join(clients.select("client_id", "segment_client"), "client_id"),
        produits.select("produit", "categorie_risque"),
        "produit",
    )
    return (
        joined.groupBy("segment_client", "categorie_risque")
        .agg(F.sum("_n").alias("_n"), F.sum("_d").alias("_d"))
        .select("segment_client", "categorie_risque", X.pct("_d", "_n", 2).alias("taux_defaut_pct"))
    )


def stream_default_rates(transactions: DataFrame, partials_root: str, checkpoint: str) -> None:
    """Keep the (client, product) partials of the default-rate mart current.

    The stream aggregates per (client, product) in its state store and each
    batch stores only the pairs it changed; segments and risk classes are
    joined when the mart is read (:func:`default_rates_from_partials`), so
    no micro-batch touches the client table."""
    _update_mart(default_rate_partials(transactions), lambda batch: batch, ["client_id", "produit"], partials_root, checkpoint)


def stream_client_risk(transactions: DataFrame, clients: DataFrame, mart_root: str, checkpoint: str) -> None:
    """Per-client risk mart; each batch re-derives only the clients whose
    running totals changed and merges them into the stored mart.

    The client table is first narrowed to the batch's clients (their keys
    are broadcast when few), so a batch never shuffles the whole client
    table."""
    aggregated = marts.client_totals(transactions)

    def finish(batch: DataFrame) -> DataFrame:
        totals = batch.checkpoint(eager=True)  # so that the stream's state is updated once
        return marts.finish_client_risk(totals, semi_join_small(clients, totals, "client_id"))

    checkpoint_root(clients.sparkSession)
    _update_mart(aggregated, finish, ["client_id"], mart_root, checkpoint)


# Additive per-client partials of the portfolio snapshot.
_SNAPSHOT_PARTS = ("_n", "_c", "_d", "_a", "_f", "_r")


def snapshot_partials(transactions: DataFrame) -> DataFrame:
    """Per client (NULL included): rows, credits, debits, anomalies, rows
    with a known anomaly flag and rejections. Summing them over clients
    gives the snapshot; counting their non-NULL keys gives the exact number
    of distinct active clients."""
    return transactions.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_n"),
        X.credits_total().alias("_c"),
        X.debits_total().alias("_d"),
        X.count_true(F.col("is_anomaly")).alias("_a"),
        F.count("is_anomaly").alias("_f"),
        X.count_true(X.is_rejected()).alias("_r"),
    )


def snapshot_from_partials(partials: DataFrame) -> DataFrame:
    totals = partials.agg(
        F.count("client_id").alias("nb_clients_actifs"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("nb_transactions_total"),
        X.money(X.exact_sum(F.col("_c"))).alias("volume_credits_eur"),
        X.money(X.exact_sum(F.col("_d"))).alias("volume_debits_eur"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("nb_anomalies"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("_f"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("nb_rejets"),
    )
    return totals.select(
        "nb_clients_actifs",
        "nb_transactions_total",
        "volume_credits_eur",
        "volume_debits_eur",
        "nb_anomalies",
        X.pct("nb_anomalies", "_f", 2).alias("taux_anomalie_pct"),
        "nb_rejets",
    )


def stream_portfolio_snapshot(transactions: DataFrame, partials_root: str, checkpoint: str) -> None:
    """Keep the per-client snapshot partials current; the snapshot itself is
    :func:`snapshot_from_partials` over the stored partials."""
    aggregated = snapshot_partials(transactions)
    _update_mart(aggregated, lambda batch: batch, ["client_id"], partials_root, checkpoint)
