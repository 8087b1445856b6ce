"""Data-quality reports on the star schema.

The reports count or list the rows that the analytics silently lose or
misread: unknown dimension keys, amounts that disagree with their exchange
rate or their checked value, off-domain statuses and segments, and
transaction ids stored more than once. Rule counts are computed in a single
aggregate over the fact table and then split into one row per rule, so every
rule is always reported, with 0 when nothing fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import expressions as X
from ledgerlens.functions.parsing import trimmed
from ledgerlens.functions.sqltext import pct_sql, rnd_sql
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from ledgerlens.schema import AMOUNT, TRANSACTION_COLUMNS
from ledgerlens.operators.feed import row_versions, split_repeated
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import StarSchema, read_table

# Allowed values of the checked text domains, compared exactly.
KNOWN_SEGMENTS = ("Premium", "Standard", "Risque")
KNOWN_RISK_CLASSES = ("Low", "Medium", "High")
KNOWN_STATUSES = ("Complete", "Rejete", "En attente")


def _rule_rows(counts: DataFrame, rules: list[tuple[str, ...]], extra: list[Column] | None = None) -> DataFrame:
    """Split a one-row frame of per-rule counts into one row per rule.

    ``rules`` holds (rule name, count column[, table name]) tuples.
    """
    structs = []
    for rule in rules:
        fields = [F.lit(rule[0]).alias("rule")]
        if len(rule) > 2:
            fields.append(F.lit(rule[2]).alias("table_name"))
        fields.append(F.col(rule[1]).alias("n_rows"))
        structs.append(F.struct(*fields))
    return counts.select(*(extra or []), F.inline(F.array(*structs)))


def validate_dimensions(clients: DataFrame, produits: DataFrame) -> DataFrame:
    """Missing or off-domain segments, scores and product risk classes and
    categories; all six rules always present."""
    seg = F.col("segment_client")
    c = clients.agg(
        X.count_true(seg.isNull()).alias("null_segment"),
        X.count_true(seg.isNotNull() & ~seg.isin(list(KNOWN_SEGMENTS))).alias("unknown_segment"),
        X.count_true(F.col("score_credit_client").isNull()).alias("null_score"),
    )
    cls = F.col("categorie_risque")
    p = produits.agg(
        X.count_true(cls.isNull()).alias("null_product_class"),
        X.count_true(cls.isNotNull() & ~cls.isin(list(KNOWN_RISK_CLASSES))).alias("unknown_product_class"),
        X.count_true(F.col("categorie").isNull()).alias("null_product_category"),
    )
    return _rule_rows(
        c, [(r, r, "client_profiles") for r in ("null_segment", "unknown_segment", "null_score")]
    ).unionByName(
        _rule_rows(
            p,
            [(r, r, "produits") for r in ("null_product_class", "unknown_product_class", "null_product_category")],
        )
    )


VALIDATE_DIMENSIONS_SQL = """
SELECT 'null_segment' AS rule, 'client_profiles' AS table_name, COUNT_IF(segment_client IS NULL) AS n_rows FROM client_profiles
UNION ALL SELECT 'unknown_segment', 'client_profiles',
  COUNT_IF(segment_client IS NOT NULL AND segment_client NOT IN ('Premium', 'Standard', 'Risque')) FROM client_profiles
UNION ALL SELECT 'null_score', 'client_profiles', COUNT_IF(score_credit_client IS NULL) FROM client_profiles
UNION ALL SELECT 'null_product_class', 'produits', COUNT_IF(categorie_risque IS NULL) FROM produits
UNION ALL SELECT 'unknown_product_class', 'produits',
  COUNT_IF(categorie_risque IS NOT NULL AND categorie_risque NOT IN ('Low', 'Medium', 'High')) FROM produits
UNION ALL SELECT 'null_product_category', 'produits', COUNT_IF(categorie IS NULL) FROM produits
"""


def _present(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key, F.lit(True).alias(flag)).where(F.col(key).isNotNull())


def flag_lookups(star: StarSchema, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every fact row (repeats included) with four lookup-failure flags:
    missing_client, missing_product, missing_branch and missing_date.

    Small dimensions are broadcast left joins; the client lookup is a
    size-checked left join with hot clients salted.
    """
    limit = policy.broadcast_max_rows
    out = star.transactions
    for dim_name, dim, key, flag in (
        ("produits", star.produits, "produit", "_p"),
        ("agences", star.agences, "agence", "_a"),
        ("temps", star.temps, "date_transaction", "_t"),
    ):
        present = _present(dim, key, flag)
        if star.fits_broadcast(dim_name, limit):
            present = F.broadcast(present)
        out = out.join(present, key, "left")
    clients_fit = star.fits_broadcast("clients", limit)
    out = lookup_join(
        out,
        _present(star.clients, "client_id", "_c"),
        "client_id",
        policy,
        salt_columns=("transaction_id", "date_transaction", "montant_eur"),
        dim_fits_broadcast=clients_fit,
        how="left",
        hot=None if clients_fit else star.hot_clients(policy),
    )
    return out.select(
        *TRANSACTION_COLUMNS,
        F.col("_c").isNull().alias("missing_client"),
        F.col("_p").isNull().alias("missing_product"),
        F.col("_a").isNull().alias("missing_branch"),
        F.col("_t").isNull().alias("missing_date"),
    )


ORPHAN_FLAGS = ("missing_client", "missing_product", "missing_branch", "missing_date")


def orphan_transactions(flagged: DataFrame) -> DataFrame:
    """Fact rows the star join drops, with which lookups fail for each."""
    any_missing = F.col(ORPHAN_FLAGS[0])
    for flag in ORPHAN_FLAGS[1:]:
        any_missing = any_missing | F.col(flag)
    return flagged.where(any_missing).select(
        "transaction_id", "client_id", "produit", "agence", "date_transaction", "montant_eur", *ORPHAN_FLAGS
    )


_LOOKUP_FLAGS_SQL = """
SELECT t.transaction_id, t.client_id, t.produit, t.agence, t.date_transaction, t.montant_eur,
       t.client_id IS NULL OR t.client_id NOT IN (SELECT client_id FROM client_profiles) AS missing_client,
       t.produit IS NULL OR t.produit NOT IN (SELECT produit FROM produits) AS missing_product,
       t.agence IS NULL OR t.agence NOT IN (SELECT agence FROM agences) AS missing_branch,
       t.date_transaction NOT IN (SELECT date_transaction FROM temps) AS missing_date
FROM transactions t
"""

ORPHAN_TRANSACTIONS_SQL = f"""
SELECT * FROM ({_LOOKUP_FLAGS_SQL})
WHERE missing_client OR missing_product OR missing_branch OR missing_date
"""


def expected_eur(montant: str = "montant", rate: str = "taux_change_eur") -> Column:
    """Amount times rate, rounded half away from zero to cents (NULL if it
    does not fit the amount type)."""
    return F.round(F.col(montant) * F.col(rate), 2).try_cast(AMOUNT)


def conversion_mismatch(eur: Column | None = None) -> Column:
    """Amount, rate and EUR amount all present and the EUR amount differs
    from the rounded conversion."""
    eur = F.col("montant_eur") if eur is None else eur
    expected = expected_eur()
    return F.coalesce(expected.isNotNull() & eur.isNotNull() & (eur != expected), F.lit(False))


def verified_mismatch() -> Column:
    """A checked amount is present and the EUR amount is NULL or differs."""
    checked, eur = F.col("montant_eur_verifie"), F.col("montant_eur")
    return checked.isNotNull() & (eur.isNull() | F.coalesce(eur != checked, F.lit(True)))


TRANSACTION_RULES = (
    "null_client",
    "unknown_client",
    "unknown_product",
    "unknown_branch",
    "date_outside_calendar",
    "null_amount",
    "conversion_mismatch",
    "verified_mismatch",
    "unknown_status",
)


def validate_transactions(flagged: DataFrame) -> DataFrame:
    """How many fact rows break each integrity or consistency rule (a row
    may break several), with the share of all rows; nine rules, always."""
    statut = F.col("statut")
    conditions = {
        "null_client": F.col("client_id").isNull(),
        "unknown_client": F.col("client_id").isNotNull() & F.col("missing_client"),
        "unknown_product": F.col("missing_product"),
        "unknown_branch": F.col("missing_branch"),
        "date_outside_calendar": F.col("missing_date"),
        "null_amount": F.col("montant_eur").isNull(),
        "conversion_mismatch": conversion_mismatch(),
        "verified_mismatch": verified_mismatch(),
        "unknown_status": statut.isNull() | ~statut.isin(list(KNOWN_STATUSES)),
    }
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[X.count_true(cond).alias(rule) for rule, cond in conditions.items()],
    )
    return _rule_rows(counts, [(r, r) for r in TRANSACTION_RULES], [F.col("_total")]).select(
        "rule", "n_rows", X.pct("n_rows", "_total", 2).alias("share_pct")
    )


def _rule_sql(rule: str, cond: str) -> str:
    return f"SELECT '{rule}' AS rule, COUNT_IF(COALESCE({cond}, false)) AS n_rows, COUNT(*) AS total FROM f"


_EXPECTED_SQL = "TRY_CAST(round(montant * taux_change_eur, 2) AS DECIMAL(18,2))"

VALIDATE_TRANSACTIONS_SQL = f"""
WITH f AS (
  SELECT t.*,
         t.client_id IS NOT NULL AND t.client_id NOT IN (SELECT client_id FROM client_profiles) AS unknown_client,
         t.produit IS NULL OR t.produit NOT IN (SELECT produit FROM produits) AS unknown_product,
         t.agence IS NULL OR t.agence NOT IN (SELECT agence FROM agences) AS unknown_branch,
         t.date_transaction NOT IN (SELECT date_transaction FROM temps) AS date_outside_calendar
  FROM transactions t
), r AS (
  {_rule_sql("null_client", "client_id IS NULL")}
  UNION ALL {_rule_sql("unknown_client", "unknown_client")}
  UNION ALL {_rule_sql("unknown_product", "unknown_product")}
  UNION ALL {_rule_sql("unknown_branch", "unknown_branch")}
  UNION ALL {_rule_sql("date_outside_calendar", "date_outside_calendar")}
  UNION ALL {_rule_sql("null_amount", "montant_eur IS NULL")}
  UNION ALL {_rule_sql("conversion_mismatch", f"montant_eur <> {_EXPECTED_SQL}")}
  UNION ALL {_rule_sql("verified_mismatch",
                       "montant_eur_verifie IS NOT NULL AND (montant_eur IS NULL OR montant_eur <> montant_eur_verifie)")}
  UNION ALL {_rule_sql("unknown_status", "statut IS NULL OR statut NOT IN ('Complete', 'Rejete', 'En attente')")}
)
SELECT rule, n_rows, {rnd_sql("CAST(100 AS DOUBLE) * CAST(n_rows AS DOUBLE) / NULLIF(total, 0)", 2)} AS share_pct FROM r
"""


def conversion_mismatches(transactions: DataFrame) -> DataFrame:
    """Fact rows whose EUR amount disagrees with amount x rate (rounded half
    away from zero to cents), or with its checked amount."""
    expected = expected_eur()
    conv = conversion_mismatch()
    verif = verified_mismatch()
    return (
        transactions.where(conv | verif)
        .select(
            "transaction_id",
            "montant",
            "taux_change_eur",
            "montant_eur",
            "montant_eur_verifie",
            expected.alias("expected_eur"),
            (F.col("montant_eur") - expected).try_cast(AMOUNT).alias("diff_eur"),
            F.when(conv & verif, F.lit("both")).when(conv, F.lit("conversion")).otherwise(F.lit("verification")).alias("kind"),
        )
    )


CONVERSION_MISMATCHES_SQL = f"""
WITH x AS (
  SELECT transaction_id, montant, taux_change_eur, montant_eur, montant_eur_verifie,
         {_EXPECTED_SQL} AS expected_eur,
         COALESCE(montant_eur <> {_EXPECTED_SQL}, false) AS conv,
         montant_eur_verifie IS NOT NULL AND (montant_eur IS NULL OR montant_eur <> montant_eur_verifie) AS verif
  FROM transactions
)
SELECT transaction_id, montant, taux_change_eur, montant_eur, montant_eur_verifie, expected_eur,
       TRY_CAST(montant_eur - expected_eur AS DECIMAL(18,2)) AS diff_eur,
       CASE WHEN conv AND verif THEN 'both' WHEN conv THEN 'conversion' ELSE 'verification' END AS kind
FROM x WHERE conv OR verif
"""


def transaction_id_conflicts(transactions: DataFrame) -> DataFrame:
    """Transaction ids stored on more than one row: rows, distinct versions
    (all thirteen columns, NULL equal to NULL) and whether they conflict.

    Only rows of repeated ids are shuffled, while these ids are few. Exact copies
    collapse in a first aggregate (combined map-side, so a heavily repeated id
    never lands whole in one task), then versions are counted per id.
    """
    versions = row_versions(split_repeated(transactions)[1])
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .select("transaction_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))
    )


TRANSACTION_ID_CONFLICTS_SQL = f"""
WITH v AS (SELECT {", ".join(TRANSACTION_COLUMNS)}, COUNT(*) AS copies FROM transactions
           GROUP BY {", ".join(TRANSACTION_COLUMNS)})
SELECT transaction_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY transaction_id HAVING SUM(copies) > 1
"""


def filter_options(star: StarSchema) -> DataFrame:
    """Selectable values read from the dimensions, used or not: one row per
    branch, product, distinct segment (NULL included) and distinct year,
    numbered per kind in ascending order (text by code point, years
    numerically, NULL last), plus the least and greatest year.

    Positions are numbered over the distinct option values of each kind;
    these are dimension values (branches, products, segments, calendar
    years), so each numbered group is small.
    """
    text_opts = (
        star.agences.select(F.lit("agence").alias("kind"), F.col("agence").alias("value"))
        .unionByName(star.produits.select(F.lit("produit").alias("kind"), F.col("produit").alias("value")))
        .unionByName(
            star.clients.select(F.lit("segment").alias("kind"), F.col("segment_client").alias("value")).distinct()
        )
        .withColumn("_num", F.lit(None).cast("int"))
    )
    years = star.temps.select("annee").distinct()
    year_opts = years.select(
        F.lit("annee").alias("kind"), F.col("annee").cast("string").alias("value"), F.col("annee").alias("_num")
    )
    order = Window.partitionBy("kind").orderBy(F.asc_nulls_last("_num"), F.asc_nulls_last("value"))
    numbered = text_opts.unionByName(year_opts).select(
        "kind", F.row_number().over(order).cast("int").alias("position"), "value"
    )
    bounds = star.temps.agg(F.min("annee").alias("lo"), F.max("annee").alias("hi")).select(
        F.inline(
            F.array(
                F.struct(F.lit("year_min").alias("kind"), F.lit(1).alias("position"), F.col("lo").cast("string").alias("value")),
                F.struct(F.lit("year_max").alias("kind"), F.lit(1).alias("position"), F.col("hi").cast("string").alias("value")),
            )
        )
    )
    return numbered.unionByName(bounds)


FILTER_OPTIONS_SQL = """
SELECT 'agence' AS kind, CAST(row_number() OVER (ORDER BY agence NULLS LAST) AS INTEGER) AS position, agence AS value FROM agences
UNION ALL
SELECT 'produit', CAST(row_number() OVER (ORDER BY produit NULLS LAST) AS INTEGER), produit FROM produits
UNION ALL
SELECT 'segment', CAST(row_number() OVER (ORDER BY segment_client NULLS LAST) AS INTEGER), segment_client
FROM (SELECT DISTINCT segment_client FROM client_profiles)
UNION ALL
SELECT 'annee', CAST(row_number() OVER (ORDER BY annee) AS INTEGER), CAST(annee AS VARCHAR)
FROM (SELECT DISTINCT annee FROM temps)
UNION ALL SELECT 'year_min', 1, CAST(MIN(annee) AS VARCHAR) FROM temps
UNION ALL SELECT 'year_max', 1, CAST(MAX(annee) AS VARCHAR) FROM temps
"""

DEFAULT_AUDIT_TABLES = ("transactions", "client_profiles", "produits", "agences", "temps", "transaction_feed")

_ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def table_row_counts(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = DEFAULT_AUDIT_TABLES) -> DataFrame:
    """Row count of every listed table; a table that cannot be read gets a
    NULL count and the error text, and the others are still counted.

    Each table is counted by its own distributed job, so one failure stays
    isolated; only the per-table results (one row per name) reach the
    driver.
    """
    from ledgerlens.schema import TABLE_SCHEMAS

    results = []
    for name in tables:
        try:
            if name in TABLE_SCHEMAS:
                df = read_table(spark, base_dir, name)
            else:
                df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
            results.append((name, df.count(), None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            results.append((name, None, message or type(exc).__name__))
    return spark.createDataFrame(results, _ROW_COUNT_SCHEMA)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in DEFAULT_AUDIT_TABLES
)


# Direction of money implied by each operation type: money in, then money out.
INCOMING_OPERATIONS = ("DEPOT", "VIREMENT_RECU")
OUTGOING_OPERATIONS = ("PAIEMENT_CB", "RETRAIT", "PRELEVEMENT", "VIREMENT_EMIS", "FRAIS")


def operation_sign_mismatches(transactions: DataFrame) -> DataFrame:
    """Per operation type (NULL included): rows, rows whose EUR amount has
    the sign opposite to the type's direction (a deposit recorded negative,
    a withdrawal recorded positive), and their percentage. Zero and NULL
    amounts and types of unknown direction never mismatch; every row of the
    fact table counts, repeats included."""
    op, amt = F.col("type_operation"), F.col("montant_eur")
    direction = (
        F.when(op.isin(list(INCOMING_OPERATIONS)), F.lit("in"))
        .when(op.isin(list(OUTGOING_OPERATIONS)), F.lit("out"))
    )
    mismatch = ((direction == F.lit("in")) & (amt < 0)) | ((direction == F.lit("out")) & (amt > 0))
    return (
        transactions.groupBy("type_operation")
        .agg(
            F.first(direction, ignorenulls=True).alias("direction"),
            F.count(F.lit(1)).alias("n_rows"),
            X.count_true(mismatch).alias("n_mismatched"),
        )
        .select("type_operation", "direction", "n_rows", "n_mismatched",
                X.pct("n_mismatched", "n_rows", 2).alias("mismatch_pct"))
    )


OPERATION_SIGN_MISMATCHES_SQL = f"""
WITH d AS (
  SELECT type_operation, montant_eur,
         CASE WHEN type_operation IN ('DEPOT', 'VIREMENT_RECU') THEN 'in'
              WHEN type_operation IN ('PAIEMENT_CB', 'RETRAIT', 'PRELEVEMENT', 'VIREMENT_EMIS', 'FRAIS') THEN 'out'
         END AS direction
  FROM transactions
)
SELECT type_operation, MAX(direction) AS direction, COUNT(*) AS n_rows,
       COUNT_IF(COALESCE((direction = 'in' AND montant_eur < 0) OR (direction = 'out' AND montant_eur > 0), false))
         AS n_mismatched,
       {pct_sql("COUNT_IF(COALESCE((direction = 'in' AND montant_eur < 0) OR (direction = 'out' AND montant_eur > 0), false))", "COUNT(*)", 2)}
         AS mismatch_pct
FROM d GROUP BY type_operation
"""


def segment_consistency(clients: DataFrame, transactions: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Clients whose segment is spelled off-domain, with the segment it stands for
    (equal without outer white space and in any case; NULL if there is none), the
    client's transactions and those of all clients with exactly that spelling.

    Transactions are counted per client before they meet the clients.
    """
    segment = F.col("segment_client")
    meant = F.lower(trimmed(segment))
    canonical = F.coalesce(*[F.when(meant == known.lower(), F.lit(known)) for known in KNOWN_SEGMENTS])
    off_domain = clients.where(segment.isNotNull() & ~segment.isin(list(KNOWN_SEGMENTS))).select(
        "client_id", "segment_client", canonical.alias("canonical_segment")
    )
    rows = transactions.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_root(clients.sparkSession)
    counted = off_domain.join(rows, "client_id", "left").withColumn("client_transactions", F.coalesce("_n", F.lit(0).cast("bigint"))).drop("_n")
    counted = counted.checkpoint(eager=True)
    spellings = counted.groupBy("segment_client").agg(F.sum("client_transactions").alias("spelling_transactions"))
    return lookup_join(counted, spellings, "segment_client", policy).select(
        "client_id", "segment_client", "canonical_segment", "client_transactions", "spelling_transactions"
    )


SEGMENT_CONSISTENCY_SQL = """
WITH c AS (
  SELECT client_id, segment_client, lower(regexp_replace(segment_client, '^\\s+|\\s+$', '', 'g')) AS meant,
         (SELECT COUNT(*) FROM transactions t WHERE t.client_id = p.client_id) AS client_transactions
  FROM client_profiles p WHERE segment_client NOT IN ('Premium', 'Standard', 'Risque')
)
SELECT client_id, segment_client,
       CASE meant WHEN 'premium' THEN 'Premium' WHEN 'standard' THEN 'Standard' WHEN 'risque' THEN 'Risque' END AS canonical_segment,
       client_transactions, CAST(SUM(client_transactions) OVER (PARTITION BY segment_client) AS BIGINT) AS spelling_transactions
FROM c
"""
