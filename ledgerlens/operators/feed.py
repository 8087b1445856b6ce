"""Validation, loading and merging of the raw transaction feed.

The feed holds one row per delivered line of a daily CSV file, every field
as raw text. A file delivered twice repeats its lines; the pair
(source_file, line_no) identifies a line, and copies of a line are equal.

Lines are first reduced to one row per (source_file, line_no) by an
aggregate (combined map-side, so a file delivered many times never lands
whole in one task), then parsed with built-in expressions and split into
valid lines and quarantined lines with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import parsing as P
from ledgerlens.functions.expressions import rnd
from ledgerlens.functions.sqltext import rnd_sql
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy, fits_broadcast, lookup_join
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.session import checkpoint_root

LINE_KEY = ("source_file", "line_no")

# Validation rules in the order they are checked; a line reports the first.
RULES = ("missing_id", "bad_client", "bad_date", "bad_amount")

LOADED_COLUMNS = TRANSACTION_COLUMNS + ("source_file", "line_no", "received_at")
QUARANTINE_COLUMNS = ("source_file", "line_no", "received_at", "raw_transaction_id", "reason")


def distinct_lines(feed: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per (source_file, line_no); ``with_copies`` adds how many
    times the line was delivered.

    Copies of a line are equal in every column, so a whole-row distinct is a
    distinct on (source_file, line_no). It runs as a hash aggregate whose
    keys are the row itself, combined map-side, so a file delivered many
    times shrinks before the shuffle.
    """
    if not with_copies:
        return feed.distinct()
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))


# Raw fields that are parsed (trimmed first) rather than kept as text.
_PARSED_FIELDS = ("transaction_id", "client_id", "date_transaction", "montant", "taux_change_eur",
                  "montant_eur", "montant_eur_verifie", "is_anomaly")


def first_broken_rule() -> Column:
    """Name of the first validation rule a parsed line breaks, else NULL.

    Reads the columns of :func:`parse_lines`: a trimmed id, and the parsed
    client id, date and amounts (NULL when their text does not parse).
    """
    missing_id, bad_client, bad_date, bad_amount = RULES
    tid = F.col("transaction_id")
    return (
        F.when(tid.isNull() | (tid == F.lit("")), F.lit(missing_id))
        .when(F.col("client_id").isNull(), F.lit(bad_client))
        .when(F.col("date_transaction").isNull(), F.lit(bad_date))
        .when(F.col("montant").isNull() | F.col("montant_eur").isNull(), F.lit(bad_amount))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of every line plus ``reason`` (NULL for a valid line)
    and ``raw_transaction_id`` (the id text as delivered).

    Three projections: trim each parsed field once, parse each once, then
    derive the first broken rule from the parsed values, so no field is
    trimmed or parsed twice.
    """
    extra = [c for c in ("copies",) if c in lines.columns]
    passthrough = ("produit", "agence", "devise", "type_operation", "statut")
    trimmed = lines.select(
        *[P.trimmed(c).alias(f"_t_{c}") for c in _PARSED_FIELDS],
        *[P.raw_text(c).alias(c) for c in passthrough],
        "source_file",
        "line_no",
        "received_at",
        F.col("transaction_id").alias("raw_transaction_id"),
        *extra,
    )
    typed = trimmed.select(
        F.col("_t_transaction_id").alias("transaction_id"),
        P.parse_integer(F.col("_t_client_id"), trim=False).alias("client_id"),
        "produit",
        "agence",
        P.parse_date(F.col("_t_date_transaction"), trim=False).alias("date_transaction"),
        P.parse_amount(F.col("_t_montant"), trim=False).alias("montant"),
        "devise",
        P.parse_rate(F.col("_t_taux_change_eur"), trim=False).alias("taux_change_eur"),
        P.parse_amount(F.col("_t_montant_eur"), trim=False).alias("montant_eur"),
        P.parse_amount(F.col("_t_montant_eur_verifie"), trim=False).alias("montant_eur_verifie"),
        "type_operation",
        "statut",
        P.parse_flag(F.col("_t_is_anomaly"), trim=False).alias("is_anomaly"),
        "source_file",
        "line_no",
        "received_at",
        "raw_transaction_id",
        *extra,
    )
    fields = [c for c in typed.columns if c not in extra]
    return typed.select(*fields, first_broken_rule().alias("reason"), *extra)


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed valid lines, as loaded into the transactions table."""
    return parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines, once each, with the first rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def latest_per_id(lines: DataFrame, order_columns: tuple[str, ...] = ("received_at", "source_file", "line_no")) -> DataFrame:
    """The latest line of every transaction id, by received_at then
    source_file then line_no, with its order key kept as ``_order``.

    Computed as a max over a struct, which Spark aggregates partially on the
    map side; (source_file, line_no) is unique, so there are no ties.
    """
    fields = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    best = lines.groupBy("transaction_id").agg(
        F.max(F.struct(F.struct(*order_columns).alias("_order"), *fields)).alias("_best")
    )
    return best.select("transaction_id", *[F.col(f"_best.{c}").alias(c) for c in fields], F.col("_best._order").alias("_order"))


def row_versions(transactions: DataFrame) -> DataFrame:
    """Distinct rows of the transactions table (all thirteen columns, NULL
    equal to NULL) with ``_copies``, how many times each is stored.

    An aggregate combined map-side, so a heavily repeated row shrinks before
    the shuffle."""
    return transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def split_repeated(transactions: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose id is stored once, and rows whose id is stored more often.

    The repeated ids are found from the id column alone. While they are few enough
    to broadcast, rows are told apart where they are, and only the second part
    needs a shuffle; otherwise the first part is None and the second has all rows.
    """
    rows = transactions.select(*TRANSACTION_COLUMNS)
    checkpoint_root(rows.sparkSession)
    ids = rows.groupBy("transaction_id").count().where("count > 1").select(F.col("transaction_id").alias("_id")).checkpoint(eager=True)
    if not fits_broadcast(ids, policy.broadcast_max_rows):
        return None, rows
    same = rows["transaction_id"].eqNullSafe(ids["_id"])
    return rows.join(F.broadcast(ids), same, "left_anti"), rows.join(F.broadcast(ids), same, "left_semi")


def distinct_transactions(transactions: DataFrame, policy: JoinPolicy = DEFAULT_POLICY,
                          parts: tuple[DataFrame | None, DataFrame] | None = None) -> DataFrame:
    """The transactions with exact repeats (all thirteen columns, NULL equal to
    NULL) kept once. ``parts`` may pass their :func:`split_repeated`."""
    single, repeated = parts or split_repeated(transactions, policy)
    return repeated.distinct() if single is None else single.unionByName(repeated.distinct())


def ids_to_replace(transactions: DataFrame, latest: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The ids whose rows in ``transactions`` give way to ``latest``, which has one row
    per id.

    These may be all ids of ``latest`` while they are few enough to broadcast.
    Otherwise they are those that the table holds, found from the id column alone:
    most lines of a feed are new transactions, so these can often be broadcast.
    """
    checkpoint_root(latest.sparkSession)
    ids = latest.select("transaction_id").checkpoint(eager=True)
    if fits_broadcast(ids, policy.broadcast_max_rows):
        return ids
    return transactions.select("transaction_id").join(ids, "transaction_id", "left_semi").distinct().checkpoint(eager=True)


def replace_transactions(rows: DataFrame, latest: DataFrame, replaced: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """``rows`` without the ids in ``replaced`` (:func:`ids_to_replace`), and the rows
    of ``latest``. The table is shuffled only if these ids are too many to broadcast."""
    if fits_broadcast(replaced, policy.broadcast_max_rows):
        replaced = F.broadcast(replaced)
    return rows.join(replaced, "transaction_id", "left_anti").select(*TRANSACTION_COLUMNS).unionByName(latest.select(*TRANSACTION_COLUMNS))


def upsert_transactions(transactions: DataFrame, valid: DataFrame, parts: tuple[DataFrame | None, DataFrame] | None = None,
                        latest: DataFrame | None = None, replaced: DataFrame | None = None,
                        policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge valid feed lines into the transactions table.

    Every id with at least one valid line holds exactly its latest line;
    other rows pass unchanged except that exact repeats collapse to one.
    ``parts``, ``latest`` and ``replaced`` may pass :func:`split_repeated` of the
    table, :func:`latest_per_id` of the lines and :func:`ids_to_replace` of both
    when they are already computed.
    """
    latest = latest if latest is not None else latest_per_id(valid)
    replaced = replaced if replaced is not None else ids_to_replace(transactions, latest, policy)
    return replace_transactions(distinct_transactions(transactions, policy, parts), latest, replaced, policy)


HISTORY_COLUMNS = TRANSACTION_COLUMNS + ("source_file", "line_no", "valid_from", "valid_to")


def version_history(transactions: DataFrame, valid: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every version of each transaction with the period in which it held.

    Versions are the distinct stored rows and the valid feed lines. An id's lines
    follow each other by received_at, source_file and line_no; each holds until the
    next arrives, the stored rows until the first does. ``valid_to`` is NULL for
    what holds now: the rows of :func:`upsert_transactions`. A line that changes
    nothing is a version too.
    """
    order = Window.partitionBy("transaction_id").orderBy("received_at", "source_file", "line_no")
    lines = valid.select(
        *LOADED_COLUMNS[:-1], F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to")
    )
    first = valid.groupBy("transaction_id").agg(F.min("received_at").alias("valid_to"))
    stored = lookup_join(distinct_transactions(transactions, policy), first, "transaction_id", policy, how="left", salt=False)
    missing = {"source_file": "string", "line_no": "int", "valid_from": "timestamp"}
    stored = stored.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in missing.items()])
    return stored.select(*HISTORY_COLUMNS).union(lines.select(*HISTORY_COLUMNS))


def file_audit(lines_with_copies: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, repeats, invalid lines,
    corrections of known transactions and the arrival window.

    ``lines_with_copies`` is :func:`parse_lines` over
    ``distinct_lines(feed, with_copies=True)``; ``known_ids`` holds distinct
    transaction ids of the table (those among the feed's ids are enough).
    """
    flagged = lines_with_copies.join(
        known_ids.select("transaction_id", F.lit(True).alias("_known")), "transaction_id", "left"
    )
    valid = F.col("reason").isNull()
    return flagged.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & F.coalesce(F.col("_known"), F.lit(False))).alias("n_corrections"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# Lateness buckets: name, lowest lag in days (inclusive), highest (inclusive).
LATENESS_BUCKETS = (
    ("early", None, -1),
    ("0-1", 0, 1),
    ("2-7", 2, 7),
    ("8-30", 8, 30),
    ("31+", 31, None),
)


def lateness_profile(valid: DataFrame) -> DataFrame:
    """How many days after its transaction date each valid line arrived,
    in five buckets that are always present, with shares and the largest
    lag per bucket."""
    # The UTC calendar day of arrival, whatever the session time zone.
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / F.lit(86400)).cast("int"))
    lag = F.datediff(received_day, F.col("date_transaction"))
    with_lag = valid.select(lag.alias("lag"))
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, lo, hi) in enumerate(LATENESS_BUCKETS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag") <= hi)
        aggs += [F.count_if(cond).alias(f"_n{i}"), F.max(F.when(cond, F.col("lag"))).alias(f"_m{i}")]
    counts = with_lag.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("bucket"),
                F.col(f"_n{i}").alias("n_lines"),
                rnd(F.try_divide(F.lit(100.0) * F.col(f"_n{i}").cast("double"), F.col("_total")), 2).alias("share_pct"),
                F.col(f"_m{i}").cast("int").alias("max_lag_days"),
            )
            for i, (name, _, _) in enumerate(LATENESS_BUCKETS)
        ]
    )
    return counts.select(F.inline(rows))


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _amount_sql(c: str, pattern: str, target: str) -> str:
    t = _trim_sql(c)
    return (f"CASE WHEN regexp_matches({t}, '{pattern}') "
            f"THEN TRY_CAST(replace(replace({t}, ' ', ''), ',', '.') AS {target}) END")


def _date_sql(c: str) -> str:
    t = _trim_sql(c)
    return (f"CASE WHEN regexp_matches({t}, '{P.ISO_DATE_PATTERN}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '{P.DAY_FIRST_DATE_PATTERN}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _int_sql(c: str) -> str:
    t = _trim_sql(c)
    return f"CASE WHEN regexp_matches({t}, '{P.INTEGER_PATTERN}') THEN TRY_CAST({t} AS BIGINT) END"


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN {c} END"


# Every distinct feed line parsed, with its first broken rule, as SQL.
PARSED_FEED_SQL = f"""
SELECT {_trim_sql("transaction_id")} AS transaction_id,
       {_int_sql("client_id")} AS client_id,
       {_text_sql("produit")} AS produit,
       {_text_sql("agence")} AS agence,
       {_date_sql("date_transaction")} AS date_transaction,
       {_amount_sql("montant", P.AMOUNT_PATTERN, "DECIMAL(18,2)")} AS montant,
       {_text_sql("devise")} AS devise,
       {_amount_sql("taux_change_eur", P.RATE_PATTERN, "DECIMAL(12,6)")} AS taux_change_eur,
       {_amount_sql("montant_eur", P.AMOUNT_PATTERN, "DECIMAL(18,2)")} AS montant_eur,
       {_amount_sql("montant_eur_verifie", P.AMOUNT_PATTERN, "DECIMAL(18,2)")} AS montant_eur_verifie,
       {_text_sql("type_operation")} AS type_operation,
       {_text_sql("statut")} AS statut,
       CASE WHEN lower({_trim_sql("is_anomaly")}) IN ('true', '1') THEN true
            WHEN lower({_trim_sql("is_anomaly")}) IN ('false', '0') THEN false END AS is_anomaly,
       source_file, line_no, received_at,
       transaction_id AS raw_transaction_id,
       CASE WHEN transaction_id IS NULL OR {_trim_sql("transaction_id")} = '' THEN 'missing_id'
            WHEN {_int_sql("client_id")} IS NULL THEN 'bad_client'
            WHEN {_date_sql("date_transaction")} IS NULL THEN 'bad_date'
            WHEN {_amount_sql("montant", P.AMOUNT_PATTERN, "DECIMAL(18,2)")} IS NULL
              OR {_amount_sql("montant_eur", P.AMOUNT_PATTERN, "DECIMAL(18,2)")} IS NULL THEN 'bad_amount'
       END AS reason
FROM (SELECT DISTINCT * FROM transaction_feed)
"""

LOAD_TRANSACTION_FEED_SQL = f"""
SELECT {", ".join(LOADED_COLUMNS)} FROM ({PARSED_FEED_SQL}) WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = f"""
SELECT {", ".join(QUARANTINE_COLUMNS)} FROM ({PARSED_FEED_SQL}) WHERE reason IS NOT NULL
"""

TRANSACTION_VERSION_HISTORY_SQL = f"""
WITH v AS ({LOAD_TRANSACTION_FEED_SQL}),
s AS (SELECT DISTINCT {", ".join(TRANSACTION_COLUMNS)} FROM transactions)
SELECT s.*, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS INTEGER) AS line_no, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT MIN(v.received_at) FROM v WHERE v.transaction_id = s.transaction_id) AS valid_to
FROM s
UNION ALL
SELECT {", ".join(TRANSACTION_COLUMNS)}, source_file, line_no, received_at,
       LEAD(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at, source_file, line_no)
FROM v
"""

UPSERT_TRANSACTIONS_FROM_FEED_SQL = f"""
WITH v AS ({LOAD_TRANSACTION_FEED_SQL}),
latest AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM v) WHERE rn = 1
)
SELECT DISTINCT {", ".join(TRANSACTION_COLUMNS)} FROM transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT {", ".join(TRANSACTION_COLUMNS)} FROM latest
"""

FEED_FILE_AUDIT_SQL = f"""
WITH raw AS (
  SELECT source_file, COUNT(*) AS n_rows, MIN(received_at) AS first_received, MAX(received_at) AS last_received
  FROM transaction_feed GROUP BY source_file
), lines AS (
  SELECT p.source_file, COUNT(*) AS n_lines, COUNT_IF(p.reason IS NOT NULL) AS n_invalid,
         COUNT_IF(p.reason IS NULL AND p.transaction_id IN (SELECT transaction_id FROM transactions)) AS n_corrections
  FROM ({PARSED_FEED_SQL}) p GROUP BY p.source_file
)
SELECT raw.source_file, raw.n_rows, lines.n_lines, raw.n_rows - lines.n_lines AS n_repeated,
       lines.n_invalid, lines.n_corrections, raw.first_received, raw.last_received
FROM raw JOIN lines ON raw.source_file = lines.source_file
"""


def _bucket_sql(name: str, lo, hi) -> str:
    conds = ["true"]
    if lo is not None:
        conds.append(f"lag >= {lo}")
    if hi is not None:
        conds.append(f"lag <= {hi}")
    cond = " AND ".join(conds)
    share = rnd_sql(f"CAST(100 AS DOUBLE) * CAST(COUNT_IF({cond}) AS DOUBLE) / NULLIF(COUNT(*), 0)", 2)
    return (f"SELECT '{name}' AS bucket, COUNT_IF({cond}) AS n_lines, {share} AS share_pct, "
            f"CAST(MAX(CASE WHEN {cond} THEN lag END) AS INTEGER) AS max_lag_days FROM l")


FEED_LATENESS_PROFILE_SQL = (
    f"WITH l AS (SELECT CAST(received_at AS DATE) - date_transaction AS lag FROM ({LOAD_TRANSACTION_FEED_SQL}))\n"
    + "\nUNION ALL ".join(_bucket_sql(*b) for b in LATENESS_BUCKETS)
)
