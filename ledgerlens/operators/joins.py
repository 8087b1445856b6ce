"""Size-checked dimension lookups with hot-key salting.

A lookup join attaches dimension columns to fact rows by an equi-key. The
dimension is broadcast only after a row count proves it small; otherwise
the join shuffles both sides on the key. Because one key (a corporate client,
a head-office branch) may hold a large share of all fact rows, the shuffled
path splits every hot key over several salt buckets: hot fact rows get a
deterministic salt, and the matching dimension rows are replicated once per
bucket, so no single task receives a hot key's rows whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# Largest dimension (in rows) that is broadcast to every executor.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

# Partitions' worth of buckets for fact rows without a key: they match nothing,
# so no dimension row is copied for them.
NULL_KEY_BUCKETS = 100_000


@dataclass(frozen=True)
class JoinPolicy:
    """How lookup joins choose their strategy.

    broadcast_max_rows: broadcast a dimension with at most this many rows.
    hot_key_min_rows: on the shuffled path, a key with at least this many
        fact rows is salted.
    rows_per_salt_bucket: a hot key is spread over one bucket per this many
        of its rows, so its share of a task stays bounded however hot it is.
    """

    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
    hot_key_min_rows: int = 5_000_000
    rows_per_salt_bucket: int = 2_000_000


DEFAULT_POLICY = JoinPolicy()


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count: every task counts its own rows and sends one number, so
    the check never moves rows (a ``limit`` would funnel up to the bound
    from every partition into one task), and on a bare Parquet table it
    reads only file footers.
    """
    if max_rows <= 0:
        return False
    return df.count() <= max_rows


def hot_keys(fact: DataFrame, key: str, policy: JoinPolicy) -> DataFrame:
    """``key`` and ``_buckets`` of the keys holding at least
    ``hot_key_min_rows`` fact rows: one bucket per ``rows_per_salt_bucket``
    rows, at least 2.

    The count is combined on the map side, so a hot key collapses to one row
    per task before the shuffle. The result is checkpointed; it has at most
    one row per ``hot_key_min_rows`` fact rows.
    """
    checkpoint_root(fact.sparkSession)
    counts = fact.select(key).where(F.col(key).isNotNull()).groupBy(key).count()
    buckets = F.greatest(F.lit(2), F.ceil(F.col("count") / policy.rows_per_salt_bucket)).cast("int")
    return counts.where(F.col("count") >= policy.hot_key_min_rows).select(key, buckets.alias("_buckets")).checkpoint()


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    policy: JoinPolicy = DEFAULT_POLICY,
    salt_columns: tuple[str, ...] = (),
    dim_fits_broadcast: bool | None = None,
    how: str = "inner",
    salt: bool = True,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join of ``fact`` to ``dim`` on ``key`` (USING semantics).

    ``how`` is ``inner`` or ``left`` (every fact row kept, dimension columns
    NULL when no key matches). ``dim`` must be unique on ``key``. NULL keys
    never match. The result has the join key, the other columns of ``fact``
    and the other columns of ``dim``.
    ``salt_columns`` are fact columns hashed to place hot-key rows in salt
    buckets (deterministic, so a recomputed task places rows identically).
    ``dim_fits_broadcast`` passes the result of an earlier size check.
    ``salt=False`` skips hot-key detection for an input already aggregated
    per key, where no key can be hot; ``hot`` passes the result of an earlier
    ``hot_keys`` (salting a key that is not hot costs little and changes no
    result). Rows without a key, which a left join keeps, are spread too.
    """
    if dim_fits_broadcast is None:
        dim_fits_broadcast = fits_broadcast(dim, policy.broadcast_max_rows)
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported lookup join type: {how}")
    if dim_fits_broadcast:
        return fact.join(F.broadcast(dim), key, how)

    if not salt:
        return fact.join(dim, key, how)
    hot = hot_keys(fact, key, policy) if hot is None else hot
    spread = F.when(F.col(key).isNull(), NULL_KEY_BUCKETS).otherwise(F.coalesce("_buckets", F.lit(1)))
    hashed = F.xxhash64(*[F.col(c) for c in (salt_columns or fact.columns)])
    salted_fact = fact.join(F.broadcast(hot), key, "left").withColumn("_salt", F.pmod(hashed, spread).cast("int")).drop("_buckets")
    copies = F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1)
    salted_dim = dim.join(F.broadcast(hot), key, "left").withColumn("_salt", F.explode(copies)).drop("_buckets")
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def small_dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    policy: JoinPolicy = DEFAULT_POLICY,
    dim_fits_broadcast: bool | None = None,
) -> DataFrame:
    """Join to a dimension expected to be small (products, branches, days).

    The size is still checked; a dimension over the bound is shuffle-joined.
    """
    if dim_fits_broadcast is None:
        dim_fits_broadcast = fits_broadcast(dim, policy.broadcast_max_rows)
    if dim_fits_broadcast:
        return fact.join(F.broadcast(dim), key, "inner")
    return fact.join(dim, key, "inner")


def gather_clients(transactions: DataFrame) -> DataFrame:
    """The same rows with those of a client mostly in one partition.

    For many totals by client and other keys: a task that reads stored transactions meets nearly as many
    clients as rows, and would hold a total for each. After this, it holds a total for
    many rows. Adaptive execution splits the partition of a hot client, which it only
    may as long as the totals don't rely on this placement; so it is by a hash.
    """
    placed = transactions.withColumn("_place", F.xxhash64("client_id"))
    return placed.hint("rebalance", F.col("_place")).drop("_place")


def semi_join_small(df: DataFrame, keys: DataFrame, key: str, policy: JoinPolicy = DEFAULT_POLICY,
                    how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``left_semi``) or is not
    (``left_anti``) among ``keys``.

    ``keys`` is deduplicated and checkpointed once (so the size check and
    the join read the same materialised keys); when a row count shows them
    small they are broadcast, so ``df`` is filtered map-side without being
    shuffled.
    """
    checkpoint_root(keys.sparkSession)
    distinct_keys = keys.select(key).where(F.col(key).isNotNull()).distinct().checkpoint(eager=True)
    if fits_broadcast(distinct_keys, policy.broadcast_max_rows):
        distinct_keys = F.broadcast(distinct_keys)
    return df.join(distinct_keys, key, how)
