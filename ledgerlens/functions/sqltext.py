"""Fragments for the plain-SQL statements of what a report returns.

Several modules keep, beside their DataFrame code, a SQL statement of the same
result over tables registered under their own names. These helpers write the
shared rounding rules in that SQL, in the same order of operations as
:mod:`ledgerlens.functions.expressions`.
"""

from __future__ import annotations


def rnd_sql(expr: str, digits: int) -> str:
    """Half-to-even rounding of ``expr`` as a double to ``digits`` decimals."""
    scale = f"CAST({10**digits} AS DOUBLE)"
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale})"


def pct_sql(numerator: str, denominator: str, digits: int) -> str:
    """100 x numerator / denominator, rounded; NULL when the denominator is 0."""
    ratio = f"(CAST(100 AS DOUBLE) * CAST(({numerator}) AS DOUBLE) / NULLIF(({denominator}), 0))"
    return rnd_sql(ratio, digits)


def credits_sql(amount: str = "montant_eur") -> str:
    return f"COALESCE(SUM(CASE WHEN {amount} > 0 THEN {amount} END), 0)"


def debits_sql(amount: str = "montant_eur") -> str:
    return f"COALESCE(SUM(CASE WHEN {amount} < 0 THEN -{amount} END), 0)"


def mean_sql(amount: str = "montant_eur") -> str:
    return f"(CAST(SUM({amount}) AS DOUBLE) / NULLIF(COUNT({amount}), 0))"


REJECTED_SQL = "COALESCE(statut = 'Rejete', false)"
DEFAULT_SQL = f"(COALESCE(is_anomaly, false) OR {REJECTED_SQL})"
