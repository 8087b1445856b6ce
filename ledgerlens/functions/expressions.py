"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is summed as decimal (exact and independent of how the
data is partitioned) and converted to double only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import AMOUNT

# The only status that counts as a rejection; compared exactly, so 'rejete',
# 'Rejeté' and ' Rejete' are not rejections.
REJECTED_STATUS = "Rejete"

# Labels of the long-form monthly flow series.
CREDIT_FLOW_LABEL = "Crédits"
DEBIT_FLOW_LABEL = "Débits"

# Net-flow profile of a client: positive, negative, or zero net flow.
PROFILE_CREDITOR = "Crediteur"
PROFILE_DEBTOR = "Debiteur"
PROFILE_NEUTRAL = "Neutre"

# Risk bands and their lower score thresholds, highest first.
BAND_CRITICAL = "Critique"
BAND_MODERATE = "Modéré"
BAND_LOW = "Faible"
BAND_ORDER = (BAND_LOW, BAND_MODERATE, BAND_CRITICAL)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: str | Column, digits: int) -> Column:
    """Round half to even: the value as a double, scaled by 10^d, rounded
    to the nearest integer (ties to even) and scaled back."""
    scale = float(10**digits)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def pct(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """100 x numerator / denominator, rounded with :func:`rnd`; NULL when the
    denominator is zero or NULL."""
    ratio = F.try_divide(F.lit(100.0) * col(numerator).cast("double"), col(denominator))
    return rnd(ratio, digits)


def is_rejected(statut: str | Column = "statut") -> Column:
    """True when the status is exactly the rejection status; never NULL."""
    return F.coalesce(col(statut) == F.lit(REJECTED_STATUS), F.lit(False))


def is_anomaly(flag: str | Column = "is_anomaly") -> Column:
    """True when the anomaly flag is true; NULL flags count as not anomalous."""
    return F.coalesce(col(flag), F.lit(False))


def is_default(flag: str | Column = "is_anomaly", statut: str | Column = "statut") -> Column:
    """A default is an anomaly or a rejection; a row that is both counts once."""
    return is_anomaly(flag) | is_rejected(statut)


def credit_amount(amount: str | Column = "montant_eur") -> Column:
    """The amount when strictly positive, else NULL (zero and NULL are out)."""
    a = col(amount)
    return F.when(a > 0, a)


def debit_amount(amount: str | Column = "montant_eur") -> Column:
    """The negated amount when strictly negative, so debits are positive."""
    a = col(amount)
    return F.when(a < 0, -a)


def exact_sum(x: Column) -> Column:
    """Decimal sum that is 0 rather than NULL over no rows."""
    return F.coalesce(F.sum(x), F.lit(0).cast(AMOUNT))


def money(x: Column) -> Column:
    """Convert an exact decimal total to the reported double."""
    return x.cast("double")


def credits_total(amount: str | Column = "montant_eur") -> Column:
    return exact_sum(credit_amount(amount))


def debits_total(amount: str | Column = "montant_eur") -> Column:
    return exact_sum(debit_amount(amount))


def mean_amount(amount: str | Column = "montant_eur") -> Column:
    """Mean of the non-NULL amounts, from an exact decimal sum; NULL if none.

    Decimal ``avg`` keeps only a few extra digits, so the sum is converted to
    double first and divided by the count.
    """
    a = col(amount)
    return F.try_divide(F.sum(a).cast("double"), F.count(a))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def period_label(year: str | Column = "annee", month: str | Column = "mois") -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%04d-%02d", col(year), col(month))


def default_ratio(defaults: str | Column, transactions: str | Column) -> Column:
    """Defaults over transactions with the denominator floored at one.

    A NULL count stays NULL rather than being floored to one.
    """
    n = col(transactions)
    return col(defaults).cast("double") / F.when(n < 1, F.lit(1)).otherwise(n).cast("double")


def flow_profile(net_flow: str | Column) -> Column:
    """Creditor, debtor or neutral by the sign of the net flow."""
    n = col(net_flow)
    return (
        F.when(n > 0, F.lit(PROFILE_CREDITOR))
        .when(n < 0, F.lit(PROFILE_DEBTOR))
        .otherwise(F.lit(PROFILE_NEUTRAL))
    )


def risk_band(
    score: str | Column,
    critical_at: float = 70.0,
    moderate_at: float = 40.0,
) -> Column:
    """Critical at or above 70, moderate at or above 40, otherwise low.

    A NULL score (an unscored client) falls into the low band.
    """
    s = col(score)
    return (
        F.when(s >= critical_at, F.lit(BAND_CRITICAL))
        .when(s >= moderate_at, F.lit(BAND_MODERATE))
        .otherwise(F.lit(BAND_LOW))
    )
