"""Every number of the home, executive and risk pages in one long table.

A page then needs a single small read, and pages of different runs or selections
can be compared number by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import marts
from ledgerlens.operators.joins import DEFAULT_POLICY, JoinPolicy
from ledgerlens.operators.selection import EVERYTHING, Selection
from ledgerlens.plans.loading import new_run_dir
from ledgerlens.plans.reports import executive_report, report_activity, risk_report
from ledgerlens.sources import store
from ledgerlens.sources.tables import StarSchema, load_star

# Per page and output: the columns that name a row (item, detail), and further
# columns that aren't measures.
PAGES = {
    "home": {"portfolio_snapshot": ()},
    "executive": {
        "kpi_summary": (),
        "monthly_flows": ("periode", "flux", "annee", "mois"),
        "revenue_by_branch": ("agence",),
        "revenue_by_product": ("produit",),
        "segment_share": ("segment_client",),
        "segment_detail": ("segment_client",),
    },
    "risk": {
        "risk_counts": (),
        "default_rate_matrix": ("segment_client",),
        "worst_default_cell": ("segment_client", "categorie_risque"),
        "client_exposure": ("client_id", "categorie_risque", "score_credit_client"),
        "top_risk_clients": ("client_id",),
    },
}


def as_figures(table: DataFrame, page: str, output: str, names: tuple[str, ...]) -> DataFrame:
    """One row per row of ``table`` and numeric column that isn't in ``names``."""
    item, detail = (F.col(name).cast("string") if name else F.lit(None).cast("string") for name in (*names[:2], None, None)[:2])
    measures = [f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in names]
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in measures])
    rows = table.select(F.lit(page).alias("page"), F.lit(output).alias("output"), item.alias("item"), detail.alias("detail"), F.explode(values).alias("_one"))
    return rows.select("page", "output", "item", "detail", "_one.*")


def report_figures(star: StarSchema, out_dir: str, selection: Selection = EVERYTHING, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Store each output of the three pages as a new version of the table
    ``out_dir/<output>`` and return all their numbers: ``page``, ``output``,
    ``item`` and ``detail`` (which row), ``measure`` and ``value``.

    The outputs over the selection share their totals by client. If the selection
    matches no transaction, only the home page has rows.
    """
    spark = star.transactions.sparkSession
    outputs = {"portfolio_snapshot": marts.portfolio_snapshot(star.transactions)}
    activity = report_activity(star, selection, policy)
    if not activity.isEmpty():
        outputs |= executive_report(star, selection, policy, activity) | risk_report(star, selection, policy, activity)
    figures = None
    for page, tables in PAGES.items():
        for output, names in tables.items():
            if output in outputs:
                stored = spark.read.parquet(store.write_version(outputs[output], f"{out_dir.rstrip('/')}/{output}"))
                rows = as_figures(stored, page, output, names)
                figures = rows if figures is None else figures.union(rows)
    return figures


def run_report_figures(spark: SparkSession, base_dir: str, selection: Selection = EVERYTHING, out_dir: str | None = None) -> DataFrame:
    return report_figures(load_star(spark, base_dir), out_dir or new_run_dir(spark, "report_figures"), selection)
