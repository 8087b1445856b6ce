"""The user's selection: branches, products, client segments and a year range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _membership(column: str, values: tuple[str, ...]) -> Column:
    """``column`` in ``values``; an empty list means every non-NULL value.

    ``isin([])`` would match nothing, and omitting the filter would keep
    NULLs, so "all" is written as ``isNotNull``. ``isin`` is pushed down to
    the Parquet scan.
    """
    c = F.col(column)
    return c.isin(list(values)) if values else c.isNotNull()


@dataclass(frozen=True)
class Selection:
    """Branches, products and segments to keep, and an inclusive year range.

    Empty lists mean every value; ``None`` years mean the calendar's full
    range. Values are compared exactly: case, spaces and accents matter.
    """

    agences: tuple[str, ...] = ()
    produits: tuple[str, ...] = ()
    segments: tuple[str, ...] = ()
    year_min: int | None = None
    year_max: int | None = None

    def __post_init__(self) -> None:
        for name in ("agences", "produits", "segments"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def branch_filter(self) -> Column:
        return _membership("agence", self.agences)

    def product_filter(self) -> Column:
        return _membership("produit", self.produits)

    def segment_filter(self) -> Column:
        return _membership("segment_client", self.segments)

    def year_filter(self, year: str = "annee") -> Column:
        c = F.col(year)
        cond = c.isNotNull()
        if self.year_min is not None:
            cond = cond & (c >= F.lit(int(self.year_min)))
        if self.year_max is not None:
            cond = cond & (c <= F.lit(int(self.year_max)))
        return cond

    def file_suffix(self, default_min: int | None = None, default_max: int | None = None) -> str:
        lo = self.year_min if self.year_min is not None else default_min
        hi = self.year_max if self.year_max is not None else default_max
        return f"{lo if lo is not None else 'all'}_{hi if hi is not None else 'all'}"


EVERYTHING = Selection()
