"""Feed text parsing: every accepted written form of a number or date parses
to its value, and malformed forms are rejected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions import parsing as P


def _group(digits: str) -> str:
    """Thousands grouping with single spaces: 1234567 -> '1 234 567'."""
    head = len(digits) % 3 or 3
    return " ".join([digits[:head]] + [digits[i:i + 3] for i in range(head, len(digits), 3)])


def render(value: Decimal, mark: str, grouped: bool, pad: str, decimals: int) -> tuple[str, Decimal]:
    """The value written with ``decimals`` decimal digits (cut, not
    rounded), and the number that text denotes."""
    sign = "-" if value < 0 else ""
    whole, _, frac = f"{abs(value):.2f}".partition(".")
    frac = frac[:decimals]
    body = _group(whole) if grouped else whole
    text = f"{sign}{body}{mark + frac if decimals else ''}"
    return f"{pad}{text}{pad}", Decimal(f"{sign}{whole}.{frac or '0'}")


amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(amounts, st.sampled_from([".", ","]), st.booleans(), st.sampled_from(["", " ", "  "]),
                          st.sampled_from([0, 1, 2])), min_size=1, max_size=40))
def test_amount_forms_round_trip(spark, cases):
    rows = [render(*case) for case in cases]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    parsed = [r[0] for r in df.select(P.parse_amount("t")).collect()]
    for (text, expected), got in zip(rows, parsed):
        assert got == expected, (text, expected, got)


def test_malformed_amounts_are_rejected(spark):
    # Made-up malformed inputs, as upstream systems deliver them.
    bad = ["1.234", "12,3456", "1 23,00", "12 3456", "abc", "", "1.2.3", "--5", "1,234,567.00", "5 .00", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert [r[0] for r in df.select(P.parse_amount("t")).collect()] == [None] * len(bad)


def test_grouped_and_comma_amounts(spark):
    df = spark.createDataFrame([("-1 234,50",), (" 36.26 ",), ("5862,65",), ("+7",)], "t string")
    assert [r[0] for r in df.select(P.parse_amount("t")).collect()] == [
        Decimal("-1234.50"), Decimal("36.26"), Decimal("5862.65"), Decimal("7.00")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)), min_size=1, max_size=30))
def test_date_forms_round_trip(spark, days):
    texts = [(d.strftime("%Y-%m-%d"), d) for d in days] + [(d.strftime("%d/%m/%Y"), d) for d in days]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(P.parse_date("t")).collect()] == [d for _, d in texts]


def test_invalid_dates_and_ids(spark):
    # Made-up malformed inputs.
    df = spark.createDataFrame([("2023-02-30",), ("31/04/2022",), ("N/A",), ("2022-1-5",), ("",)], "t string")
    assert [r[0] for r in df.select(P.parse_date("t")).collect()] == [None] * 5
    ids = spark.createDataFrame([("C-10000000001",), ("",), (" 42 ",), ("99999999999999999999",)], "t string")
    assert [r[0] for r in ids.select(P.parse_integer("t")).collect()] == [None, None, 42, None]


def test_flags(spark):
    df = spark.createDataFrame([("True",), ("false",), ("1",), ("0",), ("",), (None,), ("yes",)], "t string")
    assert [r[0] for r in df.select(P.parse_flag("t")).collect()] == [True, False, True, False, None, None, None]
