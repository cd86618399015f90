"""Tests for column expressions, using exact Python arithmetic as the reference."""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perilbook.functions.addresses import normalize_postal_code, normalize_street
from perilbook.functions.amounts import (
    subtract_money,
    percentage,
    parse_whole_amount,
    prorate,
)
from perilbook.functions.dates import (
    previous_daily_cutoff,
    month_range,
    list_month_starts,
    next_monthly_cutoff,
)
from perilbook.functions.text import normalize_text
from perilbook.operators.columns import month_start

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
money = st.integers(-(10**19) + 1, 10**19 - 1).map(lambda units: Decimal(f"{units}e-4"))


def evaluate_column(spark, column, schema: str, inputs) -> list:
    inputs = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return [
        row[0] for row in spark.createDataFrame(inputs, schema).select(column).collect()
    ]


def reference_round(value: Fraction, scale: int) -> Fraction:
    units = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**scale)


@few_examples
@given(st.lists(st.text("0159.+- e,\n\t５", max_size=6), min_size=100, max_size=200))
@example(
    [
        "9" * 18 + ".4",
        "9" * 18 + ".5",
        "-2.5",
        "0.4" + "9" * 60,
        "0" * 60 + "1",
        "5.",
        ".",
    ]
)
def test_parse_whole_amount_matches_reference(spark, texts):
    def reference_parse(text: str) -> Fraction | None:
        digits = re.sub(r"\A[+-]", "", text.strip(" ")).replace(".", "", 1)
        if not (digits.isascii() and digits.isdigit()):
            return None
        rounded = reference_round(Fraction(Decimal(text)), 0)
        return rounded if abs(rounded) < 10**18 else None

    assert evaluate_column(spark, parse_whole_amount("t"), "t string", texts) == list(
        map(reference_parse, texts)
    )


@few_examples
@given(st.lists(st.tuples(money, money.filter(bool)), min_size=30, max_size=60))
@example(
    [
        (Decimal("4999999.9999"), Decimal("999999999980000.0001")),
        (Decimal(1), Decimal(2e8)),
    ]
)
def test_percentage_avoids_double_rounding(spark, pairs):
    expected = [
        reference_round(Fraction(part) / Fraction(total) * 100, 6)
        for part, total in pairs
    ]
    actual = evaluate_column(
        spark, percentage("a", "b"), "a decimal(19,4), b decimal(19,4)", pairs
    )
    assert actual == [pct if abs(pct) < 10**13 else None for pct in expected]


@few_examples
@given(
    st.lists(
        st.tuples(money, st.integers(0, 10**18), st.integers(1, 10**18)), min_size=30
    )
)
@example([(Decimal("-0.0001"), 1, 1), (Decimal("0.0001"), 10**18 - 1, 10**18)])
def test_prorate_avoids_double_rounding(spark, triples):
    triples = [(amount, part, part + remainder) for amount, part, remainder in triples]
    actual = evaluate_column(
        spark, prorate("a", "p", "w"), "a decimal(38,4), p long, w long", triples
    )
    assert actual == [reference_round(Fraction(a) * p / w, 4) for a, p, w in triples]


def test_subtract_money_preserves_scale_at_max_precision(spark):
    totals = [(Decimal("10.0003"), Decimal("0.0001"))]
    difference = subtract_money("a", "b")
    assert evaluate_column(spark, difference, "a dec(38,4), b dec(38,4)", totals) == [
        Decimal("10.0002")
    ]


def test_normalize_text_only_lowercases_and_trims_trailing_spaces(spark):
    texts = ["AB  ", " AB", "AB\t", "ÅB ", None]
    assert evaluate_column(spark, normalize_text("t"), "t string", texts) == [
        "ab",
        " ab",
        "ab\t",
        "åb ",
        None,
    ]


def test_cutoff_includes_midnight_and_excludes_later_timestamps(spark):
    timestamps = [
        datetime(2024, 6, 1),
        datetime(2024, 6, 1, 0, 0, 0, 1),
        datetime(2024, 12, 31, 23),
    ]
    cutoffs = F.array(next_monthly_cutoff("t"), previous_daily_cutoff("t"))
    assert evaluate_column(spark, cutoffs, "t timestamp_ntz", timestamps) == [
        [date(2024, 6, 1), date(2024, 5, 31)],
        [date(2024, 7, 1), date(2024, 6, 1)],
        [date(2025, 1, 1), date(2024, 12, 31)],
    ]


def test_month_ranges(spark):
    start, end = date(2023, 11, 30), date(2024, 1, 1)
    months = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]
    periods = [(start, end), (end, start), (start, None)]
    assert list_month_starts(start, end) == months
    assert evaluate_column(spark, month_range("a", "b"), "a date, b date", periods) == [
        months,
        None,
        None,
    ]


def test_month_start_defaults_to_current_date(spark):
    row = month_start(spark.range(1).withColumn("today", F.current_date())).first()
    assert row.month_start == row.today.replace(day=1)


def test_normalizes_streets_and_postal_codes(spark):
    # Synthetic addresses.
    streets = {
        " 12 FJØRD  Street. ": "12 fjord st",
        '12 Fjord St, "The Mill"': "12 fjord st",
        "12 Fjord St\nrear entrance": "12 fjord st",
        "12 Fjord St – Bâtiment B": "12 fjord st",
        "Suite 4, 12 Fjord Street": "12 fjord st",
        "12 Fjord Street Suite 4": "12 fjord st",
        "12-14 North Quay Road": "12 14 n quay rd",
        "12, Rue du Lac": "12 rue du lac",
        "Old Mill, Quay Lane": "old mill quay ln",
        None: "",
    }
    codes = {"09159-1234": "09159", " 09159\t": "09159", "Q1 2ZX": "q12zx", None: ""}
    assert evaluate_column(spark, normalize_street("s"), "s string", streets) == list(
        streets.values()
    )
    assert evaluate_column(
        spark, normalize_postal_code("s"), "s string", codes
    ) == list(codes.values())
