import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, sequence

from bankspark.functions.dates import add_months, date_range, month_range
from bankspark.functions.folds import running_fold
from bankspark.functions.money import (
    to_integer_cents,
    from_integer_cents,
    percent,
    safe_divide,
)
from bankspark.functions.pricing import (
    banded_price,
    risk_level,
    simple_interest,
    tier_discount_code,
)
from bankspark.functions.text import collation_key, payment_code, zero_pad
from bankspark.model.schemas import MONEY, RATE, TOTAL
from tests.support import make_df

MAX_AMOUNT = Decimal("9999999999999999.99")


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema: str, rows: list[tuple]) -> list:
        return [
            row[0] for row in make_df(spark, schema, rows).select(expression).collect()
        ]

    return evaluate_expression


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def test_safe_divide_is_exact_and_rounds_half_away_from_zero(evaluate):
    rng = random.Random(0)
    rows = [
        (
            Decimal(rng.randint(-999, 999)).scaleb(-2),
            rng.choice([-8, -2, 2, 3, 4, 7, 200]),
        )
        for _ in range(300)
    ]
    just_below_half_a_cent = (Decimal("500000000000.00"), 10**14 + 1)
    rows += [just_below_half_a_cent, (MAX_AMOUNT * 1000, 7)]
    actual = evaluate(
        safe_divide("amount", "n", TOTAL), f"amount {TOTAL}, n bigint", rows
    )
    assert actual == [round_to_cents(Fraction(amount) / n) for amount, n in rows]


def test_percent_returns_null_for_zero_denominator(evaluate):
    actual = evaluate(
        percent("part", "whole"),
        "part bigint, whole bigint",
        [(1, 0), (1, 800), (2, 3), (5, 5)],
    )
    assert actual == [None, Decimal("0.13"), Decimal("66.67"), 100]


def test_integer_cents_round_trip(evaluate):
    amounts = [MAX_AMOUNT, -MAX_AMOUNT, Decimal("0.01"), Decimal("0.00")]
    assert (
        evaluate(
            from_integer_cents(to_integer_cents("amount")),
            f"amount {MONEY}",
            list(zip(amounts)),
        )
        == amounts
    )


def test_simple_interest(evaluate):
    rows = [(Decimal(1_000_000), Decimal("0.12"), days) for days in (73, 0, -5, None)]
    rows.append((Decimal("123456789012345.67"), Decimal("0.123457"), 1234))
    actual = evaluate(
        simple_interest("principal", "rate", "days"),
        f"principal {MONEY}, rate {RATE}, days int",
        rows,
    )
    assert actual == [
        24_000,
        0,
        0,
        0,
        round_to_cents(Fraction(rows[-1][0]) * Fraction(rows[-1][1]) * 1234 / 365),
    ]


def test_banded_price(evaluate):
    rows = [
        (Decimal(100_000), Decimal("0.05"), Decimal("0.02")),
        (Decimal("-0.10"), Decimal("0.05"), Decimal(0)),
    ]
    actual = evaluate(
        banded_price("amount", "band", "discount"),
        f"amount {MONEY}, band {RATE}, discount {RATE}",
        rows,
    )
    assert actual == [103_000, Decimal("-0.11")]


def test_risk_level_thresholds_are_inclusive(evaluate):
    actual = evaluate(
        risk_level("share"), "share double", [(30.0,), (29.99,), (15.0,), (14.99,)]
    )
    assert actual == ["high", "medium", "medium", "low"]


def test_tier_discounts(evaluate):
    expected = {
        ("vip", 7, "classic"): "d08",
        ("vip", 2, "payroll"): "d04",
        ("vip", 1, "classic"): "d01",
        ("standard", 7, "classic"): "d10",
        ("standard", 9, "classic"): "d08",
        ("standard", 3, "payroll"): "d03",
        ("standard", 2, "payroll"): "d07",
        ("standard", 2, "classic"): "d02",
        ("standard", 0, "virtual"): "d01",
    }
    code = tier_discount_code("holder", "level", "product")
    assert evaluate(
        code, "holder string, level int, product string", list(expected)
    ) == list(expected.values())


def test_collation_ignores_case_accents_and_trailing_spaces_only(evaluate):
    texts = ["Peña", "PEÑA  ", "pena", " pena", "Nguyễn", "ΆΛΦΑ", None]
    keys = evaluate(collation_key("text"), "text string", list(zip(texts)))
    assert keys == ["pena", "pena", "pena", " pena", "nguyen", "αλφα", None]


def test_collation_keeps_vowel_signs(evaluate):
    assert evaluate(collation_key("text"), "text string", [("कमल",), ("कमला",)]) == [
        "कमल",
        "कमला",
    ]


def test_zero_pad_does_not_truncate(evaluate):
    assert evaluate(zero_pad(col("n"), 3), "n bigint", [(1,), (10,), (1000,)]) == [
        "001",
        "010",
        "1000",
    ]


def test_payment_codes_differ_by_request_and_attempt(evaluate):
    rows = [
        (request, attempt)
        for request in (0, 1, 9, -1, 2**63 - 1, -(2**63))
        for attempt in (0, 1)
    ]
    codes = evaluate(
        payment_code("request", "attempt"), "request bigint, attempt int", rows
    )
    assert len(set(codes)) == len(rows)
    assert all(re.fullmatch("PAY-[1-9]{36}", code) for code in codes)


def test_date_arithmetic_and_ranges():
    assert add_months(date(2024, 2, 29), 36) == date(2027, 2, 28)
    assert add_months(date(2025, 1, 31), -2) == date(2024, 11, 30)
    assert date_range(date(2025, 6, 16), date(2025, 6, 29), step=7) == [
        date(2025, 6, 16),
        date(2025, 6, 23),
    ]
    assert month_range(date(2024, 12, 31), date(2025, 1, 2)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_range(date(2025, 1, 2), date(2025, 1, 1))


def test_running_fold_returns_all_states_for_short_and_long_arrays(evaluate):
    lengths = [1, 15, 16, 17, 32, 100_000]
    running_sums = running_fold(
        sequence(lit(1), "n"), lit(7).cast("bigint"), lambda acc, x: acc + x
    )
    expected = [list(accumulate(range(1, length + 1), initial=7)) for length in lengths]
    assert evaluate(running_sums, "n bigint", list(zip(lengths))) == expected
