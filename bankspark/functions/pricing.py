"""Pricing, interest and risk formulas. Rates are fractions, so 0.05 means 5%."""

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from bankspark.functions.columns import ColumnOrName, to_column, first_matching_label
from bankspark.functions.money import zero_if_null, safe_divide, round_to_cents

DAYS_PER_YEAR = 365

# Minimum percentage of loan installments in arrears for each risk level.
HIGH_RISK_THRESHOLD = 30
MEDIUM_RISK_THRESHOLD = 15


@dataclass(frozen=True)
class DiscountTier:
    """A discount code and its card eligibility criteria. A criterion set to None matches any value."""

    discount_code: str
    customer_type: str | None = None
    from_level: int | None = None
    level: int | None = None
    card_type: str | None = None


# Maintenance fee discount tiers. The first matching tier applies; cards with no match get the basic discount.
DISCOUNT_TIERS = (
    DiscountTier("d08", customer_type="vip", from_level=4),
    DiscountTier("d04", customer_type="vip", from_level=2),
    DiscountTier("d10", level=7),
    DiscountTier("d08", from_level=4),
    DiscountTier("d03", level=3),
    DiscountTier("d04", level=2, card_type="business"),
    DiscountTier("d07", level=2, card_type="payroll"),
    DiscountTier("d05", level=2, card_type="virtual"),
    DiscountTier("d02", level=2),
)
BASIC_DISCOUNT = "d01"


def rate_literal(rate: Decimal | str) -> Column:
    """Convert a rate parameter to an exact decimal literal with only the precision it needs."""
    return expr(f"{Decimal(str(rate)):f}BD")


def apply_discount(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Apply a discount rate to the amount and round to cents."""
    return round_to_cents(to_column(amount) * (1 - to_column(rate)))


def banded_price(
    amount: ColumnOrName, band_rate: ColumnOrName, discount_rate: ColumnOrName
) -> Column:
    """Calculate the maintenance fee as the amount plus its band's interest, minus the discount."""
    return round_to_cents(
        to_column(amount) * (1 + to_column(band_rate) - to_column(discount_rate))
    )


def simple_interest(
    principal: ColumnOrName, annual_rate: ColumnOrName, days: ColumnOrName
) -> Column:
    """Calculate simple interest, returning 0 unless ``days`` is positive."""
    days = to_column(days)
    numerator = (
        to_column(principal) * to_column(annual_rate) * days.cast("decimal(7,0)")
    )
    return zero_if_null(when(days > 0, safe_divide(numerator, lit(DAYS_PER_YEAR))))


def risk_level(arrears_percent: ColumnOrName) -> Column:
    """Classify an arrears percentage as ``high``, ``medium`` or ``low`` risk."""
    arrears = to_column(arrears_percent)
    return first_matching_label(
        high=arrears >= HIGH_RISK_THRESHOLD,
        medium=arrears >= MEDIUM_RISK_THRESHOLD,
        otherwise="low",
    )


def tier_discount_code(
    customer_type_col: str, card_level_col: str, card_type_col: str
) -> Column:
    """Return the discount code of the first tier a card qualifies for, defaulting to the basic discount."""

    def match_tier(tier: DiscountTier) -> Column:
        criteria = {
            customer_type_col: tier.customer_type,
            card_level_col: tier.level,
            card_type_col: tier.card_type,
        }
        conditions = [
            col(column) == value
            for column, value in criteria.items()
            if value is not None
        ]
        if tier.from_level is not None:
            conditions.append(col(card_level_col) >= tier.from_level)
        return when(reduce(and_, conditions), tier.discount_code)

    return coalesce(*map(match_tier, DISCOUNT_TIERS), lit(BASIC_DISCOUNT))
