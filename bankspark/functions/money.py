"""Exact decimal arithmetic for monetary amounts. Half cents always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, expr, lit, nullif, when

from bankspark.functions.columns import ColumnOrName, to_column
from bankspark.model.schemas import MONEY, PERCENT, TOTAL


def round_to_cents(amount: ColumnOrName, data_type: str = MONEY) -> Column:
    """Round the amount to the nearest cent."""
    return F.round(amount, 2).cast(data_type)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching ``where``, returning null if there are none."""
    return F.sum(amount if where is None else when(where, to_column(amount))).cast(
        TOTAL
    )


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts in rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(total(amount, where))


def array_sum(amounts: Column) -> Column:
    """Sum an array of amounts within a row. Nulls are skipped, and an empty array sums to 0."""
    return aggregate(
        amounts,
        lit(0).cast(TOTAL),
        lambda acc, amount: (acc + zero_if_null(amount)).cast(TOTAL),
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def coalesce_counts(*columns: str) -> list[Column]:
    """Fill null counts from an outer join with 0, preserving the column names."""
    return [zero_if_null(column).alias(column) for column in columns]


def coalesce_totals(*columns: str) -> list[Column]:
    """Fill null sums from an outer join with 0 and cast to ``TOTAL``, preserving the column names."""
    return [zero_if_null(column).cast(TOTAL).alias(column) for column in columns]


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, data_type: str = MONEY
) -> Column:
    """Divide and round exactly to two decimal places, returning null if the divisor is 0.

    Spark's decimal division rounds the quotient to a limited scale, so rounding again to cents can wrongly
    round up a value just below half a cent. Subtracting the remainder first avoids this double rounding.
    """
    dividend = to_column(dividend)
    divisor = nullif(to_column(divisor), lit(0))
    scaled_cent = F.abs(divisor) * expr("0.01")
    adjusted_dividend = dividend + when(dividend < 0, -scaled_cent).otherwise(
        scaled_cent
    ) * expr("0.5")
    return ((adjusted_dividend - adjusted_dividend % scaled_cent) / divisor).cast(
        data_type
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if the denominator is 0."""
    return safe_divide(to_column(numerator) * 100, denominator, PERCENT)


def to_integer_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. Every ``MONEY`` value fits in a bigint."""
    return (to_column(amount) * 100).cast("bigint")


def from_integer_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a ``MONEY`` amount."""
    return (to_column(cents) * expr("0.01")).cast(MONEY)
