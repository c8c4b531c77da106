from datetime import date, datetime
from decimal import Decimal

from bankspark.plans.reports import card_credit_utilization


def make_purchase(
    card_id: int, purchase_date: date, amount: int, *receipts: tuple[date, int]
) -> dict:
    installment = {
        "amount": amount,
        "receipts": [
            {"paid_on": paid_on, "amount": amount_paid}
            for paid_on, amount_paid in receipts
        ],
    }
    return {
        "card_id": card_id,
        "ts": datetime.combine(purchase_date, datetime.max.time()),
        "installments": [installment],
    }


def test_debt_carries_forward_through_inactive_months_and_is_floored_per_installment(
    spark, extracts
):
    january, february, march, april = (date(2024, month, 1) for month in (1, 2, 3, 4))
    overpaid_then_reversed = (date(2024, 4, 16), -90), (date(2024, 1, 11), 120)
    source = extracts(
        cards=[{"category": "credit", "credit_limit": limit} for limit in (100, -1)]
        + [{}],
        card_movements=[
            make_purchase(1, date(2023, 1, 1), 80),
            make_purchase(1, january, 60, *overpaid_then_reversed),
            make_purchase(2, date(2024, 2, 29), 29, (march, 29)),
            make_purchase(2, date(2024, 5, 1), 5),
            make_purchase(3, january, 5),
        ],
    )
    utilization_df = card_credit_utilization(
        spark, source, first_month=january, last_month=april
    )
    assert sorted(utilization_df.collect()) == [
        (1, january, 80, 140, Decimal("99.35"), 10, 0.8),
        (1, february, 80, 80, 80, 0, 0.8),
        (1, march, 80, 80, 80, 0, 0.8),
        (1, april, 110, 110, 95, 15, 1.1),
        (2, february, 29, 29, 1, 29, None),
    ]
