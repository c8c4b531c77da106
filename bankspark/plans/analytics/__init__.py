"""Graph analytics, approximate aggregates and models over the bank's tables."""

from bankspark.plans.analytics.anomalies import unusual_movement_scores
from bankspark.plans.analytics.forecast import fee_income_forecast
from bankspark.plans.analytics.networks import (
    duplicate_customer_groups,
    transfer_networks,
)
from bankspark.plans.analytics.overdue import fee_overdue_model
from bankspark.plans.analytics.segments import card_usage_segments
from bankspark.plans.analytics.sketches import (
    approx_active_cards_by_month,
    approx_movement_amount_quantiles,
)

__all__ = [
    "approx_active_cards_by_month",
    "approx_movement_amount_quantiles",
    "card_usage_segments",
    "duplicate_customer_groups",
    "fee_income_forecast",
    "fee_overdue_model",
    "transfer_networks",
    "unusual_movement_scores",
]
