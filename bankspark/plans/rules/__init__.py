"""Jobs that apply business rules to new payments, movements, transfers and row changes."""

from bankspark.plans.rules.change_feed import apply_change_feed
from bankspark.plans.rules.movements import (
    post_card_movements,
    statement_lines,
    withdrawal_velocity_blocks,
)
from bankspark.plans.rules.payments import (
    credit_fee_bills,
    log_settled_payments,
    settle_covered_fees,
)
from bankspark.plans.rules.repricing import (
    rebill_on_base_change,
    reprice_fees_on_balance_change,
    reprice_fees_on_discount_change,
    reprice_fees_on_product_change,
)
from bankspark.plans.rules.statuses import (
    audit_status_changes,
    block_cards_on_fee_change,
    cascade_account_status,
    merge_account_changes,
)

__all__ = [
    "apply_change_feed",
    "audit_status_changes",
    "block_cards_on_fee_change",
    "cascade_account_status",
    "credit_fee_bills",
    "log_settled_payments",
    "merge_account_changes",
    "post_card_movements",
    "rebill_on_base_change",
    "reprice_fees_on_balance_change",
    "reprice_fees_on_discount_change",
    "reprice_fees_on_product_change",
    "settle_covered_fees",
    "statement_lines",
    "withdrawal_velocity_blocks",
]
