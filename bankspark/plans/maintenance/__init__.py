"""Recurring maintenance jobs, their schedules, and end-of-day processing."""

from bankspark.plans.maintenance.accounts import (
    apply_investment_interest,
    block_negative_accounts,
    close_repaid_loans,
    reset_negative_accounts,
)
from bankspark.plans.maintenance.billing import (
    age_pending_payments,
    generate_monthly_bills,
    monthly_report_snapshots,
    purge_initial_history,
    reset_past_due_fees,
)
from bankspark.plans.maintenance.business_days import close_business_days
from bankspark.plans.maintenance.cards import (
    block_delinquent_cards,
    block_negative_cards,
    card_expiry_notices,
    daily_card_maintenance,
    expire_cards,
    refresh_card_dormancy,
    renew_and_expire_cards,
)
from bankspark.plans.maintenance.schedules import (
    run_daily_schedule,
    run_monthly_schedule,
)

__all__ = [
    "age_pending_payments",
    "apply_investment_interest",
    "block_delinquent_cards",
    "block_negative_accounts",
    "block_negative_cards",
    "card_expiry_notices",
    "close_business_days",
    "close_repaid_loans",
    "daily_card_maintenance",
    "expire_cards",
    "generate_monthly_bills",
    "monthly_report_snapshots",
    "purge_initial_history",
    "refresh_card_dormancy",
    "renew_and_expire_cards",
    "reset_negative_accounts",
    "reset_past_due_fees",
    "run_daily_schedule",
    "run_monthly_schedule",
]
