"""Batch jobs whose results match processing each request sequentially in ``request_id`` order.

A rejected request gets a rejection reason and makes no changes; with ``strict`` it fails the whole job.
"""

from bankspark.plans.requests.accounts import (
    close_accounts,
    restricted_account_deletes,
    screen_new_accounts,
    screen_new_cards,
)
from bankspark.plans.requests.customers import (
    cascade_rekey,
    delete_customers,
    onboard_customers,
    screen_customer_deletions,
)
from bankspark.plans.requests.fees import (
    apply_fixed_discounts,
    fee_quotes,
    issue_fees_with_dated_discount,
    issue_fees_with_tier_discount,
)
from bankspark.plans.requests.payments import (
    last_reference_number,
    next_payment_references,
    process_payments,
    record_cash_payments,
)
from bankspark.plans.requests.queue import run_request_queue

__all__ = [
    "apply_fixed_discounts",
    "cascade_rekey",
    "close_accounts",
    "delete_customers",
    "fee_quotes",
    "issue_fees_with_dated_discount",
    "issue_fees_with_tier_discount",
    "last_reference_number",
    "next_payment_references",
    "onboard_customers",
    "process_payments",
    "record_cash_payments",
    "restricted_account_deletes",
    "run_request_queue",
    "screen_customer_deletions",
    "screen_new_accounts",
    "screen_new_cards",
]
