"""Read-only reports. ``source`` is a directory of extracts or a warehouse."""

from bankspark.plans.reports.accounts import (
    account_activity,
    monthly_account_statements,
)
from bankspark.plans.reports.cards import (
    active_card_directory,
    card_fee_summary,
    card_fees_by_due_date,
    card_pricing_profile,
    card_validity_report,
    past_due_cards_report,
)
from bankspark.plans.reports.credit import (
    accrued_loan_interest,
    customer_credit_exposure,
    customer_risk_level,
    installment_payments_by_card_type,
    interest_by_card_type,
    interest_per_customer,
    pending_credit_by_customer,
)
from bankspark.plans.reports.customers import (
    customer_base_by_type,
    customer_card_holdings,
    customer_fee_balance,
    customer_financial_summary,
    customer_payment_activity,
    customer_payment_ranking,
    customers_with_recent_debt,
    leaderboards,
)
from bankspark.plans.reports.discounts import (
    discounts_by_customer_and_category,
    fee_discount_detail,
    latest_applied_discounts,
    latest_fees_with_discounts,
    tariff_usage_audit,
    yearly_discount_report,
)
from bankspark.plans.reports.fees import (
    cards_with_fees,
    current_month_billing_detail,
    discounted_fee_amounts,
    fee_collection_status,
    fee_price_detail,
    fee_revenue_by_card_type,
    fee_totals_by_month,
    fees_of_customers_with_pending_payments,
    fees_without_interest_band,
    latest_fees,
    overdue_fees_by_branch,
)
from bankspark.plans.reports.history import (
    card_status_periods,
    current_status_names,
    payment_history_by_quarter,
    payment_status_timeline,
    reconcile_payment_history,
)
from bankspark.plans.reports.payments import (
    completed_payments_by_card_type,
    customer_payment_breakdowns,
    delinquency_by_card_type,
    monthly_payment_income,
    payment_review_lists,
    payment_summary_by_card_type,
    payments_by_branch_and_currency,
    payments_by_customer_branch_method,
    payments_by_method_and_status,
)
from bankspark.plans.reports.receivables import (
    bill_payment_allocation,
    double_billed_periods,
    fee_aging_report,
    loan_roll_rates,
    loan_vintage_arrears,
)
from bankspark.plans.reports.utilization import card_credit_utilization

__all__ = [
    "account_activity",
    "accrued_loan_interest",
    "active_card_directory",
    "bill_payment_allocation",
    "card_credit_utilization",
    "card_fee_summary",
    "card_fees_by_due_date",
    "card_pricing_profile",
    "card_status_periods",
    "card_validity_report",
    "cards_with_fees",
    "completed_payments_by_card_type",
    "current_month_billing_detail",
    "current_status_names",
    "customer_base_by_type",
    "customer_card_holdings",
    "customer_credit_exposure",
    "customer_fee_balance",
    "customer_financial_summary",
    "customer_payment_activity",
    "customer_payment_breakdowns",
    "customer_payment_ranking",
    "customer_risk_level",
    "customers_with_recent_debt",
    "delinquency_by_card_type",
    "discounted_fee_amounts",
    "discounts_by_customer_and_category",
    "double_billed_periods",
    "fee_aging_report",
    "fee_collection_status",
    "fee_discount_detail",
    "fee_price_detail",
    "fee_revenue_by_card_type",
    "fee_totals_by_month",
    "fees_of_customers_with_pending_payments",
    "fees_without_interest_band",
    "installment_payments_by_card_type",
    "interest_by_card_type",
    "interest_per_customer",
    "latest_applied_discounts",
    "latest_fees",
    "latest_fees_with_discounts",
    "leaderboards",
    "loan_roll_rates",
    "loan_vintage_arrears",
    "monthly_account_statements",
    "monthly_payment_income",
    "overdue_fees_by_branch",
    "past_due_cards_report",
    "payment_history_by_quarter",
    "payment_review_lists",
    "payment_status_timeline",
    "payment_summary_by_card_type",
    "payments_by_branch_and_currency",
    "payments_by_customer_branch_method",
    "payments_by_method_and_status",
    "pending_credit_by_customer",
    "reconcile_payment_history",
    "tariff_usage_audit",
    "yearly_discount_report",
]
