"""Declared schemas of the twelve tables. The first column of each is its primary key.

Snapshots have one row per key. Feeds use at-least-once delivery, so they may contain exact
duplicate rows. A feed's ids reflect the order in which the bank ingested its rows.
"""

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
RATE = "decimal(9,6)"
PERCENT = "decimal(5,2)"
TIME = "timestamp_ntz"

FEEDS = ("payments", "card_movements", "transfers", "row_changes", "requests")

# The event-time column of each feed.
FEED_TIMESTAMP_COLUMNS = {
    "payments": "paid_at",
    "card_movements": "ts",
    "transfers": "ts",
    "row_changes": "changed_at",
    "requests": "requested_at",
}

COLUMNS: dict[str, dict[str, str]] = {
    "lookups": {
        "code": "string",
        "kind": "string",
        "title": "string",
        "rate": RATE,
        "fixed_amount": MONEY,
        "min_amount": MONEY,
        "max_amount": MONEY,
        "branch_code": "string",
        "active": "boolean",
    },
    "customers": {
        "customer_id": "bigint",
        "full_name": "string",
        "document_no": "string",
        "email": "string",
        "phone": "string",
        "customer_type": "string",
        "branch_code": "string",
        "registered_on": "date",
    },
    "accounts": {
        "account_id": "bigint",
        "customer_id": "bigint",
        "account_number": "string",
        "account_type": "string",
        "balance": MONEY,
        "status": "string",
        "opened_at": TIME,
        "closed_at": TIME,
    },
    "cards": {
        "card_id": "bigint",
        "customer_id": "bigint",
        "account_id": "bigint",
        "second_account_id": "bigint",
        "card_number": "string",
        "card_type": "string",
        "category": "string",
        "brand": "string",
        "card_level": "int",
        "status": "string",
        "opening_amount": MONEY,
        "balance": MONEY,
        "credit_limit": MONEY,
        "currency": "string",
        "branch_code": "string",
        "issued_at": TIME,
        "expires_on": "date",
        "pin_set_on": "date",
        "discount_periods": "array<struct<discount_code:string,valid_from:date,valid_to:date>>",
        "interest_charges": f"array<struct<charged_on:date,amount:{MONEY}>>",
    },
    "fees": {
        "fee_id": "bigint",
        "card_id": "bigint",
        "customer_id": "bigint",
        "fee_type": "string",
        "base_amount": MONEY,
        "total_amount": MONEY,
        "installment_count": "int",
        "discount_code": "string",
        "band_code": "string",
        "created_at": TIME,
        "due_on": "date",
        "status": "string",
        "active": "boolean",
        "applied_discounts": f"array<struct<discount_code:string,amount:{MONEY},applied_at:{TIME}>>",
    },
    "fee_bills": {
        "bill_id": "bigint",
        "fee_id": "bigint",
        "billed_amount": MONEY,
        "amount_due": MONEY,
        "amount_paid": MONEY,
        "cutoff_on": "date",
        "due_on": "date",
        "status": "string",
    },
    "loans": {
        "loan_id": "bigint",
        "account_id": "bigint",
        "principal": MONEY,
        "rate": RATE,
        "term_months": "int",
        "disbursed_at": TIME,
        "remaining": MONEY,
        "status": "string",
        "installments": (
            f"array<struct<installment_no:int,due_on:date,amount:{MONEY},status:string,paid_on:date>>"
        ),
    },
    "payments": {
        "payment_id": "bigint",
        "customer_id": "bigint",
        "account_id": "bigint",
        "fee_id": "bigint",
        "payment_type": "string",
        "amount": MONEY,
        "paid_at": TIME,
        "status": "string",
        "pay_method": "string",
        "reference": "string",
        "employee_code": "string",
        "alerts": f"array<{TIME}>",
    },
    "card_movements": {
        "movement_id": "bigint",
        "card_id": "bigint",
        "kind": "string",
        "amount": MONEY,
        "ts": TIME,
        "installments": (
            f"array<struct<due_on:date,amount:{MONEY},status:string,"
            f"receipts:array<struct<paid_on:date,amount:{MONEY}>>>>"
        ),
    },
    "transfers": {
        "transfer_id": "bigint",
        "source_account_id": "bigint",
        "target_account_id": "bigint",
        "amount": MONEY,
        "charge": MONEY,
        "ts": TIME,
        "reference": "string",
        "description": "string",
    },
    "row_changes": {
        "change_id": "bigint",
        "entity": "string",
        "changed_at": TIME,
        "account_id": "bigint",
        "card_id": "bigint",
        "fee_id": "bigint",
        "payment_id": "bigint",
        "code": "string",
        "old_status": "string",
        "new_status": "string",
        "old_amount": MONEY,
        "new_amount": MONEY,
        "old_rate": RATE,
        "new_rate": RATE,
        "old_closed_at": TIME,
        "new_closed_at": TIME,
        "remark": "string",
    },
    "requests": {
        "request_id": "bigint",
        "request_type": "string",
        "requested_at": TIME,
        "customer_id": "bigint",
        "new_customer_id": "bigint",
        "account_id": "bigint",
        "card_id": "bigint",
        "fee_id": "bigint",
        "amount": MONEY,
        "due_on": "date",
        "account_type": "string",
        "card_type": "string",
        "status": "string",
        "pay_method": "string",
        "employee_code": "string",
        "account_number": "string",
        "reference": "string",
        "full_name": "string",
        "email": "string",
        "document_no": "string",
        "description": "string",
    },
}


def get_primary_key(table: str) -> str:
    """Return the name of a table's primary key column."""
    return next(iter(COLUMNS[table]))


def get_schema(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table].items()
    )
