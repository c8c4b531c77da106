"""Defaults and integrity constraints of the banking model.

Parquet enforces none of these. The loader, the data-quality checks and the cascading jobs all
read them from here. Conditions and defaults are row-level Spark SQL expressions.
"""

from bankspark.model.schemas import COLUMNS

# Business record tables in dependency order, parents before children.
DEPENDENCY_LEVELS = (
    ("customers",),
    ("accounts",),
    ("cards", "loans", "transfers"),
    ("fees", "card_movements"),
    ("fee_bills", "payments"),
)
RECORD_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

# Maps each foreign key column to the table it references.
PARENT_TABLES = {
    "customer_id": "customers",
    "account_id": "accounts",
    "second_account_id": "accounts",
    "source_account_id": "accounts",
    "target_account_id": "accounts",
    "card_id": "cards",
    "fee_id": "fees",
}

# Feeds subject to cascading deletes. A request that references a missing row is rejected instead.
REFERENCING_FEEDS = ("payments", "card_movements", "transfers", "row_changes")

# These foreign keys are ON DELETE SET NULL; all others are ON DELETE CASCADE.
SET_NULL_ON_DELETE = ("second_account_id",)

# Maps each kind in ``lookups`` to the column that holds its codes.
CODE_COLUMNS = {
    "card_type": "card_type",
    "discount": "discount_code",
    "band": "band_code",
    "branch": "branch_code",
    "employee": "employee_code",
}

REQUIRED_COLUMNS = {
    "customers": ("full_name", "registered_on"),
    "accounts": ("status", "opened_at"),
    "cards": ("status", "issued_at"),
    "fees": ("band_code", "created_at"),
    "payments": ("paid_at",),
}

# String columns that must each be unique within their table.
UNIQUE_COLUMNS = {
    "customers": ("full_name", "document_no", "email"),
    "accounts": ("account_number",),
    "cards": ("card_number",),
    "payments": ("reference",),
    "transfers": ("reference",),
}

# Each of these identifies a person, ignoring case and leading or trailing spaces.
IDENTITY_COLUMNS = ("email", "document_no")

# Unique keys of child rows nested in their parent; each condition is true when the key is unique.
UNIQUE_WITHIN_ROW = {
    "cards": {"second_account_id": "second_account_id != account_id"},
    "loans": {
        "installments": "size(array_distinct(installments.installment_no)) = size(installments)"
    },
}

# Row-level checks, keyed by the column reported on a violation. As in SQL, a null result passes.
CHECK_CONSTRAINTS = {
    "accounts": {"balance": "balance >= 0"},
    "fees": {
        "applied_discounts": "forall(applied_discounts, entry -> entry.amount BETWEEN 0 AND base_amount)",
    },
    "fee_bills": {
        "billed_amount": "billed_amount >= 0",
        "amount_due": "amount_due >= 0",
        "amount_paid": "amount_paid >= 0",
    },
    "loans": {
        "principal": "principal >= 0",
        "term_months": "term_months > 0",
        "installments": "forall(installments, entry -> entry.amount > 0 AND entry.installment_no > 0)",
    },
    "payments": {"amount": "amount > 0"},
    "transfers": {"amount": "amount > 0"},
}

DEBIT_KINDS = ("purchase", "withdrawal")
CREDIT_KINDS = ("refund", "repayment")

ALLOWED_VALUES = {
    "accounts": {
        "account_type": ("savings", "checking", "investment"),
        "status": ("active", "inactive", "blocked", "closed"),
    },
    "cards": {
        "status": ("active", "inactive", "blocked", "closed", "expired"),
        "category": ("credit", "debit"),
    },
    "fees": {"status": ("pending", "paid", "overdue")},
    "payments": {
        "status": ("completed", "rejected", "pending", "cancelled", "overdue")
    },
    "card_movements": {"kind": DEBIT_KINDS + CREDIT_KINDS},
}

# Measured in Unicode code points.
MAX_LENGTHS = {
    "customers": {"full_name": 100, "email": 100},
    "payments": {"reference": 40},
    "transfers": {"description": 120},
}

# These amounts are limited to eight digits before the decimal point.
AMOUNT_LIMIT = 100_000_000
LIMITED_AMOUNT_COLUMNS = {
    "accounts": ("balance",),
    "cards": ("balance",),
    "payments": ("amount",),
    "card_movements": ("amount",),
}

# Default values for columns that a job omits on insert. Any other omitted column is null.
DEFAULTS = {
    "customers": {"phone": "''", "customer_type": "'standard'"},
    "accounts": {"account_number": "account_id", "balance": "0", "status": "'active'"},
    "cards": {
        "card_number": "card_id",
        "card_type": "'classic'",
        "category": "'debit'",
        "brand": "'unassigned'",
        "card_level": "1",
        "status": "'active'",
        "opening_amount": "0",
        "balance": "0",
        "expires_on": "add_months(to_date(issued_at), 36)",
        "discount_periods": "array()",
        "interest_charges": "array()",
    },
    "fees": {
        "fee_type": "'periodic'",
        "installment_count": "1",
        "status": "'pending'",
        "active": "true",
        "applied_discounts": "array()",
    },
    "fee_bills": {"amount_paid": "0", "status": "'pending'"},
    "payments": {"status": "'completed'", "alerts": "array()"},
}


def get_foreign_keys(table: str) -> dict[str, str]:
    """Return a record table's foreign keys as a mapping from column to parent table."""
    _, *columns = COLUMNS[table]
    return {
        column: PARENT_TABLES[column] for column in columns if column in PARENT_TABLES
    }


def get_code_columns(table: str) -> list[str]:
    """Return the columns of a record table that reference a code in ``lookups``."""
    return [column for column in CODE_COLUMNS.values() if column in COLUMNS[table]]
