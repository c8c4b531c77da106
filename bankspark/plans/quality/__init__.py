"""Extract and delivery ingestion, constraint validation and id management."""

from bankspark.plans.quality.checks import (
    check_violations,
    domain_violations,
    duplicate_keys,
    null_violations,
    orphan_rows,
)
from bankspark.plans.quality.deliveries import ingest_delivery, reconcile_late_rows
from bankspark.plans.quality.ids import consolidate_customers, id_usage_audit
from bankspark.plans.quality.load import load_bank_tables
from bankspark.plans.quality.merges import merge_duplicate_customers

__all__ = [
    "check_violations",
    "consolidate_customers",
    "domain_violations",
    "duplicate_keys",
    "id_usage_audit",
    "ingest_delivery",
    "load_bank_tables",
    "merge_duplicate_customers",
    "null_violations",
    "orphan_rows",
    "reconcile_late_rows",
]
