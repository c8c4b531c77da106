"""Tests for each write job's table changes, atomicity on failure and idempotency on rerun."""

from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from bankspark.catalog import entry_points
from bankspark.model.constraints import RECORD_TABLES
from bankspark.model.schemas import COLUMNS
from bankspark.plans.quality import orphan_rows
from bankspark.sources.manifest import Manifest
from tests.support import table_to_multiset, read_published_tables


def build_update_sql(table: str, key: str, **columns: str) -> str:
    assignments = ", ".join(f"{column} = {value}" for column, value in columns.items())
    return (
        f"UPDATE {table} SET {assignments} FROM result r WHERE r.{key} = {table}.{key};"
    )


def build_reprice_sql(new_balance: str, where: str) -> str:
    return f"""
        UPDATE fees SET total_amount = round({new_balance} * (1 + b.rate - d.rate), 2)
        FROM result r JOIN cards c USING (account_id), lookups b, lookups d
        WHERE c.card_id = fees.card_id AND {where} AND b.kind = 'band' AND b.code = fees.band_code
            AND d.kind = 'discount' AND d.code = fees.discount_code AND b.rate + d.rate IS NOT NULL;"""


def build_insert_sql(table: str, outcome: str, columns: str, joins: str = "") -> str:
    return f"""
        INSERT INTO {table} BY NAME SELECT {columns}
        FROM result r JOIN (SELECT DISTINCT * FROM requests) q USING (request_id) {joins}
        WHERE outcome = '{outcome}';"""


NEW_FEE_COLUMNS = """r.fee_id, q.card_id, c.customer_id, 'periodic' AS fee_type, q.amount AS base_amount, r.discount_code,
    1 AS installment_count, requested_at AS created_at, due_on, 'pending' AS status, true AS active"""
NEW_CARD_COLUMNS = """(SELECT max(card_id) FROM cards) + row_number() OVER (ORDER BY request_id) AS card_id, r.customer_id,
    account_id, 'unassigned' AS brand, 1 AS card_level, requested_at AS issued_at, [] AS discount_periods,
    [] AS interest_charges"""
NEW_PAYMENT_COLUMNS = "r.payment_id, r.amount, requested_at AS paid_at, 'completed' AS status, [] AS alerts"

# Expected changes to the twelve tables per job, as DuckDB statements over those tables and the job's result.
EXPECTED_CHANGES_SQL = {
    "issue_fees_with_tier_discount": build_insert_sql(
        "fees",
        "issued",
        NEW_FEE_COLUMNS
        + """, q.amount AS total_amount, CASE WHEN discount_amount <= 0 THEN [] ELSE
            [{'discount_code': discount_code, 'amount': discount_amount, 'applied_at': requested_at}]
            END AS applied_discounts""",
        "JOIN cards c USING (card_id)",
    ),
    "issue_fees_with_dated_discount": build_insert_sql(
        "fees",
        "issued",
        f"{NEW_FEE_COLUMNS}, r.total_amount, [] AS applied_discounts",
        "JOIN cards c USING (card_id)",
    ),
    "apply_fixed_discounts": """
        UPDATE fees SET applied_discounts = applied_discounts || entries
        FROM (
            SELECT fee_id, list({'discount_code': 'd01', 'amount': discount_amount, 'applied_at': requested_at}
                ORDER BY request_id) AS entries
            FROM result JOIN (SELECT DISTINCT * FROM requests) USING (request_id)
            WHERE outcome IN ('applied', 'waived') GROUP BY 1
        ) r WHERE r.fee_id = fees.fee_id""",
    "process_payments": build_insert_sql(
        "row_changes",
        "recorded",
        """payment_id - (SELECT max(payment_id) FROM payments) + (SELECT max(change_id) FROM row_changes) AS change_id,
        'payment' AS entity, requested_at AS changed_at, payment_id, 'initial' AS old_status,
        'completed' AS new_status""",
    )
    + build_insert_sql(
        "payments",
        "recorded",
        f"""{NEW_PAYMENT_COLUMNS}, f.customer_id, coalesce(c.account_id, -1) AS account_id, r.fee_id, 'fee' AS payment_type,
        pay_method, reference, employee_code""",
        "JOIN fees f ON f.fee_id = r.fee_id LEFT JOIN cards c ON c.card_id = f.card_id",
    )
    + "UPDATE fees SET status = 'paid' WHERE fee_id IN (SELECT fee_id FROM result WHERE status_before = 'pending')",
    "record_cash_payments": build_insert_sql(
        "payments",
        "recorded",
        f"{NEW_PAYMENT_COLUMNS}, r.customer_id, account_id, r.reference, 'cash' AS payment_type, 'cash' AS pay_method",
    ),
    "onboard_customers": build_insert_sql(
        "customers",
        "onboarded",
        """r.customer_id, full_name, document_no, email, '' AS phone, 'standard' AS customer_type,
        requested_at::DATE AS registered_on""",
    )
    + build_insert_sql(
        "cards",
        "onboarded",
        f"""{NEW_CARD_COLUMNS}, card_token AS card_number, card_type, 'credit' AS category, 'active' AS status,
        0 AS opening_amount, 0 AS balance, amount AS credit_limit, due_on AS expires_on""",
    ),
    "screen_new_accounts": build_insert_sql(
        "accounts",
        "opened",
        "r.* EXCLUDE (request_id, outcome), r.account_id::VARCHAR AS account_number",
    ),
    "screen_new_cards": build_insert_sql(
        "cards",
        "accepted",
        f"""{NEW_CARD_COLUMNS}, coalesce(card_type, 'classic') AS card_type, 'debit' AS category,
        coalesce(status, 'active') AS status, coalesce(amount, 0) AS opening_amount, coalesce(amount, 0) AS balance,
        coalesce(due_on, requested_at + INTERVAL 3 YEARS)::DATE AS expires_on""",
    )
    + "UPDATE cards SET card_number = card_id WHERE card_number IS NULL",
    "close_accounts": build_update_sql(
        "accounts", "account_id", status="'closed'", balance="0"
    )
    + build_update_sql("cards", "account_id", status="'closed'")
    + build_reprice_sql("0", "old_balance != 0"),
    "delete_customers": "".join(
        f"DELETE FROM {table} WHERE {next(iter(columns))} IN (SELECT row_id FROM result WHERE table_name = '{table}');"
        for table, columns in COLUMNS.items()
        if table != "lookups"
    )
    + """UPDATE cards SET second_account_id = NULL
        WHERE second_account_id IN (SELECT row_id FROM result WHERE table_name = 'accounts')""",
    "cascade_rekey": "".join(
        f"""UPDATE {table} SET customer_id = new_customer_id
        FROM result WHERE table_name = '{table}' AND row_id = {table[:-1]}_id;"""
        for table in ("customers", "accounts", "cards", "fees", "payments")
    ),
    "merge_duplicate_customers": "DELETE FROM customers WHERE customer_id IN (SELECT old_customer_id FROM result);"
    + "".join(
        f"""UPDATE {table} SET customer_id = survivor_id
        FROM result WHERE table_name = '{table}' AND row_id = {table[:-1]}_id;"""
        for table in ("accounts", "cards", "fees", "payments")
    ),
    "apply_change_feed": """
        UPDATE cards SET status = r.status FROM result r WHERE table_name = 'cards' AND row_id = card_id;
        UPDATE fees SET status = r.status, base_amount = r.base_amount, total_amount = r.total_amount
        FROM result r WHERE table_name = 'fees' AND row_id = fee_id""",
    "post_card_movements": """
        UPDATE cards SET balance = closing
        FROM (SELECT card_id, arg_max(balance_after, movement_id) AS closing FROM result GROUP BY 1) r
        WHERE r.card_id = cards.card_id""",
    "withdrawal_velocity_blocks": build_update_sql(
        "cards", "card_id", status="'blocked'"
    ),
    "statement_lines": "",
    "settle_covered_fees": build_update_sql("fees", "fee_id", status="'paid'"),
    "credit_fee_bills": build_update_sql(
        "fee_bills", "bill_id", amount_paid="r.amount_paid", status="'paid'"
    ),
    "log_settled_payments": "",
    "audit_status_changes": "",
    "merge_account_changes": build_update_sql(
        "accounts",
        "account_id",
        status="r.status",
        balance="r.balance",
        closed_at="r.closed_at",
    ),
    "cascade_account_status": build_update_sql("cards", "card_id", status="new_status"),
    "block_cards_on_fee_change": build_update_sql(
        "cards", "card_id", status="'blocked'"
    )
    + """UPDATE fees SET status = latest
        FROM (SELECT fee_id, arg_max(new_status, change_id) AS latest FROM row_changes
            WHERE entity = 'fee' AND new_status IS NOT NULL GROUP BY 1) r
        WHERE r.fee_id = fees.fee_id""",
    "reprice_fees_on_balance_change": build_update_sql(
        "fees", "fee_id", total_amount="new_total"
    ),
    "reprice_fees_on_discount_change": build_update_sql(
        "fees", "fee_id", total_amount="new_total"
    ),
    "reprice_fees_on_product_change": build_update_sql(
        "fees", "fee_id", total_amount="new_total"
    ),
    "rebill_on_base_change": build_update_sql(
        "fee_bills", "bill_id", billed_amount="new_billed"
    ),
    "apply_investment_interest": build_update_sql(
        "accounts", "account_id", balance="new_balance"
    )
    + build_reprice_sql("new_balance::DECIMAL(24, 2)", "old_balance != new_balance"),
    "reset_negative_accounts": build_update_sql(
        "accounts", "account_id", status="'blocked'", balance="0"
    )
    + build_update_sql("cards", "account_id", status="'blocked'")
    + build_reprice_sql("0", "true"),
    "block_negative_accounts": build_update_sql(
        "accounts", "account_id", status="new_status"
    ),
    "close_repaid_loans": build_update_sql("loans", "loan_id", status="new_status"),
    "generate_monthly_bills": "INSERT INTO fee_bills BY NAME FROM result",
    "reset_past_due_fees": build_update_sql("fees", "fee_id", status="new_status"),
    "age_pending_payments": build_update_sql(
        "payments", "payment_id", status="new_status"
    ),
    "purge_initial_history": """
        DELETE FROM row_changes WHERE entity = 'payment' AND change_id NOT IN (SELECT change_id FROM result)""",
    "monthly_report_snapshots": "",
    "daily_card_maintenance": build_update_sql("cards", "card_id", status="new_status"),
    "block_delinquent_cards": build_update_sql("cards", "card_id", status="new_status"),
    "block_negative_cards": build_update_sql("cards", "card_id", status="new_status"),
    "expire_cards": build_update_sql("cards", "card_id", status="new_status"),
    "renew_and_expire_cards": build_update_sql(
        "cards", "card_id", status="new_status", expires_on="new_expires_on"
    ),
    "refresh_card_dormancy": build_update_sql("cards", "card_id", status="new_status"),
    "card_expiry_notices": "",
}


def build_refused_requests_sql(
    request_type: str, accepted_outcomes: str
) -> dict[str, str]:
    sql = f"SELECT request_id, '{request_type}', outcome FROM result WHERE outcome NOT IN ({accepted_outcomes})"
    return {"refused_requests": sql}


# Queries for the expected contents of the additional tables each job must write.
SIDE_TABLE_SQL = {
    "issue_fees_with_tier_discount": build_refused_requests_sql("tier_fee", "'issued'"),
    "issue_fees_with_dated_discount": build_refused_requests_sql(
        "dated_fee", "'issued'"
    ),
    "apply_fixed_discounts": build_refused_requests_sql(
        "fixed_discount", "'applied', 'waived'"
    ),
    "process_payments": build_refused_requests_sql("fee_payment", "'recorded'"),
    "record_cash_payments": build_refused_requests_sql("cash_payment", "'recorded'"),
    "onboard_customers": build_refused_requests_sql("onboard", "'onboarded'"),
    "screen_new_accounts": build_refused_requests_sql("open_account", "'opened'"),
    "screen_new_cards": build_refused_requests_sql("new_card", "'accepted'"),
    "close_accounts": {"refused_requests": """
            SELECT DISTINCT request_id, request_type, IF(account_number IS NULL, 'missing_value', 'unknown_account')
            FROM requests q ANTI JOIN accounts a ON rtrim(a.account_number, ' ') = rtrim(q.account_number, ' ')
            WHERE request_type = 'close_account'"""},
    "post_card_movements": {
        "refused_movements": """
            SELECT movement_id, card_id, outcome FROM result WHERE outcome NOT IN ('posted', 'ignored')"""
    },
    "statement_lines": {
        "statement_lines": "FROM result",
        "unmatched_transfers": """
            SELECT DISTINCT transfer_id, source_account_id FROM transfers ANTI JOIN result USING (transfer_id)""",
    },
    "log_settled_payments": {
        "settlement_log": "SELECT * EXCLUDE (outcome) FROM result WHERE outcome = 'logged'",
        "unlogged_settlements": "SELECT change_id, payment_id, outcome FROM result WHERE outcome != 'logged'",
    },
    "audit_status_changes": {"audit_log": "FROM result"},
    "merge_account_changes": {
        "unmatched_account_changes": """
            SELECT DISTINCT change_id, account_id, COLUMNS('^(old|new)_(status|amount|closed_at)$')
            FROM row_changes ANTI JOIN accounts USING (account_id) WHERE entity = 'account'""",
        "refused_changes": """
            SELECT DISTINCT change_id, 'null_balance' FROM row_changes SEMI JOIN accounts USING (account_id)
            WHERE entity = 'account' AND old_amount IS NOT NULL AND new_amount IS NULL""",
    },
    "block_cards_on_fee_change": {
        "refused_changes": """
            SELECT DISTINCT change_id, 'null_status' FROM row_changes WHERE entity = 'fee' AND new_status IS NULL"""
    },
    "monthly_report_snapshots": {
        "fee_total_report": "SELECT DISTINCT snapshot_on, bank_fee_total FROM result",
        "pending_fee_report": "SELECT snapshot_on, customer_id, pending_total FROM result WHERE pending_total NOT NULL",
        "customer_payment_report": """
            SELECT snapshot_on, customer_id, payment_total FROM result WHERE payment_total NOT NULL""",
    },
    "daily_card_maintenance": {
        "pin_worklist": "SELECT card_id, customer_id FROM cards WHERE pin_set_on IS NULL"
    },
    "card_expiry_notices": {"card_notices": "FROM result"},
}


def run_with_failure_and_rerun(spark, source: str, target: Path, name: str):
    job = entry_points()[name]
    # A file at the manifest directory path makes the job fail at commit, after all data has been written.
    blocking_file = target / "_manifests"
    blocking_file.touch()
    with pytest.raises(Py4JJavaError, match="_manifests"):
        job(spark, source, str(target))
    blocking_file.unlink()
    assert Manifest.published(spark, str(target)) is None

    result = job(spark, source, str(target)).toArrow()
    after_run = read_published_tables(spark, target)
    job(spark, source, str(target))
    return result, after_run, read_published_tables(spark, target)


@pytest.mark.parametrize("name", EXPECTED_CHANGES_SQL)
def test_job_applies_changes_exactly_once(
    spark, in_parallel, unruly, tmp_path_factory, name
):
    result, after_run, after_rerun = in_parallel(
        lambda name: run_with_failure_and_rerun(
            spark, unruly, tmp_path_factory.mktemp(name), name
        )
    )
    expected_db = duckdb.connect()
    expected_db.register("result", result)
    for table in COLUMNS:
        expected_db.execute(f"CREATE TABLE {table} AS FROM '{unruly}/{table}.parquet'")
    if EXPECTED_CHANGES_SQL[name]:
        expected_db.execute(EXPECTED_CHANGES_SQL[name])

    for table, sql in {
        **{table: f"FROM {table}" for table in COLUMNS},
        **SIDE_TABLE_SQL.get(name, {}),
    }.items():
        assert after_run[table] == table_to_multiset(
            expected_db.sql(sql).to_arrow_table()
        ), table
    assert after_rerun == after_run


def test_insert_and_delete_jobs_preserve_key_uniqueness_and_referential_integrity(
    spark, tiny, target
):
    jobs = """load_bank_tables screen_new_accounts onboard_customers issue_fees_with_tier_discount process_payments
        cascade_rekey generate_monthly_bills delete_customers record_cash_payments screen_new_cards"""
    for name in jobs.split():
        entry_points()[name](spark, tiny, target)

    tables = read_published_tables(spark, target)
    for table in RECORD_TABLES:
        assert len({row[0] for row in tables[table]}) == tables[table].total(), table
    assert orphan_rows(spark, target).filter("endswith(column_name, '_id')").isEmpty()
