from datetime import date
from decimal import Decimal

import pytest

from bankspark.views import definitions, run_sql
from tests.support import table_to_multiset, connect_duckdb

# DuckDB reference queries for the views that do more than filter and project a report.
REFERENCE_SQL = {
    "account_cards": """
        SELECT card_id, account_id FROM cards
        UNION SELECT card_id, second_account_id FROM cards WHERE second_account_id IS NOT NULL""",
    "customers_with_cardless_accounts": """
        SELECT customer_id, full_name, account_id FROM customers LEFT JOIN accounts USING (customer_id)
        WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM cards)""",
    "pending_payment_total": "SELECT sum(amount) FROM (SELECT DISTINCT * FROM payments WHERE status = 'pending')",
    "current_month_fee_kpi": "SELECT sum(total_amount) FROM fees WHERE month(created_at) = 6",
    "fee_count_by_month": "SELECT month(created_at), count(*) FROM fees WHERE created_at IS NOT NULL GROUP BY 1",
    "fee_count_by_card_category": "SELECT category, count(*) FROM fees JOIN cards USING (card_id) GROUP BY 1",
    "inactive_customer_count": """
        SELECT count(*) FROM customers
        WHERE customer_id IN (SELECT customer_id FROM payments GROUP BY 1 HAVING max(paid_at) < '2025-04-01')""",
    "unpaid_past_due_fees": """
        SELECT fee_id, card_id, card_number FROM fees f JOIN cards USING (card_id) ANTI JOIN payments USING (fee_id)
        WHERE f.status = 'pending' AND due_on < '2025-06-30'""",
}


def count_view_rows(spark, source: str, name: str) -> int:
    query = f"SELECT * FROM {name}"
    if " FUNCTION " in definitions()[name]:
        entity = definitions()[name].partition("(")[2].split()[0]
        query = f"SELECT * FROM (SELECT {name}({entity}_id) AS figure FROM {entity}s) WHERE figure IS NOT NULL"
    return run_sql(spark.newSession(), source, query).count()


@pytest.mark.parametrize(
    "name",
    [name for name, ddl in definitions().items() if " VIEW " in ddl or "_of" in name],
)
def test_every_view_and_function_returns_rows(spark, in_parallel, small, name):
    assert in_parallel(lambda name: count_view_rows(spark, small, name)) > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_views_match_reference_sql(spark, unruly, name):
    actual = run_sql(spark, unruly, f"SELECT * FROM {name}").toArrow()
    assert table_to_multiset(actual) == table_to_multiset(
        connect_duckdb(unruly).sql(REFERENCE_SQL[name]).to_arrow_table()
    )


def test_scalar_functions_return_value_for_given_id(spark, extracts):
    source = extracts(
        customers=[{}, {}], payments=[{"amount": Decimal("2.50")}, {}], cards=[{}]
    )
    query = "SELECT paid_total_of(1), paid_total_of(2), paid_total_of(3), days_to_expiry_of(1)"
    assert tuple(run_sql(spark, source, query, as_of=date(2029, 12, 30)).first()) == (
        Decimal("12.50"),
        0,
        None,
        2,
    )


def test_unknown_parameter_raises_type_error(spark, tiny):
    with pytest.raises(TypeError, match="no report takes asof"):
        run_sql(spark, tiny, "SELECT 1", asof=date(2025, 1, 1))
