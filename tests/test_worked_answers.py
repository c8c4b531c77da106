"""Check every report, job, view and SQL function against hand-computed results for the sample dataset.

The files in ``worked_answers`` list each test case followed by its expected rows, indented and separated by newlines
or semicolons, in any order. ``-`` means null, ``<long>`` a long string or a list, and ``...`` omitted trailing columns.
"""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from bankspark.catalog import entry_points, equivalent_sql
from bankspark.views import definitions, run_sql
from tests.pocket_bank import SAMPLE_BANK
from tests.support import write_extracts

OPTIONS = {
    "block_cards_on_fee_change": {"max_overdue": 0},
    "block_delinquent_cards": {"max_overdue": 0},
    "refresh_card_dormancy": {"as_of": date(2025, 9, 30)},
    "fees_by_card_type_in_period": {
        "first_day": date(2025, 6, 1),
        "last_day": date(2025, 6, 5),
    },
}


def answers_in(file: str) -> dict[str, list[list[str]]]:
    text = (Path(__file__).parent / "worked_answers" / file).read_text()
    return {
        case_name: sorted(
            row.split() for row in re.split("[;\n]", rows_text) if row.strip()
        )
        for case_name, rows_text in re.findall(r"^(\S.*)\n((?: .*\n)+)", text, re.M)
    }


RESULTS, VIEWS, CALLS = map(
    answers_in, ["entry_points.txt", "views.txt", "functions.txt"]
)


def word_for(value: object) -> str:
    if value is None or isinstance(value, bool):
        return {None: "-", True: "yes", False: "no"}[value]
    if isinstance(value, (Decimal, float)):
        return f"{float(value):.12g}"
    if isinstance(value, datetime):
        return value.isoformat().removesuffix("T12:00:00")
    return "<long>" if isinstance(value, list) or len(str(value)) > 30 else str(value)


def assert_rows_equal(actual: list, expected: list[list[str]]) -> None:
    formatted_rows = [list(map(word_for, row)) for row in actual]
    if expected[0][-1] == "...":
        formatted_rows = [
            [*row[: len(expected[0]) - 1], "..."] for row in formatted_rows
        ]
    assert sorted(formatted_rows) == expected


@pytest.fixture(scope="module")
def pocket(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("pocket"), **SAMPLE_BANK)


@pytest.mark.parametrize("name", RESULTS)
def test_entry_point_returns_expected_rows(spark, in_parallel, pocket, name):
    def collect_rows(name: str) -> list:
        return entry_points()[name](
            spark.newSession(), pocket, **OPTIONS.get(name, {})
        ).collect()

    assert_rows_equal(in_parallel(collect_rows), RESULTS[name])


@pytest.mark.parametrize("name", VIEWS)
def test_view_returns_expected_rows(spark, in_parallel, pocket, name):
    def collect_rows(name: str) -> list:
        return run_sql(
            spark.newSession(), pocket, f"SELECT * FROM {name}", **OPTIONS.get(name, {})
        ).collect()

    assert_rows_equal(in_parallel(collect_rows), VIEWS[name])


@pytest.mark.parametrize("call", CALLS)
def test_sql_function_returns_expected_value(spark, in_parallel, pocket, call):
    assert_rows_equal(
        in_parallel(
            lambda call: run_sql(spark.newSession(), pocket, f"SELECT {call}").collect()
        ),
        CALLS[call],
    )


def test_expected_results_cover_sql_definitions_and_entry_points_with_equivalent_sql():
    names_with_sql = {
        name
        for name, entry_point in entry_points().items()
        if equivalent_sql(entry_point)
    }
    # These need rows that the sample dataset lacks, so their expected results are in their own packages' tests.
    assert names_with_sql - RESULTS.keys() == {
        "run_daily_schedule",
        "run_monthly_schedule",
        "settle_covered_fees",
    }
    assert definitions().keys() == {*VIEWS, *(call.partition("(")[0] for call in CALLS)}
