"""Tests that every entry point with equivalent SQL returns the same schema and rows as DuckDB."""

from functools import partial

import pytest

from bankspark.catalog import entry_points, equivalent_sql
from bankspark.operators.ordered import BLOCK_ROWS_SETTING
from bankspark.session import session_settings
from tests.support import assert_equals_sql, write_extracts

ENTRY_POINTS = entry_points()
ENTRY_POINTS_WITH_SQL = [
    name for name, entry_point in ENTRY_POINTS.items() if equivalent_sql(entry_point)
]

# Simulate execution at scale: split groups into blocks and use shuffle joins.
LARGE_DATA_CONF = {
    BLOCK_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def result_of(spark, source: str, settings: dict[str, str], name: str):
    session = spark.newSession()
    with session_settings(session, settings):
        return ENTRY_POINTS[name](session, source).toArrow()


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_matches_sql_on_typical_data(spark, in_parallel, small, name):
    result = in_parallel(partial(result_of, spark, small, {}))
    assert result.num_rows > 0
    assert_equals_sql(result, ENTRY_POINTS[name], small)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_matches_sql_on_dirty_data(spark, in_parallel, unruly, name):
    result = in_parallel(partial(result_of, spark, unruly, LARGE_DATA_CONF))
    assert result.num_rows > 0
    assert_equals_sql(result, ENTRY_POINTS[name], unruly)


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_handles_empty_tables(spark, in_parallel, empty, name):
    result = in_parallel(partial(result_of, spark, empty, {}))
    if name in ENTRY_POINTS_WITH_SQL:
        assert_equals_sql(result, ENTRY_POINTS[name], empty)
    else:
        assert result.num_rows == 0
