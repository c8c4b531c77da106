"""Helpers for building small test datasets and comparing results."""

import re
from collections import Counter
from datetime import date, datetime
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from bankspark import Bank
from bankspark.catalog import equivalent_sql
from bankspark.model.schemas import COLUMNS, get_primary_key
from bankspark.sources.manifest import Manifest, TableFiles

NOON = datetime(2025, 6, 15, 12)

# Defaults for non-nullable columns, so each test only specifies the columns it needs.
COLUMN_DEFAULTS = {
    "lookups": {"title": "Title"},
    "customers": {
        "document_no": "",
        "email": "",
        "phone": "",
        "customer_type": "standard",
    },
    "accounts": {
        "customer_id": 1,
        "account_number": "1",
        "account_type": "savings",
        "balance": 0,
    },
    "cards": {
        "customer_id": 1,
        "account_id": 1,
        "card_number": "0000",
        "card_type": "classic",
        "category": "debit",
        "brand": "plain",
        "card_level": 1,
        "opening_amount": 0,
        "balance": 0,
        "expires_on": date(2030, 1, 1),
        "discount_periods": [],
        "interest_charges": [],
    },
    "fees": {
        "card_id": 1,
        "customer_id": 1,
        "fee_type": "periodic",
        "base_amount": 100,
        "total_amount": 100,
        "installment_count": 1,
        "due_on": NOON.date(),
        "status": "pending",
        "applied_discounts": [],
    },
    "fee_bills": {
        "fee_id": 1,
        "billed_amount": 100,
        "amount_due": 100,
        "amount_paid": 0,
        "cutoff_on": NOON.date(),
        "due_on": NOON.date(),
        "status": "pending",
    },
    "loans": {
        "account_id": 1,
        "principal": 100,
        "rate": 0,
        "term_months": 12,
        "remaining": 100,
        "status": "open",
        "installments": [],
    },
    "payments": {
        "customer_id": 1,
        "account_id": 1,
        "payment_type": "fee",
        "amount": 10,
        "status": "completed",
        "pay_method": "cash",
        "alerts": [],
    },
    "card_movements": {
        "card_id": 1,
        "kind": "withdrawal",
        "amount": 10,
        "ts": NOON,
        "installments": [],
    },
    "transfers": {"source_account_id": 1, "amount": 10, "charge": 0, "reference": ""},
    "row_changes": {"changed_at": NOON},
    "requests": {"requested_at": NOON},
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    def to_duckdb_type(spark_type: str) -> str:
        ddl = spark_type.replace("timestamp_ntz", "timestamp").replace(":", " ")
        while "<" in ddl:
            ddl = re.sub(
                r"array<([^<>]*)>",
                r"\1[]",
                re.sub(r"struct<([^<>]*)>", r"struct(\1)", ddl),
            )
        return ddl

    columns = ", ".join(
        f'NULL::{to_duckdb_type(data_type)} AS "{name}"'
        for name, data_type in COLUMNS[table].items()
    )
    return duckdb.connect().sql(f"SELECT {columns}").to_arrow_table().schema


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Primary keys default to the 1-based row number."""
    rows_with_defaults = [
        {get_primary_key(table): row_number, **COLUMN_DEFAULTS[table], **row}
        for row_number, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= COLUMNS[table].keys() for row in rows_with_defaults)
    return pa.Table.from_pylist(rows_with_defaults, arrow_schema(table))


def make_df(spark, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def write_extracts(output_dir: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= COLUMNS.keys()
    output_dir.mkdir(exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(source, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def table_to_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with doubles rounded to nine significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return repr(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def read_published_tables(spark, warehouse: Path | str) -> dict[str, Counter]:
    """Return each published warehouse table as a multiset of rows, reading the data without Spark."""
    return {
        name: sum(
            (table_to_multiset(pq.read_table(file)) for file in list_data_files(files)),
            Counter(),
        )
        for name, files in Manifest.published(spark, str(warehouse)).tables.items()
    }


def list_data_files(files: TableFiles) -> list[Path]:
    paths = [Path(uri.removeprefix("file:")) for uri in files.paths]
    return [
        file
        for path in paths
        for file in ([path] if path.is_file() else path.glob("*.parquet"))
    ]


def assert_equals_sql(result: pa.Table, entry_point, source: str) -> None:
    expected = connect_duckdb(source).sql(equivalent_sql(entry_point)).to_arrow_table()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert table_to_multiset(result) == table_to_multiset(expected)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted by the first column of ``df``."""
    sorted_rows = sorted(
        df.toArrow().to_pylist(), key=lambda row: next(iter(row.values()))
    )
    return [
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )
        for row in sorted_rows
    ]


def read_table_values(spark, warehouse: str, table: str, *columns: str) -> list:
    """Read a warehouse table and collect ``columns`` with ``values``."""
    return values(Bank.open(spark, warehouse).table(table), *columns)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_files(df: DataFrame) -> list[str]:
    """Return a query's input files, listed once per scan in its optimized plan and subqueries."""
    plan = df._jdf.queryExecution().optimizedPlan()
    subqueries = plan.subqueriesAll()
    plans = [plan, *map(subqueries.apply, range(subqueries.size()))]
    leaves = [
        leaf_seq.apply(n)
        for leaf_seq in (subplan.collectLeaves() for subplan in plans)
        for n in range(leaf_seq.size())
    ]
    scans = [leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"]
    return [
        re.sub("^file:/+", "/", file) for scan in scans for file in scan.inputFiles()
    ]


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    partitions: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Run a query and return the metrics of each shuffle. AQE must be disabled."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleMetrics(
                    list(node.schema().fieldNames()),
                    records_written,
                    node.outputPartitioning().numPartitions(),
                )
            )
    return shuffles


def find_connected_components(edges: list[tuple]) -> dict[object, frozenset]:
    """Map each node in ``edges`` to its connected component, including the node itself."""
    components: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components
