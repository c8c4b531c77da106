"""Load raw extracts into the warehouse, enforcing key and check constraints."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    shiftright,
    size,
    when,
)

from bankspark.functions.columns import matching_labels, alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.model.constraints import (
    ALLOWED_VALUES,
    CHECK_CONSTRAINTS,
    DEPENDENCY_LEVELS,
    RECORD_TABLES,
    get_foreign_keys,
)
from bankspark.model.schemas import COLUMNS, FEEDS, get_primary_key, get_schema
from bankspark.operators.joins import flag_matches, union_all
from bankspark.session import run_concurrently
from bankspark.sources.bank import Bank, read_parquet
from bankspark.sources.files import Location
from bankspark.sources.manifest import Manifest, TableFiles, extract_path
from bankspark.sources.partitions import (
    list_partitions,
    estimate_partition_count,
    write_partitions,
)
from bankspark.sources.pruning import ID_BUCKET_BITS
from bankspark.sources.run import Run

# Rows that violate these constraints are quarantined. Other violations are only reported by the data-quality checks.
ENFORCED_CHECKS = {
    "fee_bills": ("billed_amount", "amount_due", "amount_paid"),
    "loans": ("principal", "term_months"),
    "payments": ("amount",),
    "transfers": ("amount",),
}
ENFORCED_VALUES = {"accounts": ("status",), "cards": ("status",)}

LOAD_COUNTS = "load_counts"


class WarehouseInUseError(Exception):
    """Raised when a load would overwrite tables that contain other data or job output."""


class SchemaMismatchError(Exception):
    """Raised when an extract's columns or types don't match the declared schema."""


def load_bank_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the record tables from the extracts at ``source`` into the warehouse at ``target``.

    Rows are deduplicated on load, so downstream reports don't have to deduplicate them. A row that
    fails an enforced check, or references a row that was not loaded, is written to
    ``quarantined_<table>`` with its failure reasons, and its id stays reserved. All tables are
    published in a single commit. Returns the row counts per table.

    Reloading the same source is a no-op. Any other load into an existing warehouse is rejected,
    because it would overwrite changes made by jobs; use ``ingest_delivery`` for incremental loads.
    """
    step = f"load of {Location(spark, source).uri}"
    if target and (manifest := Manifest.published(spark, target)):
        if step not in manifest.finished:
            raise WarehouseInUseError(
                f"{target} already holds tables that were not loaded from {source}"
            )
        return Bank.of_files(spark, manifest.tables).table(LOAD_COUNTS)

    run_concurrently(
        spark, [partial(check_schema, spark, source, table) for table in RECORD_TABLES]
    )
    run = Run(spark, source, target)
    extracts = Bank.of_extracts(spark, source)
    run.begin(step)
    loaded_files: dict[str, TableFiles] = {}
    row_counts = []
    for level in DEPENDENCY_LEVELS:
        parent_tables = Bank.of_files(spark, loaded_files)
        paths = {table: run.new_path(table) for table in level}
        validated = {
            table: validate_extract(extracts.table(table), table, parent_tables)
            for table in level
        }
        run_concurrently(
            spark,
            [
                partial(_write, validated[table], source, table, paths[table])
                for table in level
            ],
        )
        for table, path in paths.items():
            loaded_files[table] = _get_files_by_outcome(
                spark, path, "loaded", get_schema(table)
            )
            quarantined = _get_files_by_outcome(
                spark,
                path,
                "quarantined",
                f"{get_schema(table)}, reasons array<string>",
            )
            run.adopt(table, loaded_files[table])
            run.adopt(f"quarantined_{table}", quarantined)
            run.retire(
                table,
                read_parquet(spark, quarantined.schema, quarantined.paths).select(
                    get_primary_key(table)
                ),
            )
            row_counts.append(_count_rows(spark, path, table))
    run.append(LOAD_COUNTS, union_all(row_counts))
    run.commit()
    return run.bank.table(LOAD_COUNTS)


def check_schema(spark: SparkSession, source: str, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless an extract has exactly the declared columns and types."""
    actual = dict(
        spark.read.option("mergeSchema", True)
        .parquet(extract_path(source, table))
        .dtypes
    )
    expected = COLUMNS[table]
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, declared {expected.get(column, 'nowhere')}"
        for column in expected | actual
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


def validate_extract(extract: DataFrame, table: str, parent_tables: Bank) -> DataFrame:
    """Validate an extract against its foreign keys and enforced constraints, deduplicating feed tables.

    Adds ``copies`` (occurrence count), ``reasons`` (failed checks) and ``fate`` (loaded or quarantined).
    """
    if table in FEEDS:
        df = extract.groupBy(extract.columns).agg(count("*").alias("copies"))
    else:
        df = extract.withColumn("copies", lit(1).cast("bigint"))

    violations: dict[str, Column] = {}
    for column, parent in get_foreign_keys(table).items():
        df = flag_matches(
            df, parent_tables.rows(parent).toDF(column), f"{column}_found"
        )
        violations[f"unknown_{column}"] = isnotnull(column) & ~col(f"{column}_found")
    for column in ENFORCED_CHECKS.get(table, ()):
        violations[f"bad_{column}"] = ~expr(CHECK_CONSTRAINTS[table][column])
    for column in ENFORCED_VALUES.get(table, ()):
        violations[f"bad_{column}"] = ~col(column).isin(*ALLOWED_VALUES[table][column])

    df = df.select(
        *extract.columns, "copies", matching_labels(**violations).alias("reasons")
    )
    return df.withColumn(
        "fate", when(size("reasons") > 0, "quarantined").otherwise("loaded")
    )


def _write(rows: DataFrame, source: str, table: str, path: str) -> None:
    """Write loaded and quarantined rows in one pass.

    Deduplication and foreign key checks shuffle the rows. Ids increase over time, so reclustering by
    id range keeps each day's rows in a few files, which lets jobs and streams skip the rest.
    """
    size_bytes = Location(rows.sparkSession, extract_path(source, table)).size()
    if estimate_partition_count(rows.sparkSession, size_bytes) < 2:
        rows = rows.withColumn(
            "id_run", shiftright(get_primary_key(table), ID_BUCKET_BITS)
        )
        rows = (
            rows.hint("rebalance", "id_run")
            .drop("id_run")
            .sortWithinPartitions("fate", get_primary_key(table))
        )
    write_partitions(rows, path, size_bytes, "fate")


def _get_files_by_outcome(
    spark: SparkSession, path: str, outcome: str, schema: str
) -> TableFiles:
    return TableFiles(schema, list_partitions(spark, f"{path}/fate={outcome}"))


def _count_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    count_exprs = alias_columns(
        table_name=lit(table),
        rows_read=zero_if_null(F.sum("copies")),
        rows_repeated=zero_if_null(F.sum("copies")) - count("*"),
        rows_quarantined=count_if(col("fate") == "quarantined"),
        rows_loaded=count_if(col("fate") == "loaded"),
    )
    return (
        spark.read.schema("copies bigint, fate string").parquet(path).agg(*count_exprs)
    )
