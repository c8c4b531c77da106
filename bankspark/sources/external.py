"""Temporary registration of Parquet directories as external tables in the session catalog.

Spark needs a catalog entry to use bucketing metadata and to prune partitions before listing files.
"""

from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from bankspark.sources.files import Location


class ExternalTables:
    """Context manager for uniquely named external tables. Tables are dropped on exit; data files are retained."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._names: dict[str, str] = {}

    def __enter__(self) -> "ExternalTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for path in list(self._names):
            self.forget(path)

    def name_of(self, path: str, schema: str, layout_clauses: str) -> str:
        """Return the table name for a partitioned directory, creating the directory and table if needed."""
        if path not in self._names:
            table_name = _generate_unique_name()
            location = Location(self.spark, path)
            location.make_folder()
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {layout_clauses} LOCATION :uri",
                {"uri": location.uri},
            )
            self._names[path] = table_name
            self.spark.catalog.recoverPartitions(table_name)
        return self._names[path]

    def forget(self, path: str | None) -> None:
        """Drop the table registered for ``path``, if any."""
        if path in self._names:
            self._drop(self._names.pop(path))

    def save(self, writer: DataFrameWriter, path: str) -> None:
        """Write to a new directory with ``saveAsTable``, which bucketing requires, then drop the catalog entry."""
        table_name = _generate_unique_name()
        writer.saveAsTable(table_name, "parquet", path=Location(self.spark, path).uri)
        self._drop(table_name)

    def _drop(self, table_name: str) -> None:
        self.spark.sql(f"DROP TABLE {table_name}")


def _generate_unique_name() -> str:
    return f"bankspark_{uuid4().hex}"
