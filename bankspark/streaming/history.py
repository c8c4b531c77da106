"""Partitioned history of a stream's processed rows, used to handle late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bankspark.operators.ranking import latest_per_group
from bankspark.sources.external import ExternalTables
from bankspark.sources.run import Transform

# Ids that differ only in this many low-order bits share a partition.
ID_RANGE_BITS = 24

# Ranges are widened when a batch's ids would otherwise span more than this many.
RANGES_PER_BATCH = 16


class HistoryTable:
    """An append-only table keyed by the first column of ``schema`` and partitioned by the last.

    A retried batch leaves duplicates, and a later batch may append new versions of a row,
    so reads return the version with the highest batch id.
    """

    def __init__(self, catalog: ExternalTables, path: str, schema: str):
        self._catalog = catalog
        self._path = path
        self._schema = schema
        self._key = schema.split()[0]
        self._partition = schema.split()[-2]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, rebalancing to limit write tasks per partition while splitting large partitions."""
        rebalanced_df = df.hint("rebalance", self._partition).withColumn(
            "batch", lit(batch_id)
        )
        rebalanced_df.select(
            self._catalog.spark.table(self._name()).columns
        ).write.insertInto(self._name())

    def rows(
        self, before: int, partition_filter: Column, row_filter: Transform
    ) -> DataFrame:
        """Return the latest version of each row from batches with an id below ``before``.

        Only partitions matching ``partition_filter`` are listed or read. ``row_filter`` runs before deduplication.
        """
        df = self._catalog.spark.table(self._name()).filter(
            partition_filter & (col("batch") < before)
        )
        return latest_per_group(
            row_filter(df).select(df.columns), self._key, "batch"
        ).drop("batch")

    def _name(self) -> str:
        return self._catalog.name_of(
            self._path,
            f"batch bigint, {self._schema}",
            f"PARTITIONED BY ({self._partition})",
        )


def with_id_ranges(
    df: DataFrame, key: str, bounds_df: DataFrame | None = None
) -> DataFrame:
    """Add ``ids_up_to``, the inclusive upper bound of each row's id range, whatever the range's width.

    Pass ``bounds_df``, a smaller DataFrame with the same minimum and maximum ``key``, to avoid an extra scan of ``df``.
    """
    min_id, max_id = (
        (df if bounds_df is None else bounds_df).agg(F.min(key), F.max(key)).first()
    )
    id_span = 0 if min_id is None else max_id - min_id
    range_bits = max(ID_RANGE_BITS, (id_span // RANGES_PER_BATCH).bit_length())
    return df.withColumn("ids_up_to", col(key).bitwiseOR(2**range_bits - 1))
