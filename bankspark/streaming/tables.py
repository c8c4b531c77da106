"""Parquet tables written by streaming micro-batches. Batch IDs start at 0, and each batch is written once."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankspark.operators.ranking import latest_per_group
from bankspark.sources.bank import read_parquet
from bankspark.sources.buckets import BucketedCopy
from bankspark.sources.files import Location

SNAPSHOT_EVERY = 50


class BatchLog:
    """Append-only table with one partition per batch. Writes are atomic and idempotent on retry."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition = Location(self._spark, self.folder_of(batch_id))
        if not partition.exists():
            staging_path = f"{self._path}/_drafts/{uuid4().hex}"
            df.write.parquet(staging_path)
            Location(self._spark, staging_path).rename_to(partition)

    def written_by(self, batch_id: int) -> DataFrame:
        return read_parquet(self._spark, self._schema, [self.folder_of(batch_id)])

    def rows(self, *, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the batches in ``[since, before)``, all by default, including the ``batch`` column."""
        return self.rows_of(
            range(since, self.next_batch() if before is None else before)
        )

    def rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column, without accessing other partitions."""
        schema = f"{self._schema}, batch bigint"
        if not batch_ids:
            return read_parquet(self._spark, schema, [])
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self.folder_of, batch_ids))
        )

    def next_batch(self) -> int:
        last_partition = Location(self._spark, self._path).last_match("batch=*")
        return (
            0 if last_partition is None else int(last_partition.rpartition("=")[2]) + 1
        )

    def folder_of(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id:010d}"


class UpsertTable:
    """Merge-on-read table in which the latest record for each key wins.

    Each batch writes only the keys it upserts. Every ``snapshot_every``-th batch writes a full
    snapshot, so readers only need the latest snapshot and the deltas after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        snapshot_every: int | None = None,
    ):
        self._log = BatchLog(spark, path, schema)
        self._keys = keys
        self._snapshot_every = snapshot_every or SNAPSHOT_EVERY

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and self._last_snapshot(batch_id) == batch_id:
            unchanged_df = self.current(batch_id).join(df, self._keys, "anti")
            df = df.unionByName(unchanged_df)
        self._log.append(df, batch_id)

    def written_by(self, batch_id: int) -> DataFrame:
        return self._log.written_by(batch_id)

    def current(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest record per key, optionally using only batches earlier than ``before``.

        ``key_filter`` is applied before deduplication.
        """
        before = self._log.next_batch() if before is None else before
        since = self._last_snapshot(max(before - 1, 0))
        df = key_filter(self._log.rows(since=since, before=before))
        if before - since > 1:
            df = latest_per_group(df, self._keys, "batch")
        return df.drop("batch")

    def rows_for(
        self, keys: DataFrame, before: int, snapshots: BucketedCopy
    ) -> DataFrame:
        """Look up the ``current`` records for distinct ``keys``, using a bucketed join to avoid a snapshot scan."""
        if before == 0:
            return self.current(0)
        since = self._last_snapshot(before - 1)
        snapshot_df = snapshots.rows_for([self._log.folder_of(since)], keys).withColumn(
            "batch", lit(since)
        )
        updates_df = self._log.rows(since=since + 1, before=before).join(
            keys, self._keys, "semi"
        )
        return latest_per_group(
            snapshot_df.unionByName(updates_df), self._keys, "batch"
        ).drop("batch")

    def _last_snapshot(self, batch_id: int) -> int:
        return batch_id // self._snapshot_every * self._snapshot_every
