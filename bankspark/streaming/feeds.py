"""Helpers for reading a feed as a stream and running a streaming query over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bankspark.model.schemas import get_primary_key, get_schema
from bankspark.session import session_settings
from bankspark.sources.bank import read_parquet
from bankspark.sources.files import Location
from bankspark.sources.manifest import Manifest, extract_path
from bankspark.sources.scratch import new_shared_path, short_lived_intermediates

# Duplicates can arrive arbitrarily late, so deduplication state must not be evicted by a watermark. RocksDB
# keeps the state on disk, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Defaults to ``availableNow``; set ``every`` to keep running at a processing-time interval."""

    files_per_batch: int = 500
    every: str | None = None


class FeedStream:
    """A streaming job over an extract directory. Its tables and checkpoint are stored under ``folder``.

    Restarting a job with the same ``target`` resumes it from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        job_name: str,
        pace: TriggerConfig,
    ):
        self.folder = f"{target or new_shared_path(spark, 'trial')}/{job_name}"
        self._spark = spark
        self._source = source
        self._pace = pace

    def read(self, feed: str, *columns: str, where: Column | None = None) -> DataFrame:
        """Stream the feed's primary key and ``columns``, filtered by ``where`` and deduplicated by key."""
        path = extract_path(self._source, feed)
        if Location(self._spark, path).is_file():
            # The file source accepts a directory or a glob, but not a single file path.
            path = extract_path(self._source, f"{{{feed}}}")
        stream_df = (
            self._spark.readStream.schema(get_schema(feed))
            .option("maxFilesPerTrigger", self._pace.files_per_batch)
            # By default Spark skips files that are more than a week older than the newest one it has seen.
            .option("maxFileAge", "36500d")
            .parquet(path)
        )
        if where is not None:
            stream_df = stream_df.filter(where)
        return stream_df.select(get_primary_key(feed), *columns).dropDuplicates(
            [get_primary_key(feed)]
        )

    def paths_of(self, table: str) -> list[str]:
        """Return the current data paths of a snapshot table in the source."""
        return Manifest.of(self._spark, self._source).tables[table].paths

    def append_to(self, table: str, stream_df: DataFrame) -> DataFrame:
        """Write the stream to Spark's exactly-once Parquet sink and return the resulting table."""
        path = f"{self.folder}/{table}"
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return read_parquet(self._spark, stream_df.schema, [path])

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the stream, calling ``handler`` with each micro-batch's new or updated rows and its batch id."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                # Spark commits streaming state as the batch is read, so evaluate the whole batch exactly once.
                batch_df.persist().count()
                # Rebind to the main session: the streaming session disables AQE, and with it skew handling.
                main_session_df = read_parquet(self._spark, batch_df.schema, []).union(
                    batch_df
                )
                with short_lived_intermediates():
                    handler(main_session_df, batch_id)
            finally:
                batch_df.unpersist()

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        with session_settings(self._spark, STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()
