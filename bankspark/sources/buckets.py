"""Join many small batches of arbitrary keys to a large table using a bucketed copy of it."""

import hashlib
import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from bankspark.session import get_shuffle_partitions
from bankspark.sources.bank import read_parquet
from bankspark.sources.external import ExternalTables
from bankspark.sources.files import Location

BUCKET_BYTES_SETTING = "spark.bankspark.bucketBytes"
DEFAULT_BUCKET_BYTES = 16 * 2**20

# Once this limit is reached, buckets grow beyond the target size.
MAX_BUCKETS = 8192


class BucketedCopy:
    """A copy of a table's ``schema`` columns under ``directory``, bucketed by the first column (its key).

    Each bucket is also a partition, so lookups use partition pruning to read only matching buckets.
    The lookup keys are shuffled, or broadcast if small enough; the table is never shuffled.
    The copy is written once per version of the source files and reused across restarts.
    """

    def __init__(self, catalog: ExternalTables, directory: str, schema: str):
        self._catalog = catalog
        self._spark = catalog.spark
        self._folder = directory
        self._schema = schema
        self._key = schema.split()[0]
        self._last_copy: str | None = None

    def rows_for(self, paths: list[str], keys: DataFrame) -> DataFrame:
        """Return the rows at ``paths`` matching ``keys``, a single-column DataFrame that may have duplicates."""
        table, num_buckets = self._open(paths)
        keys = keys.toDF(self._key).dropna()
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        ]
        # Match the partition count to the bucket count, or Spark might shuffle the table instead.
        partitioned_keys = keys.distinct().repartition(num_buckets, self._key)
        return (
            table.filter(col("bucket").isin(bucket_ids))
            .drop("bucket")
            .join(partitioned_keys, self._key, "semi")
        )

    def _open(self, paths: list[str]) -> tuple[DataFrame, int]:
        """Return the current bucketed copy and its bucket count, writing the copy if needed."""
        file_stats = [(path, *Location(self._spark, path).stamp()) for path in paths]
        num_buckets = self._buckets_for(sum(size for _, size, _ in file_stats))
        copy_path = f"{self._folder}/{hashlib.sha256(repr((self._schema, num_buckets, file_stats)).encode()).hexdigest()[:32]}"
        if not Location(self._spark, copy_path).exists():
            self._write(paths, num_buckets, copy_path)
        if copy_path != self._last_copy:
            self._catalog.forget(self._last_copy)
            self._last_copy = copy_path
        layout = f"PARTITIONED BY (bucket) CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {num_buckets} BUCKETS"
        return (
            self._spark.table(
                self._catalog.name_of(copy_path, f"{self._schema}, bucket int", layout)
            ),
            num_buckets,
        )

    def _buckets_for(self, size_bytes: int) -> int:
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return min(
            MAX_BUCKETS,
            max(
                math.ceil(size_bytes / bucket_bytes),
                get_shuffle_partitions(self._spark),
            ),
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the key's bucket ID using the same hash as Spark's bucketing."""
        return pmod(F.hash(self._key), lit(num_buckets)).alias("bucket")

    def _write(self, paths: list[str], num_buckets: int, copy_path: str) -> None:
        """Write the copy atomically via a staging directory, with one sorted file per bucket."""
        df = read_parquet(self._spark, self._schema, paths).repartition(
            num_buckets, self._key
        )
        writer = df.select("*", self._bucket(num_buckets)).write.partitionBy("bucket")
        staging_path = f"{self._folder}/_drafts/{uuid4().hex}"
        self._catalog.save(
            writer.bucketBy(num_buckets, self._key).sortBy(self._key), staging_path
        )
        Location(self._spark, staging_path).rename_to(Location(self._spark, copy_path))
