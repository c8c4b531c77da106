"""Range partitioning of large tables by id, so that an update rewrites only the affected partitions.

Ids increase over time and most updates target recent rows, so they affect few partitions. Each delivery
or other append is a separate partition until a rewrite compacts it with the other affected partitions.
"""

import math
from collections.abc import Callable
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace

from bankspark.sources.bank import read_parquet
from bankspark.sources.files import Location
from bankspark.sources.manifest import TableFiles

PARTITION_BYTES_SETTING = "spark.bankspark.partitionBytes"
DEFAULT_PARTITION_BYTES = 2**30
FILES_PER_PARTITION = 8

# Maximum partitions per write; larger writes produce more files per partition instead.
MAX_PARTITIONS = 4096

ID_RANGE = "id_range"


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of partitions of the configured size needed for ``size_bytes`` of Parquet data."""
    return math.ceil(
        size_bytes
        / int(spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)))
    )


def write_partitions(
    df: DataFrame, path: str, size_bytes: int, *partition_cols: str
) -> None:
    """Write about ``size_bytes`` of data, partitioned by ``partition_cols`` and then by ranges of the first column.

    Spark balances the ranges regardless of id distribution. Data that fits in one partition is not shuffled.
    """
    num_partitions = estimate_partition_count(df.sparkSession, size_bytes)
    key = df.columns[0]
    if num_partitions > 1:
        num_files = num_partitions * FILES_PER_PARTITION
        partition_cols = (*partition_cols, ID_RANGE)
        id_range = expr(
            f"bigint(spark_partition_id()) * {min(num_partitions, MAX_PARTITIONS)} DIV {num_files}"
        )
        df = (
            df.repartitionByRange(num_files, key)
            .withColumn(ID_RANGE, id_range)
            .sortWithinPartitions(*partition_cols, key)
        )
    df.write.partitionBy(*partition_cols).parquet(path)


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition directories that ``write_partitions`` created at ``path``."""
    location = Location(spark, path)
    return location.matches(f"{ID_RANGE}=*") or ([path] if location.exists() else [])


def find_affected_partitions(
    spark: SparkSession, files: TableFiles, affected: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Return the table paths containing at least one row that passes the ``affected`` filter."""
    df = read_parquet(spark, files.schema, files.paths)
    if len(files.paths) < 2:
        return [] if affected(df).isEmpty() else files.paths
    df = df.withColumn("_folder", regexp_replace("_metadata.file_path", "/[^/]*$", ""))
    affected_dirs = {
        PurePosixPath(unquote(uri))
        for (uri,) in affected(df).select("_folder").distinct().collect()
    }
    dirs_and_ancestors = affected_dirs.union(
        *(directory.parents for directory in affected_dirs)
    )

    def is_affected(path: str) -> bool:
        # An extract may be a single file, so also check its parent directory.
        return (
            PurePosixPath(path) in dirs_and_ancestors
            or PurePosixPath(path).parent in affected_dirs
        )

    return list(filter(is_affected, files.paths))
