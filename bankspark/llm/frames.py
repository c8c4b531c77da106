"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankspark.operators.ordered import (
    BLOCK_ROWS_SETTING,
    DEFAULT_BLOCK_ROWS,
    OrderedGroups,
)
from bankspark.session import session_settings, get_shuffle_partitions
from bankspark.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_intermediates,
)

# Approximate amount of text processed at a time, which bounds a task's memory use.
CHUNK_BYTES = 2 << 20

# Broadcast threshold for tables of narrow, fixed-width rows. Larger tables use a shuffle join.
BROADCAST_ROWS = 200_000

BUCKETS_PER_TASK = 16
MIN_BLOCK_ROWS = 1_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def text_of(column: str = "text") -> Column:
    """Cast a column to a string named ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def cast_id(column: str = "doc_id") -> Column:
    return col(column).cast("bigint").alias(column)


def document_key() -> Column:
    """Return ``doc_key``, a 16-byte hash of id and text that distinguishes documents with null or duplicate ids."""
    return unhex(
        md5(concat(concat_ws("", cast_id().cast("string")), lit(":"), text_of()))
    ).alias("doc_key")


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that Catalyst does not inline and recompute it at every use."""
    return explode(array(value))


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, "zstd", path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediates it wrote."""
    path = new_scratch_path(spark)
    with short_lived_intermediates():
        return stored(compute(), path)


def broadcast_if_small(
    rows: DataFrame, count: int, limit: int | None = None
) -> DataFrame:
    """Mark fixed-width rows for broadcast if their measured ``count`` is within ``limit`` or ``BROADCAST_ROWS``."""
    return broadcast(rows) if count <= (limit or BROADCAST_ROWS) else rows


def group_by_bucket(rows: DataFrame, lots: int, *keys: str) -> GroupedData:
    """Group by the int bucket id ``lot`` and any extra keys, spreading ``lots`` buckets evenly across partitions."""
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(lots / BUCKETS_PER_TASK)
    )
    return rows.repartitionById(num_partitions, "lot").groupBy("lot", *keys)


def order_globally(rows: DataFrame, count: int, *order: str) -> OrderedGroups:
    """Order ``count`` rows globally, in blocks small enough to use every shuffle partition."""
    spark = rows.sparkSession
    max_block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    block_rows = min(
        max_block_rows, max(MIN_BLOCK_ROWS, count // get_shuffle_partitions(spark))
    )
    return OrderedGroups.of(rows, None, *order, block_rows=block_rows)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    result_ddl: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows holding about ``CHUNK_BYTES`` of string and binary data.

    ``func`` returns the columns declared in ``result_ddl``. If it returns one row per input row,
    ``keep`` can name input columns to pass through, which are prepended to the result.
    """
    keep = list(keep)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                result = pa.RecordBatch.from_pydict(func(chunk), schema=arrow_schema)
                yield pa.record_batch(
                    [*(chunk[name] for name in keep), *result.columns],
                    [*keep, *result_schema.names],
                )

    return rows.mapInArrow(
        process_batches,
        StructType([*(rows.schema[name] for name in keep), *result_schema]),
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.ones(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_bytes) // CHUNK_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
