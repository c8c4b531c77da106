"""Intermediate results stored in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bankspark.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/bankspark/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared path for an intermediate result, deleted at the latest when the application exits."""
    path = new_shared_path(spark, "intermediate")
    location = Location(spark, path)
    location.make_folder()
    if (scoped_locations := _scoped_scratch_locations.get()) is None:
        location.delete_on_exit()
    else:
        scoped_locations.append(location)
    return f"{path}/rows"


def materialize(
    rows: DataFrame, compression: str | None = None, path: str | None = None
) -> DataFrame:
    """Write ``rows`` to the scratch ``path`` (by default a ``new_scratch_path``) and read them back.

    This computes the rows once, truncates the lineage of an iterative job, and gives the planner accurate
    size statistics.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete results materialized in the ``with`` block when it exits. Intended for long-running applications."""
    scoped_locations: list[Location] = []
    token = _scoped_scratch_locations.set(scoped_locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for location in scoped_locations:
            location.delete()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='bankspark-')}"
    sc.setCheckpointDir(temp_dir)
    Location(spark, temp_dir).delete_on_exit()
    return sc.getCheckpointDir()
