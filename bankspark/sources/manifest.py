"""Manifests listing the Parquet paths of each table at a point in time.

A directory of raw extracts has one ``<table>.parquet`` per table and needs no manifest file. A
warehouse is a directory that jobs have written to. Its latest manifest version defines its contents,
so files are invisible to readers until a manifest references them.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from bankspark.model.schemas import COLUMNS, FEEDS, get_schema
from bankspark.sources.files import Location


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data paths. ``may_repeat`` indicates that the files may contain duplicate rows."""

    schema: str
    paths: list[str]
    may_repeat: bool = False


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the tables, ingested deliveries and completed dated steps.

    For each feed that jobs append to, ids above its ``own_ids_above`` entry are reserved for job-generated rows.
    """

    tables: dict[str, TableFiles]
    extracts: list[str]
    finished: list[str] = field(default_factory=list)
    own_ids_above: dict[str, int] = field(default_factory=dict)
    version: int = 0

    @classmethod
    def of(cls, spark: SparkSession, directory: str) -> "Manifest":
        """Return the current manifest for a warehouse or extract directory."""
        return cls.published(spark, directory) or cls.of_extracts(
            Location(spark, directory).uri
        )

    @classmethod
    def published(cls, spark: SparkSession, warehouse_dir: str) -> "Manifest | None":
        """Return the latest manifest of a warehouse, or None before its first commit."""
        manifest_path = Location(spark, f"{warehouse_dir}/_manifests").last_match(
            "*.json"
        )
        if manifest_path is None:
            return None
        content = json.loads(Location(spark, manifest_path).read_text())
        tables = {
            name: TableFiles(**files) for name, files in content.pop("tables").items()
        }
        return cls(tables, **content)

    @classmethod
    def of_extracts(cls, extract_dir: str) -> "Manifest":
        """Build a manifest for the raw extracts in a directory, ignoring any job output there."""
        tables = {
            name: TableFiles(
                get_schema(name),
                [extract_path(extract_dir, name)],
                may_repeat=name in FEEDS,
            )
            for name in COLUMNS
        }
        return cls(tables, [extract_dir])

    def publish(self, spark: SparkSession, warehouse_dir: str) -> None:
        """Make this version visible to readers. If two jobs publish the same version, one fails."""
        manifest_file = Location(
            spark, f"{warehouse_dir}/_manifests/{self.version:010d}.json"
        )
        manifest_file.publish_text(json.dumps(asdict(self), indent=1))


def extract_path(extract_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within an extract directory."""
    return f"{extract_dir}/{table}.parquet"
