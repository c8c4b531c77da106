"""Atomic writes for jobs that modify tables.

A job writes Parquet only to new directories, then publishes a single manifest that references them.
Readers therefore see either all of a run's changes or none, an interrupted job leaves every table
unchanged, and no files are ever overwritten or deleted.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from itertools import compress
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bankspark.functions.columns import ColumnOrName
from bankspark.model.constraints import REFERENCING_FEEDS
from bankspark.model.schemas import FEEDS, get_primary_key, get_schema
from bankspark.operators.arrivals import deduplicate_new_rows
from bankspark.operators.changes import merge_into
from bankspark.operators.joins import union_all
from bankspark.session import run_concurrently
from bankspark.sources.bank import ID_HIGH_WATER_MARKS, Bank, read_parquet
from bankspark.sources.files import Location
from bankspark.sources.manifest import Manifest, TableFiles, extract_path
from bankspark.sources.partitions import (
    ID_RANGE,
    list_partitions,
    find_affected_partitions,
    write_partitions,
)
from bankspark.sources.pruning import build_id_range_filter
from bankspark.sources.scratch import new_shared_path

log = logging.getLogger(__name__)

# Tombstones: the table name and key of every row removed by a cascading delete.
DELETED_ROWS = "deleted_rows"

# Maps each id retired by a merge or rekey to its current replacement.
ID_SUCCESSORS = "id_successors"

# Offset between a feed's delivered ids and its job-generated ids, leaving room for all future deliveries.
GENERATED_ID_OFFSET = 10**15

# New rows cluster in a few id ranges: recent, late-arriving and job-generated.
RECENT_RANGES = 8

Transform = Callable[[DataFrame], DataFrame]


class Run:
    """Stages and commits a job's changes to the warehouse at ``target``.

    A new warehouse references the tables of ``source`` without copying them. For an existing
    warehouse, a previously unseen ``source`` is ingested as an incremental delivery of the feeds.
    Without a ``target``, this is a dry run that writes to a new warehouse in the shared checkpoint directory.

    ``bank`` is the last committed snapshot; a run does not see its own writes until it commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        *,
        with_feeds: bool = True,
    ):
        """If ``with_feeds`` is False, skip the source's feeds so the caller can ingest others with ``take_in``."""
        self.spark = spark
        self.target = Location(spark, target or new_shared_path(spark, "trial")).uri
        published = Manifest.published(spark, target) if target else None
        self._start_from(published or Manifest.of(spark, source))
        if published and with_feeds:
            source_uri = Location(spark, source).uri
            if source_uri not in published.extracts and (
                feeds := read_feeds(spark, source_uri)
            ):
                self.take_in(source_uri, feeds)
        elif not published and not with_feeds:
            tables = self._tables | {
                feed: TableFiles(get_schema(feed), []) for feed in FEEDS
            }
            self._start_from(replace(self._manifest, tables=tables, extracts=[]))

    def _start_from(self, manifest: Manifest) -> None:
        self._manifest = manifest
        self._tables = dict(manifest.tables)
        self._finished = list(manifest.finished)
        self._own_ids_above = dict(manifest.own_ids_above)
        self._writes: list[Callable[[], None]] = []
        self._claimed: set[str] = set()
        self._retired: list[DataFrame] = []
        self.bank = Bank.of_files(self.spark, manifest.tables)

    @property
    def deliveries(self) -> list[str]:
        """The names of the deliveries ingested so far."""
        return self._manifest.extracts

    @property
    def finished(self) -> list[str]:
        """The steps that earlier commits have marked as finished."""
        return self._manifest.finished

    def paths_of(self, table: str) -> list[str]:
        """Return a table's committed data paths."""
        return self._manifest.tables[table].paths

    def take_in(self, delivery_name: str, feeds: Mapping[str, DataFrame]) -> int:
        """Ingest and commit a delivery's new rows, and return its sequence number in the warehouse.

        Rows are matched by id because a job may have updated or deleted a row since it was first delivered.
        Only stored ids in the delivered id ranges are scanned. Rows with ids reserved for jobs are quarantined in
        ``clashing_<feed>``. Once any ids have been retired, new rows are also queued in the ``unreconciled`` tables,
        without being copied.
        """
        incoming_bank = Bank.of_frames(**feeds)
        new_dfs = run_concurrently(
            self.spark,
            [
                partial(self._arrivals, feed, incoming_bank.table(feed))
                for feed in feeds
            ],
        )
        for feed, new_df in zip(feeds, new_dfs):
            if feed in self._own_ids_above:
                conflicts_df = incoming_bank.whole_rows(feed).filter(self.is_own(feed))
                conflicts_df = conflicts_df.withColumn(
                    "reason", lit("id_reserved_for_jobs")
                )
                self.append_new(f"clashing_{feed}", conflicts_df, get_primary_key(feed))
            self.append(feed, new_df)
            if feed in REFERENCING_FEEDS and {DELETED_ROWS, ID_SUCCESSORS}.intersection(
                self._tables
            ):
                self._extend(unreconciled(feed), new_df, self._tables[feed].paths[-1])
        self._manifest = replace(
            self._manifest, extracts=[*self._manifest.extracts, delivery_name]
        )
        self.commit()
        return len(self._manifest.extracts)

    def last_own_id(self, feed: str) -> int:
        """Return the id after which this job numbers its new feed rows, reserving an id range if needed."""
        max_used_id = (
            self.bank.used_ids(feed).agg(F.max(get_primary_key(feed))).first()[0] or 0
        )
        return max(
            max_used_id,
            self._own_ids_above.setdefault(feed, max_used_id + GENERATED_ID_OFFSET),
        )

    def is_own(self, feed: str) -> Column:
        """Return a predicate matching feed rows whose id is in the range reserved for jobs."""
        return (
            col(get_primary_key(feed)) > self._own_ids_above[feed]
            if feed in self._own_ids_above
            else lit(False)
        )

    def begin(self, step: str) -> bool:
        """Start a step that must run only once, such as posting a month's interest; return False if it already ran.

        The next commit marks the step as finished.
        """
        if step in self._finished:
            return False
        self._finished.append(step)
        return True

    def forget(self, *steps: str) -> None:
        """At the next commit, remove the completion markers of steps superseded by a larger finished step."""
        self._finished = [step for step in self._finished if step not in steps]

    def retire(self, table: str, ids_df: DataFrame) -> None:
        """At the next commit, raise the table's high-water mark to cover removed ids so they are never reused."""
        self._retired.append(
            ids_df.toDF("highest_id").select(
                lit(table).alias("table_name"), "highest_id"
            )
        )

    def unread(self, feed: str, consumer: str) -> DataFrame | None:
        """Return the unmodified rows appended to a feed since the consumer's last commit, or None before its first.

        Appended paths are queued in the table ``unread_<feed>_by_<consumer>``, without copying the data.
        """
        table = f"unread_{feed}_by_{consumer}"
        self._tables[table] = TableFiles(get_schema(feed), [])
        return self.bank.table(table) if table in self.bank.table_names else None

    def backlog(self, feed: str, consumer: str) -> Column:
        """Return a predicate on the feed's primary key that covers all ``unread`` rows.

        It lets scans of the feed, and of any table joined on that key, skip the remaining history.
        """
        unread_df = self.unread(feed, consumer)
        key = get_primary_key(feed)
        return (
            lit(True)
            if unread_df is None
            else build_id_range_filter(key, unread_df.select(key), RECENT_RANGES)
        )

    def not_yet_in(self, table: str, df: DataFrame, key: str | list[str]) -> DataFrame:
        """Return the rows whose key is not already committed to ``table``."""
        if table not in self.bank.table_names:
            return df
        return df.join(self.bank.table(table), key, "anti").select(df.columns)

    def record(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows eagerly and read them back, so that later writes don't recompute them."""
        path = self.new_path(table)
        self._extend(table, df, path)
        df.write.parquet(path)
        return read_parquet(self.spark, df.schema, [path])

    def record_new(self, table: str, df: DataFrame, key: str | list[str]) -> DataFrame:
        """Call ``record`` with the rows whose key is not already in the table."""
        return self.record(table, self.not_yet_in(table, df, key))

    def append_new(self, table: str, df: DataFrame, key: str) -> None:
        """Call ``append`` with the rows whose key is not already in the table."""
        self.append(table, self.not_yet_in(table, df, key))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table at the next commit, creating the table if needed."""
        self._extend(table, df, self._write_later(table, df))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's contents with ``df`` at the next commit."""
        self._claim(table)
        path = self._write_later(table, df)
        self._tables[table] = replace(self._files(table, df), paths=[path])

    def rewrite(self, table: str, affected: Transform, change: Transform) -> None:
        """At the next commit, apply ``change`` to the partitions containing rows selected by ``affected``.

        Other partitions are not rewritten, so the cost scales with the size of the change.
        """
        self._claim(table)
        self._writes.append(partial(self._rewrite, table, affected, change))

    def rewrite_found(
        self, table: str, matches_df: DataFrame, affected: Transform, change: Transform
    ) -> None:
        """Call ``rewrite`` with precomputed matches, which must be non-empty if the table has ``affected`` rows.

        The table is rescanned only if it has multiple partitions.
        """
        self.rewrite(
            table,
            affected if len(self.paths_of(table)) > 1 else lambda _: matches_df,
            change,
        )

    def withdraw(self, table: str, keys: DataFrame) -> None:
        """At the next commit, delete the committed rows with these keys. Pending appends are unaffected."""
        if table in self._claimed:
            raise ValueError(f"commit the pending change to {table} first")
        self._claimed.add(table)

        def build_key_filter(join_type: str) -> Transform:
            return lambda df: df.join(keys, keys.columns, join_type).select(df.columns)

        self._writes.append(
            partial(
                self._rewrite, table, build_key_filter("semi"), build_key_filter("anti")
            )
        )

    def merge(
        self,
        table: str,
        updates_df: DataFrame,
        join_key: str,
        **assignments: ColumnOrName,
    ) -> None:
        """Apply ``merge_into`` to a table at the next commit."""
        self.rewrite(
            table,
            affected=lambda df: df.join(updates_df, join_key, "semi"),
            change=lambda df: merge_into(df, updates_df, join_key, **assignments),
        )

    def new_path(self, table: str) -> str:
        """Return a unique directory path for the table in the warehouse."""
        return f"{self.target}/{table}/{uuid4().hex}"

    def adopt(self, table: str, files: TableFiles) -> None:
        """At the next commit, replace a table's contents with files already written under a ``new_path``."""
        self._tables[table] = files

    def drop(self, *tables: str) -> None:
        """Remove tables from the manifest at the next commit. Their data files are retained."""
        self._tables = {
            table: files for table, files in self._tables.items() if table not in tables
        }

    def commit(self) -> None:
        """Execute the pending writes and publish all changes atomically."""
        if self._retired:
            marks_by_table = union_all([*self._retired, self.bank.id_marks()]).groupBy(
                "table_name"
            )
            self.replace(
                ID_HIGH_WATER_MARKS,
                marks_by_table.agg(F.max("highest_id").alias("highest_id")),
            )
        run_concurrently(self.spark, self._writes)
        tables = self._without_empty_additions()
        version = self._manifest.version + 1
        manifest = Manifest(
            tables,
            self._manifest.extracts,
            self._finished,
            self._own_ids_above,
            version,
        )
        manifest.publish(self.spark, self.target)
        log.info("published version %d of %s", version, self.target)
        self._start_from(manifest)

    def _arrivals(self, feed: str, df: DataFrame) -> DataFrame:
        """Deduplicate incoming rows, excluding ids that are already stored, deleted or reserved for jobs."""
        key = get_primary_key(feed)
        range_filter = (
            build_id_range_filter(key, df.select(key), RECENT_RANGES)
            if self._tables[feed].paths
            else lit(True)
        )
        known_ids_df = self.bank.table(feed).select(key)
        if DELETED_ROWS in self.bank.table_names:
            known_ids_df = known_ids_df.union(
                self.bank.table(DELETED_ROWS)
                .filter(col("table_name") == feed)
                .select("row_id")
            )
        return deduplicate_new_rows(
            df.filter(range_filter & ~self.is_own(feed)),
            known_ids_df.filter(range_filter),
        )

    def _rewrite(self, table: str, affected: Transform, change: Transform) -> None:
        files = self._tables[table]
        output_path = self.new_path(table)
        if not (
            affected_paths := find_affected_partitions(
                self.spark, self._manifest.tables[table], affected
            )
        ):
            return
        size_bytes = sum(Location(self.spark, path).size() for path in affected_paths)
        write_partitions(
            change(read_parquet(self.spark, files.schema, affected_paths)),
            output_path,
            size_bytes,
        )
        unchanged_paths = sorted(set(files.paths).difference(affected_paths))
        self._tables[table] = replace(
            files, paths=[*unchanged_paths, *list_partitions(self.spark, output_path)]
        )

    def _without_empty_additions(self) -> dict[str, TableFiles]:
        """Return the tables without newly added empty paths, so that no-op runs don't grow the manifest."""
        committed_tables = self._manifest.tables if self._manifest.version > 0 else {}
        new_dfs_by_path = {
            path: read_parquet(self.spark, files.schema, [path])
            for table, files in self._tables.items()
            for path in set(files.paths) - set(committed_tables.get(table, files).paths)
            if f"/{ID_RANGE}=" not in path
        }
        empty_paths = set(
            compress(
                new_dfs_by_path,
                run_concurrently(
                    self.spark, [df.isEmpty for df in new_dfs_by_path.values()]
                ),
            )
        )
        return {
            table: replace(
                files, paths=[path for path in files.paths if path not in empty_paths]
            )
            for table, files in self._tables.items()
        }

    def _claim(self, table: str) -> None:
        """Reserve a table for one change per commit. Rewrites read committed state, so a second change would be lost."""
        if table in self._claimed or self._tables.get(
            table
        ) != self._manifest.tables.get(table):
            raise ValueError(f"commit the pending change to {table} first")
        self._claimed.add(table)

    def _write_later(self, table: str, df: DataFrame) -> str:
        path = self.new_path(table)
        self._writes.append(partial(df.write.parquet, path))
        return path

    def _extend(self, table: str, df: DataFrame, path: str) -> None:
        if table in self._claimed:
            raise ValueError(f"commit the pending change to {table} first")
        for name in [
            table,
            *(name for name in self._tables if name.startswith(f"unread_{table}_by_")),
        ]:
            files = self._files(name, df)
            self._tables[name] = replace(files, paths=[*files.paths, path])

    def _files(self, table: str, df: DataFrame) -> TableFiles:
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        files = self._tables.get(table, TableFiles(schema, []))
        if files.schema != schema:
            raise ValueError(
                f"{table} has the columns ({files.schema}), not ({schema})"
            )
        return files


def unreconciled(feed: str) -> str:
    """Return the table name for feed rows that arrived after ids were retired and still need reconciling with them."""
    return f"unreconciled_{feed}"


def read_feeds(spark: SparkSession, extract_dir: str) -> dict[str, DataFrame]:
    """Read the feeds present in an extract directory, without deduplicating."""
    extracts = Bank.of_extracts(spark, extract_dir)
    return {
        feed: extracts.table(feed)
        for feed in FEEDS
        if Location(spark, extract_path(extract_dir, feed)).exists()
    }
