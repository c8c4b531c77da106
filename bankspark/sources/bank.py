"""Read access to the bank's tables."""

from collections.abc import Callable, Collection, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from bankspark.functions.columns import alias_columns
from bankspark.model.constraints import CODE_COLUMNS
from bankspark.model.schemas import COLUMNS, FEEDS, get_primary_key
from bankspark.sources.files import Location
from bankspark.sources.manifest import Manifest, TableFiles

MAX_BROADCAST_BYTES = 4 * 2**20

ID_HIGH_WATER_MARKS = "id_marks"


class Bank:
    """A consistent snapshot of all tables, as lazy DataFrames read with their declared schemas.

    The per-table accessors return the primary key and the requested columns, deduplicated.
    Passing columns and filters to them reduces the data shuffled when deduplicating a feed.
    """

    def __init__(
        self,
        readers: Mapping[str, Callable[[], DataFrame]],
        tables_with_duplicates: Collection[str],
        can_broadcast_lookups: Callable[[], bool] = lambda: False,
        spark: SparkSession | None = None,
    ):
        self._spark = spark or SparkSession.active()
        self._readers = {name: cache(reader) for name, reader in readers.items()}
        self._with_copies = tables_with_duplicates
        self._lookups_are_small = cache(can_broadcast_lookups)

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Bank":
        """Open a directory of raw extracts or the latest committed snapshot of a warehouse."""
        return (
            source
            if isinstance(source, Bank)
            else cls.of_files(spark, Manifest.of(spark, source).tables)
        )

    @classmethod
    def of_extracts(cls, spark: SparkSession, directory: str) -> "Bank":
        """Open the raw extracts in a directory, ignoring any changes made by jobs."""
        return cls.of_files(spark, Manifest.of_extracts(directory).tables)

    @classmethod
    def of_files(cls, spark: SparkSession, tables: Mapping[str, TableFiles]) -> "Bank":
        """Open tables at the given paths, deferring file listing and reads until first access."""

        def can_broadcast_lookups() -> bool:
            return (
                sum(Location(spark, path).size() for path in tables["lookups"].paths)
                <= MAX_BROADCAST_BYTES
            )

        readers = {
            name: partial(read_parquet, spark, files.schema, files.paths)
            for name, files in tables.items()
        }
        return cls(
            readers,
            [name for name, files in tables.items() if files.may_repeat],
            can_broadcast_lookups,
            spark,
        )

    @classmethod
    def of_frames(cls, **tables: DataFrame) -> "Bank":
        """Wrap DataFrames that match the declared schemas, e.g. from a catalog or database, for reporting."""
        return cls(
            {name: partial(df.select, *COLUMNS[name]) for name, df in tables.items()},
            FEEDS,
        )

    @property
    def table_names(self) -> list[str]:
        return list(self._readers)

    def table(self, name: str) -> DataFrame:
        """Return the full table as stored, including any duplicates delivered by a feed."""
        return self._readers[name]()

    def log(self, name: str, schema: str) -> DataFrame:
        """Return a job output table, or an empty DataFrame if it does not exist yet."""
        return (
            self.table(name)
            if name in self._readers
            else read_parquet(self._spark, schema, [])
        )

    def id_marks(self) -> DataFrame:
        """Return the ``highest_id`` removed from each table by a deletion, merge, rekey, purge or quarantine."""
        return self.log(ID_HIGH_WATER_MARKS, "table_name string, highest_id bigint")

    def used_ids(self, name: str) -> DataFrame:
        """Return a table's primary keys and high-water mark. IDs above their maximum have never been used."""
        keys = self.table(name).select(get_primary_key(name))
        if ID_HIGH_WATER_MARKS not in self._readers:
            return keys
        return keys.union(
            self.id_marks().filter(col("table_name") == name).select("highest_id")
        )

    def rows(
        self, name: str, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return the primary key and ``columns`` of the rows matching ``where``, deduplicated."""
        df = self.table(name) if where is None else self.table(name).filter(where)
        df = df.select(get_primary_key(name), *columns)
        return df.distinct() if name in self._with_copies else df

    def rows_by_key(
        self, name: str, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Like ``rows``, but deduplicate by primary key so that a join on that key can reuse the shuffle."""
        df = self.table(name) if where is None else self.table(name).filter(where)
        df = df.select(get_primary_key(name), *columns)
        return (
            df.dropDuplicates([get_primary_key(name)])
            if name in self._with_copies
            else df
        )

    def whole_rows(self, name: str) -> DataFrame:
        """Return the deduplicated table with all its columns."""
        return (
            self.table(name).distinct()
            if name in self._with_copies
            else self.table(name)
        )

    def customers(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        return self.rows("customers", *columns, where=where)

    def accounts(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        return self.rows("accounts", *columns, where=where)

    def cards(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.rows("cards", *columns, where=where)

    def fees(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.rows("fees", *columns, where=where)

    def bills(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.rows("fee_bills", *columns, where=where)

    def loans(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.rows("loans", *columns, where=where)

    def payments(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        return self.rows("payments", *columns, where=where)

    def movements(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        return self.rows("card_movements", *columns, where=where)

    def transfers(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        return self.rows("transfers", *columns, where=where)

    def changes(
        self, entity: str, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return the changes for one entity type. For ``payment``, these are the payment history."""
        entity_filter = col("entity") == entity
        return self.rows(
            "row_changes",
            *columns,
            where=entity_filter if where is None else entity_filter & where
        )

    def requests(self, request_type: str, *columns: str | Column) -> DataFrame:
        return self.rows(
            "requests", *columns, where=col("request_type") == request_type
        )

    def lookups(self, kind: str, *columns: str, **aliases: str | Column) -> DataFrame:
        """Return lookup rows of one kind, with ``code`` aliased to the join key used by other tables."""
        code = col("code").alias(CODE_COLUMNS.get(kind, kind))
        return (
            self.table("lookups")
            .filter(col("kind") == kind)
            .select(code, *columns, *alias_columns(**aliases))
        )

    def codes(self, kind: str, *columns: str, **aliases: str | Column) -> DataFrame:
        """Return ``lookups`` for joining to a large table, with a broadcast hint if small enough."""
        return self.broadcast_if_small(self.lookups(kind, *columns, **aliases))

    def broadcast_if_small(self, lookups: DataFrame) -> DataFrame:
        """Broadcast lookup rows if the table's files are small; otherwise allow a shuffle join."""
        return broadcast(lookups) if self._lookups_are_small() else lookups


# Input to read-only entry points: an extract directory, a warehouse path or an open Bank.
Source = str | Bank


def read_parquet(
    spark: SparkSession, schema: str | StructType, paths: list[str]
) -> DataFrame:
    """Read Parquet files with an explicit schema, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)
