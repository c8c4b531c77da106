"""Window functions over groups of any size.

A standard window processes each group in one task. Here, oversized groups are split into blocks of
consecutive rows. The window runs within each block, starting from an extra carry row that holds the
state of the preceding blocks. All rows are processed, and results do not depend on block boundaries.

Block size is independent of table size. Boundaries and carry rows stay in DataFrames: they are never
collected to the driver, and if a group has too many of them, they are split into blocks recursively.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bankspark.functions.columns import ColumnOrName, to_column
from bankspark.functions.money import zero_if_null
from bankspark.session import get_shuffle_partitions
from bankspark.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.bankspark.blockRows"
DEFAULT_BLOCK_ROWS = 20_000

# Approximate maximum number of blocks per task, used to choose the partition count.
BLOCKS_PER_TASK = 50

# Rows sampled per block to estimate group sizes and choose block boundaries.
SAMPLES_PER_BLOCK = 32

# Block size for the narrow DataFrames of samples and carry rows.
INDEX_BLOCK_ROWS = 100_000

# Boundaries per page of the search tree that assigns rows to blocks. Must be a power of two.
BOUNDARIES_PER_PAGE = 256

BLOCK_COL = "_block"
_IS_BOUNDARY_COL = "_is_cut"
_GLOBAL_KEY_COL = "_whole_table"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered within each group, with chainable window operations.

    ``blocked`` holds the rows with their block index in ``BLOCK_COL``, numbered consecutively from 0.
    ``last_block`` is the highest block index in any group, or 0 if no group was split.
    """

    blocked: DataFrame
    key: str
    order: tuple[ColumnOrName, ...]
    block_rows: int
    last_block: int = 0
    estimated_rows: float = 0
    depth: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str | None,
        *order: ColumnOrName,
        block_rows: int | None = None,
    ) -> "OrderedGroups":
        """Group by ``key``, or globally if it is None. ``order`` is ascending and must end with a unique id.

        Runs a lightweight job to estimate the largest group's size, and a few more if any group must be split.
        """
        if key is None:
            # Catalyst would constant-fold a literal key and turn joins on it into nested loop joins.
            rows = rows.withColumn(_GLOBAL_KEY_COL, pmod(F.hash(order[-1]), lit(1)))
            key = _GLOBAL_KEY_COL
        block_rows = block_rows or int(
            rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        return cls(
            rows.withColumn(BLOCK_COL, lit(0)), key, order, block_rows
        )._cut_if_large()

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding internal ones."""
        return self.blocked.drop(BLOCK_COL, _IS_BOUNDARY_COL, _GLOBAL_KEY_COL)

    @property
    def partitions(self) -> int:
        """The partition count for the estimated rows, at least the session's shuffle partition count."""
        required_partitions = math.ceil(
            self.estimated_rows / (self.block_rows * BLOCKS_PER_TASK)
        )
        return max(
            required_partitions, get_shuffle_partitions(self.blocked.sparkSession)
        )

    def with_running_total(self, name: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the running total of a non-null value within each group, including the current row."""
        return self.with_running_totals(**{name: value})

    def with_running_totals(self, **values: ColumnOrName) -> "OrderedGroups":
        """Add one running total column per keyword in a single pass."""
        input_cols = {name: f"_part_{name}" for name in values}
        rows = self.blocked.withColumns(
            {input_cols[name]: to_column(value) for name, value in values.items()}
        )
        if self.last_block:
            block_sums = self._summaries(
                rows,
                *(
                    F.sum(column).alias(f"_sum_{name}")
                    for name, column in input_cols.items()
                ),
            )
            totals_df = block_sums.with_running_totals(
                **{name: f"_sum_{name}" for name in values}
            ).blocked
            offsets = {
                f"_carry_{name}": col(name) - col(f"_sum_{name}") for name in values
            }
            rows = self._after_carries(rows, totals_df, offsets)
        window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self._dealt(rows).withColumns(
            {name: F.sum(column).over(window) for name, column in input_cols.items()}
        )
        if self.last_block:
            adjusted_totals = {
                name: col(name) + zero_if_null(F.sum(f"_carry_{name}").over(window))
                for name in values
            }
            rows = rows.withColumns(
                {
                    name: total.cast(rows.schema[name].dataType)
                    for name, total in adjusted_totals.items()
                }
            )
        return self._keeping(rows, *values)

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based bigint row number within each group."""
        return self.with_running_total(name, lit(1))

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's columns, which is null only on a group's first row."""
        return self.with_latest_before(**{name: struct(*columns)})

    def with_latest_before(self, **values: ColumnOrName) -> "OrderedGroups":
        """Add one column per keyword with the last non-null value from the group's preceding rows, in one pass."""
        rows, values = self.blocked, {
            name: to_column(value) for name, value in values.items()
        }
        if self.last_block:
            sort_keys = {
                name: when(value.isNotNull(), self._position())
                for name, value in values.items()
            }
            last_values = [
                max_by(value, sort_keys[name]).alias(f"_end_{name}")
                for name, value in values.items()
            ]
            summaries = self._summaries(rows, *last_values)
            previous_df = summaries.with_latest_before(
                **{f"_before_{name}": f"_end_{name}" for name in values}
            ).blocked
            rows = self._after_carries(
                rows,
                previous_df,
                {f"_carry_{name}": col(f"_before_{name}") for name in values},
            )
            for name, value in values.items():
                values[name] = when(col("_is_carry"), col(f"_carry_{name}")).otherwise(
                    value
                )
        window = self._in_block().rowsBetween(Window.unboundedPreceding, -1)
        previous_values = {
            name: last(value, ignorenulls=True).over(window)
            for name, value in values.items()
        }
        return self._keeping(self._dealt(rows).withColumns(previous_values), *values)

    def _position(self) -> Column:
        return struct(*self.order) if len(self.order) > 1 else to_column(self.order[0])

    def _is_dealt(self) -> bool:
        return self.last_block > 0 or self.partitions > get_shuffle_partitions(
            self.blocked.sparkSession
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Distribute each group's blocks across partitions round-robin.

        Hash partitioning would put some blocks in the same partition, and a window alone would reuse
        the partitioning by key from an upstream join.
        """
        if not self._is_dealt():
            return rows
        partition_id = pmod(
            F.hash(self.key).cast("bigint") + col(BLOCK_COL), lit(self.partitions)
        ).cast("int")
        return rows.withColumn("_slot", partition_id).repartitionById(
            self.partitions, "_slot"
        )

    def _in_block(self) -> WindowSpec:
        window = (
            Window.partitionBy(self.key, BLOCK_COL, "_slot")
            if self._is_dealt()
            else Window.partitionBy(self.key)
        )
        return window.orderBy(
            *([desc("_is_carry")] if self.last_block else []), *self.order
        )

    def _summaries(self, rows: DataFrame, *aggregates: Column) -> "OrderedGroups":
        """Aggregate each block of a split group into one row, ordered by the block index ``_summarised``."""
        summaries_df = (
            rows.filter(_IS_BOUNDARY_COL)
            .groupBy(self.key, col(BLOCK_COL).alias("_summarised"))
            .agg(*aggregates)
        )
        block_index = expr(f"CAST(_summarised DIV {INDEX_BLOCK_ROWS} AS int)")
        blocked_df = summaries_df.withColumns(
            {BLOCK_COL: block_index, _IS_BOUNDARY_COL: lit(True)}
        )
        last_block = self.last_block // INDEX_BLOCK_ROWS
        estimated_blocks = self.estimated_rows / self.block_rows
        return OrderedGroups(
            blocked_df,
            self.key,
            ("_summarised",),
            INDEX_BLOCK_ROWS,
            last_block,
            estimated_blocks,
        )

    def _after_carries(
        self, rows: DataFrame, summaries_df: DataFrame, carry_cols: dict[str, Column]
    ) -> DataFrame:
        """Add a carry row to each summarized block. It holds only ``carry_cols`` and sorts first."""
        carry_df = summaries_df.withColumns(
            {**carry_cols, BLOCK_COL: col("_summarised"), "_is_carry": lit(True)}
        )
        return rows.unionByName(
            carry_df.select(self.key, BLOCK_COL, "_is_carry", *carry_cols),
            allowMissingColumns=True,
        )

    def _keeping(self, rows: DataFrame, *added_cols: str) -> "OrderedGroups":
        if self.last_block:
            rows = rows.filter(isnull("_is_carry"))
        return replace(
            self,
            blocked=rows.select(*dict.fromkeys([*self.blocked.columns, *added_cols])),
        )

    def _cut_if_large(self) -> "OrderedGroups":
        """Split oversized groups into blocks. Rows are sampled by id hash, so retries are deterministic."""
        samples_per_block = max(1, min(SAMPLES_PER_BLOCK, self.block_rows // 4))
        uniform_hash = (
            shiftrightunsigned(xxhash64(self.order[-1], lit(self.depth)), 11) / 2.0**53
        )
        sample_df = self.blocked.filter(
            uniform_hash < samples_per_block / self.block_rows
        )
        sample_df = sample_df.select(
            col(self.key).alias("_cut_key"), self._position().alias("_start")
        )
        counts_df = sample_df.groupBy("_cut_key").count()
        max_samples, total_samples = counts_df.agg(
            zero_if_null(F.max("count")), zero_if_null(F.sum("count"))
        ).first()
        unsplit_groups = replace(
            self, estimated_rows=total_samples * self.block_rows / samples_per_block
        )
        if max_samples < 2 * samples_per_block:
            return unsplit_groups

        sample_groups = OrderedGroups(
            sample_df.withColumn(BLOCK_COL, lit(0)),
            "_cut_key",
            ("_start",),
            INDEX_BLOCK_ROWS,
            0,
            total_samples,
        )
        if max_samples >= 2 * INDEX_BLOCK_ROWS:
            sample_groups = replace(
                sample_groups,
                blocked=materialize(sample_groups.blocked),
                depth=self.depth + 1,
            )._cut_if_large()
        boundaries_df = sample_groups.with_row_number("_draw").rows.filter(
            f"_draw > 1 AND (_draw - 1) % {samples_per_block} = 0"
        )
        boundaries_df = boundaries_df.selectExpr(
            "_cut_key",
            "_start",
            f"CAST((_draw - 1) DIV {samples_per_block} AS int) AS _cut",
        )
        return replace(
            unsplit_groups, last_block=(max_samples - 1) // samples_per_block
        )._cut_at(boundaries_df)

    def _cut_at(self, boundaries_df: DataFrame) -> "OrderedGroups":
        """Assign rows to blocks via the boundary tree: a join fetches each page, and a binary search picks the next."""
        strides = [
            BOUNDARIES_PER_PAGE**level
            for level in range(32)
            if BOUNDARIES_PER_PAGE**level <= self.last_block
        ]
        if len(strides) > 1:
            boundaries_df = materialize(boundaries_df)
        rows = self.blocked.withColumns(
            {"_position": self._position(), _IS_BOUNDARY_COL: lit(False)}
        )
        for stride in reversed(strides):
            page_span = stride * BOUNDARIES_PER_PAGE
            pages_df = boundaries_df.filter(
                f"_cut % {stride} = 0 AND _cut % {page_span} > 0"
            )
            pages_df = pages_df.groupBy(
                col("_cut_key").alias("_page_key"),
                expr(f"_cut - _cut % {page_span} AS _page"),
            )
            pages_df = materialize(
                pages_df.agg(sort_array(collect_list("_start")).alias("_cuts"))
            )
            join_condition = col(self.key).eqNullSafe(col("_page_key")) & (
                col(BLOCK_COL) == col("_page")
            )
            rows = rows.join(pages_df, join_condition, "left").withColumn(
                "_passed", lit(0)
            )
            for bit in reversed(
                range(
                    min(BOUNDARIES_PER_PAGE - 1, self.last_block // stride).bit_length()
                )
            ):
                # Reference the previous step only twice, because Catalyst inlines every step when tracing a join key.
                step = (
                    f"IF(get(_cuts, _passed + {2**bit - 1}) <= _position, {2**bit}, 0)"
                )
                rows = rows.withColumn("_passed", expr(f"_passed + {step}"))
            block_cols = {
                BLOCK_COL: expr(f"{BLOCK_COL} + _passed * {stride}"),
                _IS_BOUNDARY_COL: col(_IS_BOUNDARY_COL) | isnotnull("_cuts"),
            }
            rows = rows.withColumns(block_cols).drop("_passed", *pages_df.columns)
        return replace(self, blocked=rows.drop("_position"))
