"""Split a corpus into a given number of shards, minimizing the size of the largest shard.

Groups of rows that must stay together are ordered by hash, which also shuffles the corpus. A binary
search finds the smallest capacity at which greedily packing the groups in that order fits them into
the available shards. The boundaries of that packing are the result.

The search never collects all groups. It runs on a histogram of the groups' end offsets in bytes:
ranges for which only the first and last offsets are known, and within which a boundary may fall
anywhere. This can only underestimate the required capacity. Spark then refines the few ranges that
contain a boundary until every boundary is an actual group end, so the result is exact. All
distributed work runs inside the JVM.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from bankspark.llm.frames import stored, text_of
from bankspark.operators.joins import join_aggregate
from bankspark.operators.ordered import OrderedGroups

# Bytes per document in addition to its text.
RECORD_OVERHEAD = 16

# Each histogram pass collects about this many offset ranges, or 8 per shard if that is more.
OUTLINE_STRETCHES = 8_192


class _OffsetRange(NamedTuple):
    """Histogram bin: the min, max and count (``ends``) of end offsets that differ only in their lowest ``bits`` bits."""

    first: int
    last: int
    ends: int
    bits: int


def document_size() -> Column:
    return octet_length(text_of()).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *payload_cols: Column | str,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return ``row, size, shard, slot`` for each row, where ``row`` is a struct of ``payload_cols``.

    By default, rows are grouped by identical text, sized by ``document_size``, and keep all columns.
    Null text is treated as empty, and a size that is null or below 1 counts as 1. Slots are
    consecutive from 0 within each shard. A group's rows, including duplicates, get adjacent slots
    in an order determined by their payload values. A group larger than an even share gets its own
    shard, and the rest are balanced across the other shards. With too few groups, the last shards stay empty.
    Payload columns may have any name and contain nulls. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = docs.select(
        struct(*payload_cols or "*").alias("row"),
        unhex(md5((text_of() if group is None else to_json(array(group))))).alias(
            "group"
        ),
        greatest(
            document_size() if size is None else size.cast("bigint"), lit(1)
        ).alias("size"),
    )
    rows = stored(
        rows.withColumns(
            {"tie": xxhash64(to_json("row")), "copy": monotonically_increasing_id()}
        )
    )
    ordered = OrderedGroups.of(rows, None, "group", "tie", "copy").with_running_totals(
        end="size", place=lit(1)
    )
    ordered = stored(ordered.rows.drop("tie", "copy"))

    boundaries = _find_minimax_boundaries(
        stored(ordered.groupBy("group").agg(F.max("end").alias("end")).select("end")),
        num_shards,
    )
    sharded = _with_shard(ordered, boundaries)
    shard_starts = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    return join_aggregate(sharded, shard_starts, "shard").selectExpr(
        "row", "size", "shard", "place - first AS slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the rows to the new directory ``path`` as Parquet, partitioned by ``shard`` and sorted by slot.

    Any existing ``shard`` column is replaced.
    """
    sorted_rows = stored(assign_shards(docs.drop("shard"), num_shards)).sort(
        "shard", "slot"
    )
    sorted_rows.select("shard", "row.*").write.partitionBy("shard").parquet(path)


def _find_minimax_boundaries(end_offsets: DataFrame, num_shards: int) -> list[int]:
    """Return the shard end offsets that minimize the largest shard."""
    total_size = end_offsets.agg(F.max("end")).first()[0] or 0
    refinement_bits = max(3, (OUTLINE_STRETCHES // num_shards).bit_length() - 1)
    bits = max(0, (total_size // num_shards).bit_length() - refinement_bits)
    histogram = sorted(
        [
            _OffsetRange(0, 0, 1, 0),
            *_collect_offset_ranges(end_offsets.withColumn("bits", lit(bits))),
        ]
    )
    while True:
        capacity = bisect_left(
            range(total_size),
            True,
            key=lambda capacity: _fill_shards_greedily(histogram, capacity, num_shards)[
                -1
            ]
            == total_size,
        )
        boundaries = _fill_shards_greedily(histogram, capacity, num_shards)
        range_by_boundary = {
            boundary: histogram[_find_range_index(histogram, boundary)]
            for boundary in boundaries
        }
        unresolved = {
            offset_range
            for boundary, offset_range in range_by_boundary.items()
            if offset_range.first < boundary < offset_range.last
        }
        if not unresolved:
            return boundaries
        histogram = sorted(
            [
                *(set(histogram) - unresolved),
                *_collect_offset_ranges(
                    _refine_offset_ranges(end_offsets, unresolved, refinement_bits)
                ),
            ]
        )


def _collect_offset_ranges(end_offsets: DataFrame) -> list[_OffsetRange]:
    ranges = end_offsets.groupBy("bits", expr("shiftright(end, bits)"))
    ranges = ranges.agg(
        F.min("end").alias("first"),
        F.max("end").alias("last"),
        count("*").alias("ends"),
    )
    return [
        _OffsetRange(*row) for row in ranges.select(*_OffsetRange._fields).collect()
    ]


def _refine_offset_ranges(
    end_offsets: DataFrame, ranges: set[_OffsetRange], refinement_bits: int
) -> DataFrame:
    """Return the end offsets within ``ranges``, each with its range's ``bits`` reduced by ``refinement_bits``."""
    prefixes = defaultdict(list)
    for offset_range in ranges:
        prefixes[offset_range.bits].append(str(offset_range.first >> offset_range.bits))
    cases = (
        f"WHEN shiftright(end, {bits}) IN ({', '.join(values)}) THEN {max(0, bits - refinement_bits)}"
        for bits, values in prefixes.items()
    )
    return end_offsets.withColumn("bits", expr(f"CASE {' '.join(cases)} END")).dropna()


def _find_range_index(histogram: list[_OffsetRange], offset: int) -> int:
    return (
        bisect_right(histogram, offset, key=lambda offset_range: offset_range.first) - 1
    )


def _fill_shards_greedily(
    histogram: list[_OffsetRange], capacity: int, num_shards: int
) -> list[int]:
    """Return the shard end offsets when each shard is filled up to ``capacity``, taking at least one group."""
    boundaries, boundary = [], 0
    for _ in range(num_shards):
        index = _find_range_index(histogram, boundary + capacity)
        first, last, num_ends, _ = histogram[index]
        next_boundary = (
            last
            if boundary + capacity >= last
            else boundary + capacity if num_ends > 2 else first
        )
        if next_boundary == boundary < histogram[-1].last:
            next_boundary = last if boundary < last else histogram[index + 1].first
        boundaries.append(boundary := next_boundary)
    return boundaries


def _with_shard(rows: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add a ``shard`` column: the number of boundaries below each row's ``end``, found by binary search."""
    boundary_array = split(lit(" ".join(map(str, boundaries))), " ").cast(
        "array<bigint>"
    )
    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) < col("end"), index + stride
        ).otherwise(index)

    return rows.withColumn("shard", aggregate(strides, lit(0), advance_index))
