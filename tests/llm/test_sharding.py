import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from bankspark.llm import sharding
from bankspark.llm.queries import balanced_shards
from bankspark.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
)
from tests.support import make_df, get_physical_plan


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimise the largest shard size over all contiguous splits using dynamic programming."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_shard_sizes(assignments: list[tuple], num_shards: int) -> list[int]:
    """Validate ``shard, slot, group, size`` rows and return the size of each shard."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = [0] * num_shards
    assignments = sorted(assignments, key=lambda row: row[:2])
    for shard, slot, group, size in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_group[group].add(shard)
        shard_sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    group_sizes = [
        sum(row[3] for row in rows)
        for _, rows in groupby(assignments, key=lambda row: row[2])
    ]
    assert len(group_sizes) == len(shards_by_group)
    assert max(shard_sizes) == optimal_max_shard_size(group_sizes, num_shards)
    return shard_sizes


def test_shards_are_optimally_balanced_for_document_order(spark, small):
    texts = dict(read_rows(small, "documents", "doc_id", "text"))
    result_df = balanced_shards(spark, small)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert collect_multiset(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(expected)
    assert (
        min(
            validate_shard_sizes(
                [
                    (row.shard, row.slot, texts[row.doc_id], row.size)
                    for row in result_df.collect()
                ],
                40,
            )
        )
        > 0
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


@pytest.mark.parametrize("shards", [1, 7, 900])
def test_finds_optimal_split_with_coarse_size_summary(
    spark, tiny_blocks, monkeypatch, shards
):
    monkeypatch.setattr(sharding, "OUTLINE_STRETCHES", 1)
    rng = random.Random(shards)
    rows = [
        (rng.randrange(1000), int(rng.paretovariate(1.5) * 100)) for _ in range(1000)
    ]
    assigned_df = assign_shards(
        make_df(spark, "key long, n long", rows),
        shards,
        group=col("key"),
        size=col("n"),
    )
    validate_shard_sizes(
        assigned_df.select("shard", "slot", "row.key", "size").collect(), shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark, tiny_blocks):
    rows = [(n, "copy" if n % 3 == 0 else f"{n:04}") for n in range(600)]
    assigned_df = assign_shards(make_documents_df(spark, rows), 10).select(
        "shard", "slot", "row.text", "size"
    )
    *other_sizes, max_size = sorted(validate_shard_sizes(assigned_df.collect(), 10))
    assert max_size == 200 * 20
    assert other_sizes[0] > 0 and other_sizes[-1] <= 400 * 20 / 8


def test_edge_case_rows(spark):
    assigned_df = assign_shards(make_documents_df(spark, make_edge_case_rows()), 3)
    expected = [
        (doc_id, text, len((text or "").encode()) + 16)
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(
        assigned_df, "row.doc_id", "row.text", "size"
    ) == to_multiset(expected)
    validate_shard_sizes(
        assigned_df.selectExpr(
            "shard", "slot", "coalesce(row.text, '')", "size"
        ).collect(),
        3,
    )


def test_writes_all_rows_in_shard_and_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, make_edge_case_rows()), 3, str(tmp_path / "shards")
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == to_multiset(make_edge_case_rows())
    assert sorted(path.name for path in tmp_path.glob("shards/*=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assigned_df = assign_shards(
        make_documents_df(spark, make_edge_case_rows()).drop("shard"), 3
    )
    expected = assigned_df.sort("shard", "slot").select("row.text").collect()
    assert [
        (text,)
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == expected


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).count() == 0
