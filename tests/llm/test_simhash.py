import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from bankspark.llm import hamming_trie
from bankspark.llm.hamming_trie import find_spanning_edges
from bankspark.llm.queries import simhash_groups
from bankspark.llm.simhash import drop_near_duplicates, find_simhash_components
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
    reference_component_ids,
)
from tests.support import find_connected_components


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
            ),
        )
    )


def test_components_match_brute_force(spark, small):
    expected = reference_components(read_rows(small, "documents", "doc_id", "text"))
    assert len({component for _, _, component in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert collect_multiset(
        simhash_groups(spark, small), "doc_id", "fingerprint", "component_id"
    ) == to_multiset(expected_hex)


def test_edge_case_rows(spark):
    component_rows = find_simhash_components(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in component_rows
    ]
    assert to_multiset(unsigned_rows) == to_multiset(
        reference_components(make_edge_case_rows())
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == to_multiset(
        zip([1, 4, 5, 6, 7, 8, 9, None, -(2**63)])
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("budget", "run_leaves", "subtrie_leaves"),
    [(4, 10_000, 512), (4, 40, 512), (2, 64, 1e-5), (0, 64, 512)],
)
def test_trie_join_components_match_brute_force(
    spark, monkeypatch, budget, run_leaves, subtrie_leaves
):
    monkeypatch.setattr(hamming_trie, "SUBTRIE_LEAVES", subtrie_leaves)
    monkeypatch.setattr(hamming_trie, "STEP_PAIRS", 100)
    rng = random.Random(budget)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        for _ in range(900)
    )
    fingerprints = np.array(
        list(
            {
                rng.choice([centres[2], rng.choice(centres)]) ^ mask
                for mask in flip_masks
            }
        ),
        np.uint64,
    )
    matching_pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= budget, 1)
    )
    signed_fingerprints = fingerprints.view(np.int64)

    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        budget,
        run_leaves,
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        signed_fingerprints[matching_pairs].tolist()
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster_df = spark.range(2**11).toDF("fingerprint")
    edges = find_spanning_edges(cluster_df, 4).collect()
    assert len({vertex for edge in edges for vertex in edge}) == 2**11
    assert len(edges) < 5 * 2**11
