import random
import re
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
import xxhash

from bankspark.llm import spot_matching
from bankspark.llm.queries import spot_signature_classes
from bankspark.llm.spot_matching import find_near_duplicate_classes, with_class_ids
from bankspark.llm.spot_signatures import (
    ANCHORS,
    SpotRule,
    compare_versions,
    jaccard_similarity,
    compute_column_signatures,
    compute_spot_signatures,
)
from bankspark.llm.words import ALPHANUMERIC_WORD
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
    reference_component_ids,
)


def plain_hash(*words: str | None) -> int:
    """Hash a word chain to a signed 64-bit signature, using zero as the hash of a missing word."""
    value = 0
    for word in words:
        value = (value ^ value >> 32) * 0x9E3779B97F4A7C15 + (
            xxhash.xxh3_64_intdigest(word.encode()) if word else 0
        )
        value %= 2**64
    return value - 2**64 * (value >= 2**63)


def plain_signatures(text: str | None) -> set[int]:
    words = [word.lower() for word in re.findall(ALPHANUMERIC_WORD, text or "")]
    content_words = [word for word in words if word not in ANCHORS]
    signatures = set()
    fallbacks = {
        *map(plain_hash, words),
        *(plain_hash(*pair) for pair in pairwise(words)),
    }
    content_index = 0
    for is_anchor, word_run in groupby(words, ANCHORS.__contains__):
        word_run = list(word_run)
        for word in word_run:
            content_index += not is_anchor
            chain = content_words[content_index + 1 : content_index + 6 : 2]
            if len(chain) >= (1 if is_anchor else 3):
                is_spot = is_anchor or len(word_run) > 6 + plain_hash(word) % 2**64 % 12
                (signatures if is_spot else fallbacks).add(
                    plain_hash(word, *[*chain, None, None, None][:3])
                )
    return signatures.union(
        sorted(fallbacks - signatures)[: max(0, 30 - len(signatures))]
    )


def fingerprint(text: str) -> set[int]:
    return set(SpotRule().signatures(pa.array([text]))[0])


def overlap(left: str, right: str) -> float:
    return len(fingerprint(left) & fingerprint(right)) / len(
        fingerprint(left) | fingerprint(right)
    )


def reference_clusters(
    ids: list, signature_sets: list[set], threshold: float
) -> list[tuple]:
    def is_similar(i: int, j: int) -> bool:
        num_shared = len(signature_sets[i] & signature_sets[j])
        return (
            signature_sets[i] == signature_sets[j]
            or num_shared
            / (len(signature_sets[i]) + len(signature_sets[j]) - num_shared)
            >= threshold
        )

    return list(zip(ids, reference_component_ids(ids, is_similar)))


def test_jaccard_similarity_matches_hand_computed_values(spark):
    pairs = [
        ("The cat sat; the dog ran", "Home | News | THE cat, sat the dog ran", 1.0),
        ("the cat sat the dog ran", "the cat sat the dog slept", 1 / 3),
        ("the cat is fat", "the cat fat", 1 / 2),
        ("red green", "blue black", 0.0),
        (None, "?", 1.0),
        ("", "word", 0.0),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string, expected double")
    signatures_df = compute_column_signatures(
        pairs_df, "a", "b", rule=SpotRule(distance=1, chain=2)
    )
    assert all(
        row[0] == row[1]
        for row in signatures_df.select(
            "expected", jaccard_similarity("a", "b")
        ).collect()
    )


@pytest.mark.parametrize("place", [0, 50, 100])
def test_inserted_anchor_barely_changes_long_list_fingerprint(place):
    items = [f"item{n}" for n in range(100)]
    assert (
        overlap(" ".join(items), " ".join([*items[:place], "the", *items[place:]]))
        > 0.95
    )


def test_inserted_anchor_preserves_minimum_list_similarity():
    for length in range(1, 40):
        items = [f"item{n}" for n in range(length)]
        for position in range(length + 1):
            assert (
                overlap(
                    " ".join(items),
                    " ".join([*items[:position], "the", *items[position:]]),
                )
                > 0.3
            )


@pytest.mark.parametrize("anchor_share", [0, 0.05, 0.2, 0.5])
def test_appended_word_preserves_minimum_similarity(anchor_share):
    rng = random.Random(0)
    for _ in range(5):
        words = [
            "the" if rng.random() < anchor_share else f"w{rng.randrange(9999)}"
            for _ in range(200)
        ]
        for length in range(3, 200):
            assert overlap(" ".join(words[:length]), " ".join(words[: length + 1])) > (
                0.6 if length > 10 else 0.3
            )


def test_texts_with_about_a_dozen_chains_match_after_one_word_edit(data_dir):
    texts = dict(read_rows(str(data_dir / "sf0.1"), "documents", "doc_id", "text"))
    for text in (texts[99], texts[252]):
        assert (
            min(overlap(text, f"The {text}"), overlap(text, f"{text} more"))
            >= spot_matching.JACCARD_THRESHOLD
        )


def test_sample_signatures_match_reference(spark, small):
    rows = read_rows(small, "documents", "doc_id", "text")
    expected = [(doc_id, sorted(plain_signatures(text))) for doc_id, text in rows]
    assert collect_multiset(
        compute_spot_signatures(make_documents_df(spark, rows)), "doc_id", "signatures"
    ) == to_multiset(expected)


@pytest.mark.parametrize("word", ["of", "and", "to", "in", "de", "que", "und", "et"])
def test_common_stop_words_are_anchors(word):
    assert (
        len(
            fingerprint(
                "the " + " ".join(f"{word} left{n} right{n}" for n in range(30))
            )
        )
        == 31
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("the cat", "the dog"),
        ("red green the", "blue black the"),
        ("the cat sat " * 50, "the dog sat " * 50),
    ],
    ids=["short", "bare anchor", "repetitive"],
)
def test_distinct_texts_with_few_chains_score_below_threshold(first, second):
    assert overlap(first, second) < spot_matching.JACCARD_THRESHOLD


def test_short_text_remains_similar_after_edit():
    assert (
        overlap(
            "the quick brown fox jumps over fences",
            "the quick brown fox jumps over walls",
        )
        > 0.5
    )


def test_compare_versions_handles_arbitrary_column_names(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    versions_df = docs_df.selectExpr(
        "*",
        "text || '!' AS edited",
        "NULL AS lost",
        "1 AS `a``b`",
        "2 AS text0",
        "3 AS near_lost",
    )
    result_df = compare_versions(versions_df, "text", "edited", "lost")
    assert set(result_df.columns) == {*versions_df.columns, "near_edited"}
    expected = [
        (doc_id, 1.0, float(not plain_signatures(text)), 1, 2)
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(
        result_df, "doc_id", "near_edited", "near_lost", "`a``b`", "text0"
    ) == to_multiset(expected)


def test_assigns_one_class_id_per_row(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "") for doc_id in (1, 3, 3, 4, None)]
    ).selectExpr("*", "'old' AS class_id")
    classes_df = spark.createDataFrame(
        [(1, 1), (3, 2), (3, 1), (None, 1)], "doc_id long, class_id long"
    )
    expected = [(1, 1), (3, 1), (3, 1), (4, 4), (None, None)]
    assert collect_multiset(
        with_class_ids(docs_df, classes_df), "doc_id", "class_id"
    ) == to_multiset(expected)


def test_sample_classes_match_brute_force(spark, small):
    ids, texts = zip(*read_rows(small, "documents", "doc_id", "text"))
    expected = reference_clusters(ids, list(map(plain_signatures, texts)), 0.8)
    assert len({class_id for _, class_id in expected}) < len(set(texts))
    assert collect_multiset(
        spot_signature_classes(spark, small), "doc_id", "class_id"
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_preserves_classes_of_heavily_overlapping_sets(spark, threshold):
    rng = random.Random(0)
    base_sets = [rng.sample(range(60), size) for size in (4, 5, 10, 16, 20, 25)]
    signature_sets = [
        set(rng.choice(base_sets)) ^ set(rng.sample(range(60), rng.randrange(9)))
        for _ in range(300)
    ]
    signatures_df = spark.createDataFrame(
        list(enumerate(map(sorted, signature_sets))),
        "doc_id long, signatures array<long>",
    )
    expected = reference_clusters(list(range(300)), signature_sets, threshold)
    assert collect_multiset(
        find_near_duplicate_classes(signatures_df, threshold), "doc_id", "class_id"
    ) == to_multiset(expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark, monkeypatch):
    edge_counts = []
    original_labels = spot_matching._labels
    monkeypatch.setattr(
        spot_matching,
        "_labels",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_labels(edges_df),
    )
    cluster_df = spark.range(2000).selectExpr(
        "id AS doc_id", "array_remove(sequence(0, 49), id % 50) || array(100 + id)"
    )
    assert collect_multiset(
        find_near_duplicate_classes(cluster_df.toDF("doc_id", "signatures")), "class_id"
    ) == {(0,): 2000}
    assert max(edge_counts) < 10 * 2000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_rows(spark, rows):
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [plain_signatures(text) for _, text in rows]
    signatures_df = compute_spot_signatures(make_documents_df(spark, rows))
    assert to_multiset(
        (row.doc_id, len(row.signatures)) for row in signatures_df.collect()
    ) == to_multiset(zip(ids, map(len, signature_sets)))
    assert collect_multiset(
        find_near_duplicate_classes(signatures_df), "doc_id", "class_id"
    ) == to_multiset(reference_clusters(ids, signature_sets, 0.8))
