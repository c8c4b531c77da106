import hashlib
import random
import re
import string
from collections import defaultdict

import pytest

from bankspark.llm import frames, phrase_index
from bankspark.llm.decontamination import (
    find_benchmark_overlap,
    drop_contaminated,
    find_overlap_in_index,
)
from bankspark.llm.phrase_index import (
    find_phrases,
    get_indexed_documents,
    build_postings,
    read_index,
    write_index,
)
from bankspark.llm.queries import benchmark_contamination
from bankspark.session import session_settings
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import get_physical_plan

# Synthetic benchmark items.
EDGE_CASE_ITEMS = [(1, None), (2, "?!"), (3, "ONE"), (None, "école İstanbul")]
EDGE_CASE_ITEMS += [(10, generate_text(8, 12)), (9, generate_text(8, 25)), (9, "one")]


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlap(
    docs: list[tuple], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Compute ``(doc_id, n_words, hit positions, item IDs)`` per document by brute-force n-gram lookup."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            items_by_ngram[words[start : start + width]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, items_by_ngram))
    overlap = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_items |= item_ids
        overlap.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_items))
        )
    return overlap


def run_spark_overlap(
    spark, docs: list[tuple], items: list[tuple], **kwargs
) -> list[tuple]:
    return collect_overlap(
        find_benchmark_overlap(
            make_documents_df(spark, docs),
            make_documents_df(spark, items, "item_id"),
            **kwargs,
        )
    )


def collect_overlap(overlap_df) -> list[tuple]:
    rows = overlap_df.collect()
    assert all(
        hit.end < next_hit.start
        for row in rows
        for hit, next_hit in zip(row.hits, row.hits[1:])
    )
    return [
        (
            row.doc_id,
            row.n_words,
            [pos for hit in row.hits for pos in range(*hit)],
            row["items"],
        )
        for row in rows
    ]


def test_sample_matches_reference_without_python_udfs(spark, small, monkeypatch):
    plans, materialize = [], frames.materialize

    def materialize_spy(df, *args):
        plans.append(get_physical_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    reference_rows = reference_overlap(
        read_rows(small, "documents", "doc_id", "text"),
        read_rows(small, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, items in reference_rows
    ]
    result_df = benchmark_contamination(spark, small)
    assert any(row[-1] for row in expected)
    assert collect_multiset(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result_df)]),
    )


@pytest.mark.parametrize("broadcast_rows", [-1, frames.BROADCAST_ROWS])
def test_small_vocabulary_matches_reference(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    docs, items = (
        [(n, " ".join(rng.choices("abCD", k=rng.randrange(size)))) for n in range(20)]
        for size in (60, 8)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(
            run_spark_overlap(spark, docs, items, window_words=4)
        ) == to_multiset(reference_overlap(docs, items, 4))


def test_large_phrase_set_shuffles_only_rarest_term_postings(
    spark, tmp_path, monkeypatch
):
    texts = [(n, "the " * 2000 + f"of the rare{n * 100_000} end") for n in range(8)]
    build_postings(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    plans = []
    materialize = frames.materialize
    phrases_df = spark.range(500_000).selectExpr(
        "id AS phrase_id", "array('the', 'rare' || id, 'end') AS terms"
    )
    filtered_dfs, prefilter = [], phrase_index._sifted
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    monkeypatch.setattr(
        phrase_index,
        "_sifted",
        lambda *args: filtered_dfs.append(prefilter(*args)) or filtered_dfs[-1],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_phrases(index_df, phrases_df)

    assert collect_multiset(matches_df, "phrase_id", "start") == to_multiset(
        (n * 100_000, 2001) for n in range(5)
    )
    # Every join must apply the prefilter between the index scan and the first shuffle.
    plans_above_scan = [
        re.split(r"FileScan parquet \[term#\d+,doc_key", plan)[0]
        for plan in plans[1::2]
    ]
    pre_shuffle_plans = [
        operators.split("Exchange hash")[-1] for operators in plans_above_scan
    ]
    assert len(pre_shuffle_plans) == 3 and all(
        "BroadcastHashJoin [word" in fragment for fragment in pre_shuffle_plans
    )
    assert "SortMergeJoin [term" in plans[1] and filtered_dfs[1].count() < 20


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "FILTER_WORDS", 1)
    assert to_multiset(
        run_spark_overlap(spark, make_edge_case_rows(), EDGE_CASE_ITEMS)
    ) == to_multiset(reference_overlap(make_edge_case_rows(), EDGE_CASE_ITEMS))


def test_full_index_supports_phrase_and_proximity_queries(spark):
    texts = [
        "a red fox runs",
        "red fox, quickly runs",
        "red fox very very quickly runs",
        "fox red runs",
        "red runs",
    ]
    index_df = build_postings(make_documents_df(spark, list(enumerate(texts))))
    phrases_df = spark.createDataFrame(
        [(7, ["red", "fox", "runs"]), (8, ["red", "hen"])], ["phrase_id", "terms"]
    )
    matches_df = find_phrases(index_df, phrases_df, slack=2).join(
        get_indexed_documents(index_df), "doc_key"
    )
    expected = [(0, 7, 1, 0), (1, 7, 0, 1), (3, 7, -1, 2)]
    assert collect_multiset(
        matches_df, "doc_id", "phrase_id", "start", "distance"
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_persisted_index_supports_new_benchmark(spark, tmp_path, rows):
    path = str(tmp_path / "index")
    write_index(make_documents_df(spark, rows), path)
    overlap_df = find_overlap_in_index(
        path, make_documents_df(spark, EDGE_CASE_ITEMS, "item_id")
    )
    assert to_multiset(collect_overlap(overlap_df)) == to_multiset(
        reference_overlap(rows, EDGE_CASE_ITEMS)
    )


def test_read_index_prunes_partitions_by_query_terms(spark, tmp_path):
    path = str(tmp_path / "index")
    write_index(
        make_documents_df(spark, [(1, "a red fox runs"), (2, "a Red hen")]), path
    )
    index_df = read_index(
        spark,
        path,
        spark.createDataFrame([(7, ["red", "fox"])], ["phrase_id", "terms"]),
    )
    assert collect_multiset(index_df, "term", "position") == {
        (None, -1): 2,
        ("red", 1): 2,
        ("fox", 2): 1,
    }
    assert re.search(r"PartitionFilters: \[shard#\d+ IN", get_physical_plan(index_df))


def test_inserted_word_produces_only_near_match(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d e extra f g h i j")])
    (row,) = find_benchmark_overlap(
        docs_df, make_documents_df(spark, [(5, "a b c d e f g h i j")], "item_id")
    ).collect()
    assert (row.hits, row["items"], row.near_items) == ([], [], ["5"])


def test_edge_cases_match_reference(spark):
    assert to_multiset(
        run_spark_overlap(spark, make_edge_case_rows(), EDGE_CASE_ITEMS)
    ) == to_multiset(reference_overlap(make_edge_case_rows(), EDGE_CASE_ITEMS))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (make_edge_case_rows(), EDGE_CASE_ITEMS),
        (make_edge_case_rows(), []),
        ([], EDGE_CASE_ITEMS),
    ],
)
def test_only_contaminated_rows_are_dropped(spark, rows, items):
    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_documents_df(spark, items, "item_id"))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row
        for row, (_, _, hits, _) in zip(rows, reference_overlap(rows, items))
        if not hits
    ]
    assert collect_multiset(clean_df, "doc_id", "text") == to_multiset(expected)
