import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bankspark.catalog import equivalent_sql
from bankspark.llm import divergence
from bankspark.llm.arrays import lengths_to_offsets
from bankspark.llm.divergence import compute_source_divergence
from bankspark.llm.pattern_tree import PatternTree
from bankspark.llm.queries import source_divergence_audit
from bankspark.session import session_settings
from tests.llm.corpora import to_multiset, make_edge_case_rows, with_clashing_columns
from tests.support import table_to_multiset


def run_spark_divergence(spark, rows: list[tuple], **kwargs) -> Counter:
    docs_df = spark.createDataFrame(
        rows, "text string, lang string, source string"
    ).selectExpr("*", "0 AS count")
    return to_multiset(
        compute_source_divergence(with_clashing_columns(docs_df), **kwargs).collect()
    )


def reference_divergence(rows: list[tuple], top_terms: int = 200) -> Counter:
    """Compute divergence by brute force over every term and every pair of sources."""
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        term_freqs[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, sources in term_freqs.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]

        def to_distribution(counts: Counter) -> list[int]:
            smoothed_total = sum(counts[term] + 1 for term in vocab)
            return [1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocab]

        for source, counts in sources.items():
            source_dist, lang_dist = to_distribution(counts), to_distribution(
                sum(sources.values(), Counter())
            )
            other_dists = {
                name.encode(): to_distribution(other)
                for name, other in sources.items()
                if name != source
            }
            pairs = [
                (-sum((p - q) ** 2 // q for p, q in zip(source_dist, other)), name)
                for name, other in other_dists.items()
            ]
            terms = [
                (-((p - q) ** 2 // q), term)
                for term, p, q in zip(vocab, source_dist, lang_dist)
                if counts[term] and p > q
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                results += [
                    (lang, source, part, item.decode(), -neg_score, rank)
                    for rank, (neg_score, item) in enumerate(items, 1)
                ]
    return to_multiset(results)


def test_sample_matches_equivalent_sql(spark, small):
    connection = duckdb.connect()
    connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
    expected = connection.sql(equivalent_sql(source_divergence_audit)).to_arrow_table()
    result = source_divergence_audit(spark, small).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert table_to_multiset(result) == table_to_multiset(expected)


def test_two_sources_match_hand_computed_scores(spark):
    # The smoothed proportions of a and b are 3/4 and 1/4 in source x, 1/4 and 3/4 in y, and 1/2 each language-wide.
    pair_score = 500_000_000**2 // 250_000_001 + 500_000_000**2 // 750_000_001
    term_score = 250_000_000**2 // 500_000_001
    assert sorted(
        run_spark_divergence(
            spark, [("a A", "en", "x"), ("b1b", "en", "y")], min_documents=1
        )
    ) == [
        ("en", "x", "pair", "y", pair_score, 1),
        ("en", "x", "term", "a", term_score, 1),
        ("en", "y", "pair", "x", pair_score, 1),
        ("en", "y", "term", "b", term_score, 1),
    ]


def test_handles_sparse_terms_ties_and_skew_across_small_batches(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcXYéÉ😀ｚ", k=3)) for _ in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    sources = [*["hot"] * 6, *"abcdefghé😀ｚ"]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(400)
    ]
    rows = [(text, rng.choice(["en", "de"]), rng.choice(sources)) for text in texts]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert run_spark_divergence(spark, rows, top_terms=15) == reference_divergence(
            rows, 15
        )


@pytest.mark.parametrize("copies", [3, 0])
def test_edge_cases_match_reference(spark, copies):
    names = [None, "", "web", "books"]
    rows = [
        (text, names[n % 3], names[n % 4])
        for n, (_, text) in enumerate(make_edge_case_rows())
    ] * copies
    rows += [("too rare", "xx", "one"), ("123", "xx", "two"), ("alone", "yy", "one")][
        :copies
    ]
    assert run_spark_divergence(spark, rows) == reference_divergence(rows)


def test_scaled_proportion_is_exact_for_large_counts(spark):
    count, total = 3 * 10**12 + 1, 10**14 + 7
    assert spark.range(1).select(
        divergence._scaled_proportion(str(count), str(total))
    ).first() == (1 + 10**9 * (count + 1) // total,)


@given(st.lists(st.tuples(st.sets(st.integers(0, 6)).map(sorted), st.integers(1, 9))))
def test_pattern_tree_stores_each_prefix_once_and_counts_all_pairs(paths):
    items = np.array([item for path, _ in paths for item in path], np.int64)
    offsets = lengths_to_offsets(np.array([len(path) for path, _ in paths], np.int64))
    tree = PatternTree.of(
        items, offsets, np.array([weight for _, weight in paths], np.int64)
    )
    assert len(tree.items) == len(
        {tuple(path[: end + 1]) for path, _ in paths for end in range(len(path))}
    )

    pair_counts = Counter()
    for nodes, ancestors in tree.ancestries():
        for node, ancestor in zip(nodes, ancestors):
            pair_counts[tree.items[ancestor], tree.items[node]] += tree.weights[node]
    assert pair_counts == Counter(
        pair for path, weight in paths for pair in list(combinations(path, 2)) * weight
    )
