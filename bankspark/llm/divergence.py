"""Measure vocabulary divergence between sources in the same language, and find the terms that drive it.

The metric is chi-square divergence: the sum of ``(p - q)^2 / q`` over a language's terms, using smoothed
proportions in parts per billion. All arithmetic is integer, so results don't depend on summation order.

Summing over every source pair and term would cost O(sources^2 * terms). However, all terms missing from a
source have the same smoothed proportion, its floor. Each source's count histogram therefore gives a baseline
that assumes disjoint vocabularies, and only shared terms need a correction. Corrections are computed with
frequent-pattern trees (FP-trees), where a term's path lists its nonzero counts ordered by source. Rare terms
have similar paths that share prefixes, so each node-ancestor correction is computed once for all
the terms that pass through the node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.llm.arrays import lengths_to_offsets, to_struct_list_array
from bankspark.llm.frames import map_chunks, stored, text_of
from bankspark.llm.pattern_tree import PatternTree
from bankspark.llm.words import Words
from bankspark.operators.joins import join_aggregate, tiled_join, union_all
from bankspark.session import get_shuffle_partitions

# Fixed-point scale for proportions. Their squares, and therefore all divergence sums, fit in 64 bits.
SCALE = 1_000_000_000

# Approximate number of path entries per task. Each task builds its trees one Arrow batch at a time.
ENTRIES_PER_TASK = 4_000_000

# Length of the path prefix used as the sort key. Paths that sort far apart rarely share a longer prefix.
SORTED_DEPTH = 4

_GROUP_COLUMNS = ["lang", "source"]
_PAIR_COLUMNS = ["group", "other"]


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compute source divergence from ``text, lang, source`` rows. Returns ``lang, source, part, item, value, rank``.

    Terms are runs of lowercased ASCII letters and any non-ASCII characters. Each language retains the terms that
    appear in at least ``min_documents`` of its rows. Given ``V`` retained terms occurring ``N`` times in a source
    or in the whole language, a term's proportion is ``1 + floor(SCALE * (count + 1) / (N + V))``.

    - Part ``pair``: ``item`` is each other source in the language, and ``value`` is the divergence from it.
    - Part ``term``: the top ``top_terms`` terms that occur in the source and are overrepresented relative to
      the language. ``value`` is the term's contribution to the source's divergence from the language.

    Ranks start at 1 in descending value order, with ties broken by item in byte order. A null text, language or
    source is treated as empty, and duplicate rows are counted. A source with no terms still gets pair rows, with
    value 0 if the language retains no terms. Text is never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    counts = stored(_count_retained_terms(docs, min_documents))
    groups = stored(_build_source_groups(counts))
    proportions = (
        counts.dropna(subset="term")
        .join(groups, _GROUP_COLUMNS)
        .withColumn("share", _scaled_proportion("count", "mass"))
    )
    ranked_terms = _rank_items(_find_overrepresented_terms(proportions), "term").filter(
        col("rank") <= top_terms
    )
    return _rank_items(_compute_pairwise_divergence(proportions, groups), "pair").union(
        ranked_terms
    )


def _scaled_proportion(count: str, denominator: str) -> Column:
    """Compute a smoothed fixed-point proportion. Decimals are slow, so use them only where bigint would overflow."""
    sql_types = "bigint", "decimal(19)"
    bigint_expr, decimal_expr = (
        f"{SCALE} * CAST({count} + 1 AS {sql_type}) DIV greatest({denominator}, 1)"
        for sql_type in sql_types
    )
    return expr(
        f"1 + if({count} < {2**63 // SCALE - 1}, {bigint_expr}, {decimal_expr})"
    )


def _chi_square_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("value"), "item"))
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_retained_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang, source, term, count, lang_count`` for retained terms, plus a null-term placeholder row per source."""
    texts = docs.select(
        *(text_of(column).alias(column) for column in (*_GROUP_COLUMNS, "text"))
    )
    term_schema = "struct<term: string, count: bigint, documents: bigint>"
    chunk_counts = map_chunks(
        texts, _count_terms, f"lang string, source string, terms array<{term_schema}>"
    )
    chunk_counts = chunk_counts.select(
        *_GROUP_COLUMNS, inline(array_append("terms", lit(None).cast(term_schema)))
    )
    counts = chunk_counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        *alias_columns(count=F.sum("count"), documents=F.sum("documents"))
    )
    # Each term has only one row per source, so frequent terms don't skew this window.
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
    }
    return (
        counts.withColumns(totals)
        .filter(isnull("term") | (col("documents") >= min_documents))
        .drop("documents")
    )


def _build_source_groups(counts: DataFrame) -> DataFrame:
    """Summarize each language's sources and assign ``group`` IDs by descending term count, which keeps the trees compact."""
    lang_window = Window.partitionBy("lang")
    source_sizes = counts.groupBy(_GROUP_COLUMNS).agg(
        *alias_columns(occurrences=zero_if_null(F.sum("count")), terms=F.count("term"))
    )
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    vocab_size = col("vocabulary")
    denominators = {
        "mass": col("occurrences") + vocab_size,
        "lang_mass": F.sum("occurrences").over(lang_window) + vocab_size,
    }
    groups = (
        join_aggregate(source_sizes, vocab_sizes, "lang")
        .withColumns(denominators)
        .withColumn("floor", _scaled_proportion("0", "mass"))
    )
    sorted_groups = groups.repartition("lang").sortWithinPartitions(
        "lang", desc("terms"), "source"
    )
    return sorted_groups.withColumn("group", monotonically_increasing_id())


def _find_overrepresented_terms(proportions: DataFrame) -> DataFrame:
    overrepresented = proportions.withColumn(
        "lang_share", _scaled_proportion("lang_count", "lang_mass")
    ).filter("share > lang_share")
    return overrepresented.select(
        "group",
        *_GROUP_COLUMNS,
        *alias_columns(item="term", value=_chi_square_term("share", "lang_share")),
    )


def _compute_pairwise_divergence(
    proportions: DataFrame, groups: DataFrame
) -> DataFrame:
    contributions = union_all(
        [
            _compute_disjoint_baseline(proportions, groups),
            _compute_overlap_corrections(proportions, groups),
        ]
    )
    pair_totals = contributions.groupBy(_PAIR_COLUMNS).agg(
        F.sum("value").alias("value")
    )
    return pair_totals.join(groups, "group").join(
        groups.select(*alias_columns(other="group", item="source")), "other"
    )


def _compute_disjoint_baseline(proportions: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each histogram bin's contribution to its source pairs in both directions, using the other source's floor."""
    group_keys = ["lang", "group", "floor"]
    nonzero_bins = proportions.groupBy(*group_keys, "count", "mass").agg(
        F.count("*").alias("terms")
    )
    zero_bins = groups.select(
        *group_keys,
        "mass",
        *alias_columns(count=lit(0), terms=col("vocabulary") - col("terms")),
    )
    histogram = stored(
        union_all([nonzero_bins, zero_bins]).select(
            *group_keys, "terms", _scaled_proportion("count", "mass").alias("share")
        )
    )
    other_groups = groups.select(
        "lang", *alias_columns(other="group", other_floor="floor")
    )

    forward = col("terms") * _chi_square_term("share", "other_floor")
    reverse = col("terms") * (
        _chi_square_term("other_floor", "share")
        - _chi_square_term("other_floor", "floor")
    )
    contributions = array(
        struct(*_PAIR_COLUMNS, forward.alias("value")),
        struct(*alias_columns(group="other", other="group", value=reverse)),
    )
    return (
        tiled_join(histogram, other_groups, "lang")
        .filter("group <> other")
        .select(inline(contributions))
    )


def _compute_overlap_corrections(
    proportions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute shared-term corrections. Paths are deduplicated, then sorted so that common prefixes land in the same tree."""
    path = sort_array(collect_list(struct("group", "count", "share", "floor"))).alias(
        "path"
    )
    paths = stored(
        proportions.groupBy("lang", "term")
        .agg(path)
        .groupBy("path")
        .agg(F.count("*").alias("terms"))
    )
    num_entries = groups.agg(zero_if_null(F.sum("terms"))).first()[0]
    num_partitions = max(
        get_shuffle_partitions(groups.sparkSession),
        math.ceil(num_entries / ENTRIES_PER_TASK),
    )
    sort_keys = {"beginning": F.slice("path", 1, SORTED_DEPTH), "tie": F.hash("path")}
    sorted_paths = (
        paths.withColumns(sort_keys)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys)
    )
    return sorted_paths.mapInArrow(
        _compute_pair_corrections, "group bigint, other bigint, value bigint"
    )


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode value pairs as integers, returning the first index of each distinct pair and the code at each position."""
    first, second = (
        np.unique(values, return_inverse=True)[1] for values in (first, second)
    )
    return np.unique(first << 32 | second, return_index=True, return_inverse=True)[1:]


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Return one row per language and source in the chunk, with term (``count``) and document (``documents``) frequencies."""
    words = Words.of(pc.ascii_lower(chunk["text"]), _is_term_byte)
    first_rows, group_ids = _factorize_pairs(
        *(
            chunk[column].dictionary_encode().indices.to_numpy()
            for column in _GROUP_COLUMNS
        )
    )
    doc_term_keys = np.unique(words.texts << 32 | words.codes, return_counts=True)[0]
    group_term_keys, term_freqs = np.unique(
        group_ids[words.texts] << 32 | words.codes, return_counts=True
    )
    doc_freqs = np.unique(
        group_ids[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF,
        return_counts=True,
    )[1]
    terms = words.vocabulary.take(group_term_keys & 0xFFFFFFFF)
    term_stats = to_struct_list_array(
        group_term_keys >> 32,
        len(first_rows),
        term=terms,
        count=term_freqs,
        documents=doc_freqs,
    )
    return {
        **{column: chunk[column].take(first_rows) for column in _GROUP_COLUMNS},
        "terms": term_stats,
    }


def _shared_term_correction(
    p: np.ndarray, p_floor: np.ndarray, q: np.ndarray, q_floor: np.ndarray
) -> np.ndarray:
    """Return a shared term's actual contribution minus its contribution to the disjoint-vocabulary baseline."""

    def chi_square(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return (observed - expected) ** 2 // expected

    return (
        chi_square(p, q)
        - chi_square(p, q_floor)
        - chi_square(p_floor, q)
        + chi_square(p_floor, q_floor)
    )


def _compute_pair_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids, counts, proportions, floors = (
            field.to_numpy() for field in batch["path"].flatten().flatten()
        )
        item_to_entry, items = _factorize_pairs(group_ids, counts)
        offsets = lengths_to_offsets(batch["path"].value_lengths().to_numpy())
        tree = PatternTree.of(items, offsets, batch["terms"].to_numpy())
        node_to_entry = item_to_entry[tree.items]
        for nodes, ancestors in tree.ancestries():
            left = node_to_entry[np.append(nodes, ancestors)]
            right = node_to_entry[np.append(ancestors, nodes)]
            corrections = np.tile(tree.weights[nodes], 2) * _shared_term_correction(
                proportions[left], floors[left], proportions[right], floors[right]
            )
            pairs = pa.table(
                {
                    "group": group_ids[left],
                    "other": group_ids[right],
                    "value": corrections,
                }
            )
            pair_totals = pairs.group_by(_PAIR_COLUMNS, use_threads=False).aggregate(
                [("value", "sum")]
            )
            yield from pair_totals.select([*_PAIR_COLUMNS, "value_sum"]).rename_columns(
                [*_PAIR_COLUMNS, "value"]
            ).to_batches()
