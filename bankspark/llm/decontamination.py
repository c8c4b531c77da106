"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from bankspark.llm.frames import (
    broadcast_if_small,
    document_key,
    stored,
    materialize_and_clean_up,
    text_of,
)
from bankspark.llm.phrase_index import (
    find_phrases,
    get_indexed_documents,
    build_postings,
    read_index,
    term_of,
    get_phrase_terms,
    extract_words,
)
from bankspark.operators.joins import join_aggregate

WINDOW_WORDS = 10


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 1,
) -> DataFrame:
    """Match ``doc_id, text`` documents against every sliding word window (n-gram) of the ``item_id, text`` items.

    An item shorter than the window size yields one window, and an item with no words yields none. Matching ignores
    ASCII case, ASCII punctuation and spacing. Returns one row per document, including duplicates and null IDs:

    - ``doc_id``, ``doc_key`` and ``n_words`` (0 for null text);
    - ``hits``: the merged ``start, end`` word intervals covered by exact matches, end exclusive;
    - ``items``: the IDs of exactly matched items, as distinct, sorted strings ('' for a null ID);
    - ``near_items``: the IDs of items matched only approximately, with words shifted by up to ``slack`` positions.

    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    return _compute_overlap(
        stored(build_postings(docs, get_phrase_terms(windows))), windows, slack
    )


def find_overlap_in_index(
    path: str, benchmark: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 1
) -> DataFrame:
    """Like ``find_benchmark_overlap``, but use the index ``write_index`` saved at ``path`` instead of rescanning the corpus."""
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    return _compute_overlap(
        read_index(benchmark.sparkSession, path, windows), windows, slack
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_benchmark_overlap`` finds an exact match, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        overlap = find_benchmark_overlap(docs, benchmark, window_words, slack=0)
        return overlap.filter(size("hits") > 0).select("doc_key").distinct()

    contaminated_keys = materialize_and_clean_up(
        docs.sparkSession, find_contaminated_keys
    )
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys, contaminated_keys.count()),
        "doc_key",
        "anti",
    ).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct ``item, phrase_id, terms`` rows. Identical windows share a ``phrase_id`` across items."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item"),
        transform(extract_words(text_of()), term_of).alias("words"),
    )
    start_positions = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    windows = items.filter(size("words") > 0).select(
        "*", explode(start_positions).alias("start")
    )
    windows = windows.select("item", F.slice("words", "start", width).alias("terms"))
    return windows.withColumn(
        "phrase_id", unhex(md5(array_join("terms", " ")))
    ).distinct()


def _compute_overlap(index: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    matches = find_phrases(
        index, windows.select("phrase_id", "terms").distinct(), slack
    )
    overlap = _collect_matched_items(matches, windows).join(
        _merge_match_intervals(matches.filter(col("distance") == 0)), "doc_key", "left"
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hits", "items", "near_items")
    ]
    return join_aggregate(get_indexed_documents(index), overlap, "doc_key").select(
        "doc_id", "doc_key", "n_words", *array_cols
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    best_matches = matches.groupBy("doc_key", "phrase_id").agg(
        F.min("distance").alias("distance")
    )
    exact_items = collect_set(when(col("distance") == 0, col("item")))
    return (
        best_matches.join(windows.select("phrase_id", "item"), "phrase_id")
        .groupBy("doc_key")
        .agg(
            sort_array(exact_items).alias("items"),
            sort_array(array_except(collect_set("item"), exact_items)).alias(
                "near_items"
            ),
        )
    )


def _merge_match_intervals(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc_key", "start", (col("start") + col("length")).alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("interval", count_if("after_gap").over(doc_window))
        .groupBy("doc_key", "interval")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "hit"
            )
        )
        .groupBy("doc_key")
        .agg(sort_array(collect_list("hit")).alias("hits"))
    )
