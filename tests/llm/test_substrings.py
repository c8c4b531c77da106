import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankspark.catalog import equivalent_sql
from bankspark.llm import frames, substrings
from bankspark.llm.queries import repeated_passages
from bankspark.llm.substrings import remove_repeated_passages
from bankspark.session import session_settings
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
    to_arrow_table,
)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_removal(rows: list[tuple], width: int) -> list[tuple]:
    """Return ``doc_id, retained words, removed positions`` tuples, using unhashed word windows as keys."""
    tokenized_docs = [(doc_id, reference_tokenize(text)) for doc_id, text in rows]
    windows = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for _, words in tokenized_docs
    ]
    min_id_by_window = {}
    for (doc_id, _), doc_windows in zip(tokenized_docs, windows):
        if doc_id is not None:
            min_id_by_window.update(
                {
                    window: min(doc_id, min_id_by_window.get(window, doc_id))
                    for window in doc_windows
                }
            )
    results = []
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        starts = [
            pos
            for pos, window in enumerate(doc_windows)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                sorted(removed_positions),
            )
        )
    return results


def run_spark_removal(spark, rows: list[tuple], width: int) -> list[tuple]:
    result = remove_repeated_passages(make_documents_df(spark, rows), width).collect()
    assert all(
        previous.end < current.start
        for row in result
        for previous, current in zip(row.removed, row.removed[1:])
    )
    return [
        (
            row.doc_id,
            reference_tokenize(row.text),
            [pos for interval in row.removed for pos in range(*interval)],
        )
        for row in result
    ]


def test_sample_and_edge_case_rows_match_duckdb(spark, tiny, tmp_path):
    path = tmp_path / "documents.parquet"
    pq.write_table(
        to_arrow_table(
            read_rows(tiny, "documents", "doc_id", "text") + make_edge_case_rows()
        ),
        path,
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{path}'")
    expected = connection.sql(equivalent_sql(repeated_passages))
    result_df = repeated_passages(spark, str(tmp_path))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c . d e f a b c"),
        (2, " x\n\na b c\td e f  y\tz d e f\n"),
        (3, "A b c"),
    ]
    expected = [
        (1, rows[0][1], 10, []),
        (2, " x\n\ny\tz ", 12, [(1, 7), (9, 12)]),
        (3, "A b c", 3, []),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window_words=3)
    assert collect_multiset(
        result_df, "doc_id", "text", "n_words", "removed"
    ) == to_multiset(expected)


@pytest.mark.parametrize("fan_out", [substrings.FAN_OUT, 11])
@pytest.mark.parametrize("width", [1, 7])
def test_matches_reference_with_small_chunk_bucket_and_batch_sizes(
    spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(substrings, "FAN_OUT", fan_out)
    monkeypatch.setattr(frames, "CHUNK_BYTES", 300)
    monkeypatch.setattr(substrings, "LOT_BYTES", 40)
    monkeypatch.setattr(substrings, "FOLD_WINDOWS", 3)
    rng = random.Random(width)
    rows = [
        (rng.randrange(-80, 80), " ".join(rng.choices("abé", k=rng.randrange(50))))
        for _ in range(120)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert to_multiset(run_spark_removal(spark, rows, width)) == to_multiset(
            reference_removal(rows, width)
        )


def test_packing_caps_fan_out_and_spreads_duplicates_with_millions_of_buckets():
    text = " ".join(map(str, range(300_000)))
    buckets_per_range = 3000
    chunks = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]}) for doc_id in range(4)
    ]
    packed_batches = [
        substrings._pack_windows(
            chunk, 13, buckets_per_range * substrings.FAN_OUT, buckets_per_range
        )
        for chunk in chunks
    ]
    assert {
        (len(batch["lot"]), len(batch["hashes"].flatten())) for batch in packed_batches
    } == {(substrings.FAN_OUT, 299_988)}
    assert len({batch["lot"][0] for batch in packed_batches}) == len(chunks)


@pytest.mark.parametrize("fan_out", [substrings.FAN_OUT, 2])
@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None), (2, "")], []])
def test_edge_case_rows(spark, monkeypatch, rows, fan_out):
    monkeypatch.setattr(substrings, "FAN_OUT", fan_out)
    assert to_multiset(run_spark_removal(spark, rows, 13)) == to_multiset(
        reference_removal(rows, 13)
    )
