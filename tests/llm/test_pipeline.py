"""End-to-end tests of the five pipeline stages. The insult, addresses and benchmark item are synthetic."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bankspark.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    to_arrow_table,
)

BENCHMARK_ITEM = generate_text(-1, 15)
CLEAN_DOCS = [(n, generate_text(n, 400)) for n in range(100, 160)]
TOXIC_DOCS = [(n, f"{generate_text(n, 50)}. You grubnik.") for n in range(200, 220)]
NEAR_DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].upper()),
    (301, f"{CLEAN_DOCS[2][1]} more"),
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 50)} {BENCHMARK_ITEM}")]
PII_DOCS = [(500, f"{generate_text(500, 50)}{' the' * 10} Zyx someone@mail.example")]


def write_tables(directory: Path, rows: list[tuple]) -> str:
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
        for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS
    ]
    pq.write_table(to_arrow_table(rows), directory / "documents.parquet")
    pq.write_table(
        to_arrow_table([(1, BENCHMARK_ITEM)], "item_id"),
        directory / "benchmark.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), directory / "labels.parquet")
    return str(directory)


def test_sequences_contain_only_clean_and_masked_texts(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path,
            CLEAN_DOCS
            + TOXIC_DOCS
            + NEAR_DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + PII_DOCS,
        ),
    ).collect()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
    )
    decoded_docs = [
        (piece.doc_id, tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist()))
        for piece in pieces
    ]
    assert sorted(decoded_docs) == [
        *CLEAN_DOCS,
        (500, f"{generate_text(500, 50)}{' the' * 10} [TERM] [EMAIL]"),
    ]


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(make_edge_case_rows(), [1, 4, 5, 6, 7, 8, 9, None, -(2**63)]), ([], [])],
)
def test_all_stages_handle_edge_case_rows_and_extra_columns(
    spark, tmp_path, rows, survivors
):
    input_dir = write_tables(tmp_path, rows)
    docs_df = make_documents_df(spark, rows)
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert collect_multiset(docs_df.filter("start = 0"), "doc_id") == to_multiset(
        zip(survivors)
    )
