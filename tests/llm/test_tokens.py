"""Test token encoding, sequence packing and token files against reference full-text tokenization."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from bankspark.llm import frames, tokens
from bankspark.llm.packing import assemble_sequences, split_documents, pack_pieces
from bankspark.llm.patched_frames import decode_blocks, encode_blocks
from bankspark.llm.queries import (
    PACKING_TOKENIZER,
    TOKEN_FILE_TOKENIZER,
    packed_pieces,
    token_file_contents,
)
from bankspark.llm.token_files import read_ids, read_token_files, write_token_files
from bankspark.llm.tokens import TokenEncoder
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
)
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'aZ9éΣİ×́😀語",
    "'s",
    "  ",
    "<|endoftext|>",
    "word",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def encoder(name: str) -> TokenEncoder:
    return TokenEncoder(tokenizer(name).to_str())


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def validate_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Check that each sequence's pieces are contiguous and fit its capacity, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts), 1)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100_000)
    small_cache_encoder = TokenEncoder(tokenizer(PACKING_TOKENIZER).to_str())
    for start in (0, 1_000, 2_000, 9_000, 0):
        text = " ".join(map(str, range(start, start + 2_000)))
        assert small_cache_encoder.encode(pa.array([text]), 1)[
            0
        ].tolist() == reference_token_ids(PACKING_TOKENIZER, text)


def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer(PACKING_TOKENIZER).to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    text = "one, two.\nthree"
    assert TokenEncoder(prefix_space_tokenizer.to_str()).encode(pa.array([text]), 1)[
        0
    ].tolist() == [*prefix_space_tokenizer.encode(text).ids, 1]


def test_packs_each_sample_token_once_with_low_padding_overhead(spark, small):
    expected = []
    for doc_id, text in read_rows(small, "documents", "doc_id", "text"):
        ids = reference_token_ids(PACKING_TOKENIZER, text)
        windows = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, start, len(window), zlib.crc32(as_bytes(window)), len(ids))
            for start, window in windows
        ]
    pieces = packed_pieces(spark, small).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert np.mean(validate_sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_pool_packing_matches_reference_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(1, 65), k=500)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= 64]
        bin_loads.append(
            length
            + (
                bin_loads.pop(bin_loads.index(max(candidate_loads)))
                if candidate_loads
                else 0
            )
        )
    pieces_df = make_df(
        spark,
        "doc_id long, start long, length long",
        [(n, 0, length) for n, length in enumerate(lengths)],
    )
    assert validate_sequence_lengths(
        pack_pieces(pieces_df, 64).collect(), 64
    ) == sorted(bin_loads)


def test_pools_are_bounded_under_key_skew_and_independent_of_partitioning(
    spark, tiny_blocks
):
    pieces_df = make_df(
        spark,
        "doc_id long, start long, length long",
        [(max(n, 200), 0, 1) for n in range(300)],
    )
    results = [
        pack_pieces(
            pieces_df.repartition(num_partitions), 1000, pool_pieces=50
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert validate_sequence_lengths(results[0], 1000) == [50] * 6
    assert to_multiset(results[0]) == to_multiset(results[1])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_rows_round_trip_through_sequences(spark, rows):
    packed_df = pack_pieces(
        split_documents(make_documents_df(spark, rows), PACKING_TOKENIZER, 500), 500
    )
    actual = []
    for _, doc_ids, lengths, data in assemble_sequences(
        packed_df, 500, pad_id=7
    ).collect():
        *pieces, padding = np.split(np.frombuffer(data, "<u4"), np.cumsum(lengths))
        assert len(data) == 2000 and set(padding) <= {7}
        actual += zip(doc_ids, (piece.tolist() for piece in pieces))
    encoded = [
        (doc_id, reference_token_ids(PACKING_TOKENIZER, text)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids[start : start + 500])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 500)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_padding_is_optional_for_power_of_two_lengths(spark):
    pieces = [
        (0, 0, 1, 3, bytes(12)),
        (0, 3, None, 1, bytes(4)),
        (1, 0, 2, 5, bytes(20)),
    ]
    packed_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    sequences = assemble_sequences(packed_df, 16, pad_powers_of_two=False).collect()
    assert sorted((len(row.ids) // 4, row.doc_ids) for row in sequences) == [
        (4, [1, None]),
        (16, [2]),
    ]


def test_encoded_block_matches_documented_layout():
    data, offsets = encode_blocks(
        np.array([1000, 1003, 1001, 2026]), np.array([4]), percentile=75
    )
    header = [0xE8, 3, 0, 0, 4, 2, 1, 2]
    packed = [0b10_01_11_00]
    patch = [3, 0, 1]
    assert (data.tolist(), offsets.tolist()) == (header + packed + patch, [0, 12])


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 128), st.integers(0, 32)), min_size=1, max_size=6
    ),
    st.integers(0, 100),
)
def test_blocks_round_trip_at_any_bit_width(shapes, percentile):
    rng = np.random.default_rng(percentile)
    blocks = [
        rng.integers(2**32 - 2**bits + 1)
        + (rng.integers(2**bits, size=n) >> rng.choice([0, 9], n))
        for n, bits in shapes
    ]
    data, offsets = encode_blocks(
        np.concatenate(blocks), np.array([n for n, _ in shapes]), percentile
    )
    assert decode_blocks(data, offsets[:-1]).tolist() == np.concatenate(blocks).tolist()


def test_sample_token_files_are_ordered_by_doc_id(spark, small):
    rows = sorted(read_rows(small, "documents", "doc_id", "text"))
    tokens_by_doc = {
        doc_id: reference_token_ids(TOKEN_FILE_TOKENIZER, text) for doc_id, text in rows
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(token_file_contents(spark, small).collect()) == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(frames, "CHUNK_BYTES", 100)
    path = str(tmp_path / "tokens")
    write_token_files(make_documents_df(spark, rows), path, TOKEN_FILE_TOKENIZER)
    tokens_df = read_token_files(spark, path)
    expected = [
        (doc_id, as_bytes(reference_token_ids(TOKEN_FILE_TOKENIZER, text)))
        for doc_id, text in rows
    ]
    assert collect_multiset(tokens_df, "doc_id", "ids") == to_multiset(expected)
    records = tokens_df.sort("start").collect()
    assert [row.start for row in records] == list(
        accumulate((row.n_tokens for row in records), initial=0)
    )[:-1]
    assert [row.doc_id for row in records] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )


def test_block_index_supports_arbitrary_token_range_reads(spark, tmp_path):
    text = " ".join(map(str, range(200)))
    write_token_files(
        make_documents_df(spark, [(1, text)]),
        str(tmp_path / "tokens"),
        TOKEN_FILE_TOKENIZER,
    )
    record = spark.read.parquet(str(tmp_path / "tokens")).first()
    ids = reference_token_ids(TOKEN_FILE_TOKENIZER, text)
    for start, end in [
        (0, 1),
        (127, 129),
        (128, 256),
        (300, 9999),
        (5, 5),
        (9000, 9999),
    ]:
        assert (
            read_ids(record.blocks, record.block_starts, start, end).tolist()
            == ids[start:end]
        )
