"""Pack tokenized documents into training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, into full windows and one remainder. Pieces
are distributed round-robin to pools of bounded size, each a representative sample of the lengths. Within
a pool they are assigned longest first, each to the open sequence with the least free space that fits it.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bankspark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from bankspark.llm.frames import (
    group_by_bucket,
    column_named,
    cast_id,
    order_globally,
    map_chunks,
    stored,
    text_of,
)
from bankspark.llm.tokens import END_ID, ID_DTYPE, broadcast_encoder

SEQUENCE_TOKENS = 2048
POOL_PIECES = 50_000


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, start, length, doc_tokens, ids`` pieces.

    ``ids`` holds little-endian uint32 token ids. Every document ends with ``end_id``, so null or
    empty text yields a one-token piece. Duplicate rows and rows with a null id are split like any other.
    Text is never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    split_chunk = partial(
        _tokenize_and_split,
        encoder=broadcast_encoder(docs.sparkSession, tokenizer_file),
        capacity=capacity,
        end_id=end_id,
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(docs.select(cast_id(), text_of()), split_chunk, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece from ``split_documents`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Existing columns with these names are replaced. All others are preserved and joined back afterwards,
    since only lengths are sent to the pools. A hash of ``doc_id``, ``start`` and ``length`` assigns pools and
    breaks ties, so packing is deterministic. Duplicates are packed separately, and empty input gives empty output.
    """
    row_struct = struct(
        *(
            column_named(name)
            for name in pieces.columns
            if name not in ("sequence_id", "offset")
        )
    )
    pieces = stored(
        pieces.select(
            row_struct.alias("row"), monotonically_increasing_id().alias("piece")
        )
    )
    num_pieces = pieces.count()
    num_pools = max(1, math.ceil(num_pieces / pool_pieces))
    lengths = pieces.select(
        "piece",
        "row.length",
        xxhash64("row.doc_id", "row.start", "row.length").alias("draw"),
    )
    pooled = (
        order_globally(lengths, num_pieces, "draw", "piece")
        .with_row_number("turn")
        .rows
    )
    pooled = pooled.select(
        "piece", "length", "turn", (col("turn") % num_pools).cast("int").alias("lot")
    )
    assignments = group_by_bucket(pooled, num_pools).applyInArrow(
        lambda pool: _pack_pool(pool, capacity, num_pools),
        "piece bigint, sequence_id bigint, offset bigint",
    )
    return pieces.join(assignments, "piece").select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its pieces' ``doc_ids`` and ``lengths``, and its padded ``ids``.

    If ``pad_powers_of_two`` is false, sequences with a power-of-two length are not padded, for trainers that batch
    by length. Null document ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * ID_DTYPE.itemsize, lit(np.array(pad_id, ID_DTYPE).tobytes())
    )
    if not pad_powers_of_two:
        last_piece = element_at("pieces", -1)
        padded = when(
            bit_count(last_piece["offset"] + last_piece["length"]) == 1, ids
        ).otherwise(padded)
    sequences = (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("ids", padded)
    )
    return sequences.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.length AS lengths", "ids"
    )


class _OpenSequences:
    """Partially filled sequences, indexed by free space.

    A segment tree has one leaf per amount of free space, and each node records whether its range contains
    any sequence. Best-fit lookup takes O(log capacity) time regardless of the number of open sequences.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, free_space: int) -> None:
        self._with_room[free_space].append(sequence)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its free space, or None if none fits."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2 == 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        sequence = self._with_room[free_space].pop()
        self._update(free_space)
        return sequence, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._occupied[node] = bool(self._with_room[free_space])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )


def _pack_pool(pool: pa.Table, capacity: int, num_pools: int) -> pa.Table:
    pool = pool.sort_by([("length", "descending"), ("turn", "ascending")])
    open_sequences = _OpenSequences(capacity)
    num_sequences = 0
    assignments = []
    for length in pool["length"].to_numpy().tolist():
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        sequence, free_space = open_sequences.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence + 1)
        assignments.append((sequence, capacity - free_space))
        if free_space > length:
            open_sequences.add(sequence, free_space - length)
    sequences, offsets = np.array(assignments).T
    sequence_ids = sequences * num_pools + pool["lot"][0].as_py()
    return pa.table(
        {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _tokenize_and_split(
    chunk: pa.RecordBatch, encoder: Broadcast, capacity: int, end_id: int
) -> dict:
    ids, token_offsets = encoder.value.encode(chunk["text"], end_id)
    doc_tokens = np.diff(token_offsets)
    piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    start = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    bounds = np.append(token_offsets[doc_indices] + start, len(ids))
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": start,
        "length": np.diff(bounds),
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_binary_array(ids, bounds * ID_DTYPE.itemsize),
    }
