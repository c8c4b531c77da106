"""Store a corpus as files of compressed token ids, sorted by ascending ``doc_id``.

Each document's ids are encoded as patched frame-of-reference (PFOR) blocks with an index of block
offsets, so any range can be read without decoding the preceding blocks. The records
(``doc_id, part, start_in_part, n_tokens, block_starts, blocks``) are stored as uncompressed Parquet.
This lets Spark handle retries and commits on any file system, and enables data skipping by id.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from bankspark.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from bankspark.llm.frames import (
    broadcast_if_small,
    cast_id,
    map_chunks,
    stored,
    text_of,
)
from bankspark.llm.patched_frames import BLOCK_VALUES, decode_blocks, encode_blocks
from bankspark.llm.tokens import END_ID, ID_DTYPE, broadcast_encoder
from bankspark.operators.ordered import OrderedGroups
from bankspark.session import get_shuffle_partitions

DOCUMENTS_PER_PART = 100_000

# Broadcast partition offsets (12 bytes each) for up to this many partitions, to avoid shuffling tokens on read.
MAX_BROADCAST_PARTS = 2_000_000

_ENCODED_SCHEMA = (
    "start_in_part bigint, n_tokens bigint, block_starts array<int>, blocks binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    percentile: float = 90,
    end_id: int = END_ID,
) -> None:
    """Tokenize ``doc_id, text`` rows and write them to a new directory at ``path``.

    ``end_id`` is appended to every row, so a null or empty text has one token. Null ids sort first. Rows
    with duplicate ids are all written, ordered by text hash. Empty input produces an empty file.
    Texts are never truncated, and other columns are ignored.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("the percentile must lie between 0 and 100")
    spark = docs.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(docs.count() / DOCUMENTS_PER_PART)
    )
    sort_columns = ["doc_id", "tie"]
    df = docs.select(cast_id(), text_of()).withColumn("tie", xxhash64("text"))
    df = df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    df = df.select("doc_id", spark_partition_id().alias("part"), "text")
    part_encoder = _PartEncoder(
        broadcast_encoder(spark, tokenizer_file), percentile, end_id
    )
    map_chunks(
        df, part_encoder, _ENCODED_SCHEMA, keep=["doc_id", "part"]
    ).write.parquet(path, compression="uncompressed")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files and return ``doc_id, start, n_tokens, ids`` for each document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit ids.
    """
    records = spark.read.schema(f"doc_id bigint, part int, {_ENCODED_SCHEMA}").parquet(
        path
    )
    part_totals = stored(records.groupBy("part").agg(F.sum("n_tokens").alias("tokens")))
    part_offsets = (
        OrderedGroups.of(part_totals, None, "part")
        .with_running_total("end", "tokens")
        .rows
    )
    part_offsets = broadcast_if_small(
        part_offsets.selectExpr("part", "end - tokens AS part_start"),
        part_totals.count(),
        MAX_BROADCAST_PARTS,
    )
    records = records.join(part_offsets, "part").withColumn(
        "start", col("part_start") + col("start_in_part")
    )
    return map_chunks(
        records, _decode, "ids binary", keep=["doc_id", "start", "n_tokens"]
    )


def read_ids(
    blocks: bytes, block_starts: list[int], start: int, end: int
) -> np.ndarray:
    """Return a record's token ids in the range ``[start, end)``, decoding only the blocks that contain them."""
    first_block, offset = divmod(start, BLOCK_VALUES)
    bounds = np.array(
        [*block_starts, len(blocks)][first_block : math.ceil(end / BLOCK_VALUES) + 1]
    )
    if len(bounds) < 2 or end <= start:
        return np.empty(0, ID_DTYPE)
    data = np.frombuffer(blocks, np.uint8)[bounds[0] : bounds[-1]]
    return decode_blocks(data, bounds[:-1] - bounds[0])[offset : offset + end - start]


class _PartEncoder:
    """Encodes one partition's chunks in order. Each task attempt unpickles a fresh instance, so retries are safe."""

    def __init__(self, encoder: Broadcast, percentile: float, end_id: int):
        self._encoder = encoder
        self._percentile = percentile
        self._end_id = end_id
        self._tokens_so_far = 0

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        ids, offsets = self._encoder.value.encode(chunk["text"], self._end_id)
        n_tokens = np.diff(offsets)
        first_blocks = lengths_to_offsets(-(-n_tokens // BLOCK_VALUES))
        doc_idx = offsets_to_parent_indices(first_blocks)
        block_sizes = np.minimum(
            BLOCK_VALUES,
            n_tokens[doc_idx]
            - (np.arange(len(doc_idx)) - first_blocks[doc_idx]) * BLOCK_VALUES,
        )
        data, block_offsets = encode_blocks(ids, block_sizes, self._percentile)
        starts, self._tokens_so_far = self._tokens_so_far + offsets[
            :-1
        ], self._tokens_so_far + len(ids)
        return {
            "start_in_part": starts,
            "n_tokens": n_tokens,
            "block_starts": to_list_array(
                block_offsets[:-1] - block_offsets[first_blocks[doc_idx]], first_blocks
            ),
            "blocks": to_binary_array(data, block_offsets[first_blocks]),
        }


def _decode(chunk: pa.RecordBatch) -> dict:
    data, offsets = to_byte_buffer(chunk["blocks"])
    block_starts = chunk["block_starts"]
    absolute_starts = (
        np.repeat(offsets[:-1], block_starts.value_lengths().to_numpy())
        + block_starts.flatten().to_numpy()
    )
    return {
        "ids": to_binary_array(
            decode_blocks(data, absolute_starts),
            lengths_to_offsets(chunk["n_tokens"].to_numpy()) * ID_DTYPE.itemsize,
        )
    }
