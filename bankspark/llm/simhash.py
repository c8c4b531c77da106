"""Near-duplicate detection by SimHash: similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from bankspark.llm.frames import document_key, cast_id, map_chunks, stored, text_of
from bankspark.llm.hamming_trie import find_spanning_edges
from bankspark.operators.components import connected_components
from bankspark.operators.joins import join_aggregate

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 16_384


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group ``doc_id, text`` rows into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For every input row, including duplicates, returns ``doc_id, doc_key``, its 64-bit ``fingerprint``,
    the smallest id in its component as ``component_id``, and that document's key as ``first_key``.
    Null ids sort last, so ``component_id`` is null only if all ids in the component are. A text shorter than
    a shingle counts as one shingle. Null texts and texts without words have fingerprint 0, so they share a component.
    Texts are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = docs.select(cast_id(), document_key(), text_of())
    fingerprint_fn = partial(_fingerprint_chunk, shingle_words=shingle_words)
    fingerprints = stored(
        map_chunks(
            rows, fingerprint_fn, "fingerprint bigint", keep=["doc_id", "doc_key"]
        )
    )
    edges = stored(
        find_spanning_edges(
            stored(fingerprints.select("fingerprint").distinct()), max_distance
        )
    )

    labels = stored(
        connected_components(edges, edges.count()).toDF("fingerprint", "label")
    )
    labelled = fingerprints.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    representatives = labelled.groupBy("label").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "doc_key")).alias("first")
    )
    return join_aggregate(labelled, representatives, "label").selectExpr(
        "doc_id",
        "doc_key",
        "fingerprint",
        "first.doc_id AS component_id",
        "first.doc_key AS first_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns, exactly once even if duplicated."""
    components = find_simhash_components(docs, shingle_words, max_distance)
    representative_keys = stored(
        components.select(col("first_key").alias("doc_key")).distinct()
    )
    rows = docs.select(struct("*").alias("row"), document_key()).dropDuplicates(
        ["doc_key"]
    )
    return rows.join(representative_keys, "doc_key", "semi").select("row.*")


def _fingerprint_chunk(chunk: pa.RecordBatch, shingle_words: int) -> dict:
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    return {"fingerprint": [_compute_simhash(text, shingle_words) for text in texts]}


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Set each bit by strict majority vote of the shingle hashes. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "big", signed=True
    )
