"""Deduplicate passages across documents, keeping the occurrences in the earliest document.

Every window of consecutive words gets a Rabin-Karp hash. The hashes are shuffled into buckets
(``lot``) to find the minimum id among the documents containing each hash (``holders``). The hash is
joined back to all its other documents, whose repeated windows are merged into maximal intervals
and removed.

Windows are shuffled as packed arrays without their positions, at about ten bytes each. Each task
deduplicates its own chunk first, so a passage that occurs in a third of the corpus reaches its
bucket only once per chunk. A second, independent hash selects the bucket, and buckets have a
fixed size, so the collision probability per window stays near 1e-13 regardless of corpus size.

Partitioning a chunk across millions of buckets would leave about one window in each array. Instead,
a chunk is partitioned by runs of consecutive buckets, and one bucket in each run collects the windows
from many chunks and forwards them to their target buckets in a second shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length

from bankspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    to_struct_list_array,
)
from bankspark.llm.frames import group_by_bucket, cast_id, map_chunks, stored, text_of
from bankspark.llm.words import Words, hash_strings, not_blank
from bankspark.session import get_shuffle_partitions

WINDOW_WORDS = 13

# Approximate size of the input text whose windows go to one bucket.
LOT_BYTES = 8 << 20

# Number of windows a bucket's task buffers before merging them into its table of minimum ids per hash.
FOLD_WINDOWS = 2_000_000

# Maximum number of bucket runs that a chunk's windows are partitioned across.
FAN_OUT = 4096

_PACKED_WINDOWS_SCHEMA = "lot int, hashes array<bigint>, holders array<bigint>"

# Odd bases for the polynomial hashes, which are computed modulo 2**64.
_WINDOW_BASE = 0x9E3779B97F4A7C15
_LOT_BASE = 0xD1342543DE82EF95


def remove_repeated_passages(
    docs_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, before any removal. Returns ``doc_id, text, n_words, removed`` for each ``doc_id, text`` row,
    where ``removed`` lists the intervals as ``start, end`` word offsets, end exclusive. Whitespace is
    preserved except inside and immediately after a removed interval.

    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded
    from matching and left unchanged, as are null texts, empty texts and texts shorter than a window.
    Long texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    docs_df = docs_df.select(cast_id(), text_of())
    with_repeats_df = docs_df.join(
        stored(_find_repeated_windows(docs_df.dropna(), window_words)), "doc_id", "left"
    )
    output_schema = (
        "text string, n_words bigint, removed array<struct<start: bigint, end: bigint>>"
    )
    return map_chunks(
        with_repeats_df,
        partial(_remove_repeats, width=window_words),
        output_schema,
        keep=["doc_id"],
    )


def _find_repeated_windows(docs_df: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, repeats``: each document's window hashes that also occur in an earlier document."""
    total_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs_df.sparkSession), math.ceil(total_bytes / LOT_BYTES)
    )
    buckets_per_run = math.ceil(num_buckets / FAN_OUT)
    pack_fn = partial(
        _pack_windows, width=width, lots=num_buckets, lots_per_run=buckets_per_run
    )
    if buckets_per_run == 1:
        packed_df = map_chunks(docs_df, pack_fn, _PACKED_WINDOWS_SCHEMA)
    else:
        packed_df = group_by_bucket(
            map_chunks(
                docs_df, pack_fn, f"{_PACKED_WINDOWS_SCHEMA}, bound_for array<int>"
            ),
            num_buckets,
        ).applyInArrow(_rebucket_windows, _PACKED_WINDOWS_SCHEMA)
    repeats_df = group_by_bucket(packed_df, num_buckets).applyInArrow(
        _find_repeats, "doc_id bigint, hash bigint"
    )
    return repeats_df.groupBy("doc_id").agg(collect_set("hash").alias("repeats"))


def _rolling_hashes(
    values: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash of the ``width`` values at each start, as a difference of two prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def _hash_windows(words: Words, width: int, *bases: int) -> tuple[np.ndarray, ...]:
    """Return the index of each window's first word, followed by one array of window hashes per base."""
    starts = np.flatnonzero(
        np.arange(len(words.codes)) + width <= words.bounds[1:][words.texts]
    )
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    return starts, *(
        _rolling_hashes(word_hashes, starts, width, base).view(np.int64)
        for base in bases
    )


def _split_first_and_repeated(
    hashes: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one window per hash in its earliest document, and of all its windows in later ones."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, holders)
    is_first = holders == min_doc_ids[codes]
    first_idx = np.empty(len(min_doc_ids), np.int64)
    first_idx[codes[is_first]] = np.flatnonzero(is_first)
    return first_idx, np.flatnonzero(~is_first)


def _pack_windows(
    chunk: pa.RecordBatch, width: int, lots: int, lots_per_run: int
) -> dict:
    """Pack windows into one row per run of buckets, routing known repeats to negative buckets by document id.

    A hash of the chunk's content selects which bucket in each run receives the row, to balance the forwarding load.
    """
    words = Words.of(chunk["text"], not_blank)
    starts, hashes, bucket_hashes = _hash_windows(words, width, _WINDOW_BASE, _LOT_BASE)
    doc_ids = chunk["doc_id"].to_numpy()[words.texts[starts]]
    first_idx, repeat_idx = _split_first_and_repeated(hashes, doc_ids)
    doc_id_hashes = (doc_ids[repeat_idx].view(np.uint64) * np.uint64(_LOT_BASE)).view(
        np.int64
    )
    bucket_ids = np.concatenate(
        [(bucket_hashes[first_idx] >> 24) % lots, -1 - (doc_id_hashes >> 24) % lots]
    )
    output_idx = np.concatenate([first_idx, repeat_idx])
    run_offset = hash((int(hashes.sum()), int(doc_ids.sum()))) % lots_per_run
    return _pack_by_bucket(
        bucket_ids // lots_per_run * lots_per_run + run_offset,
        hashes=hashes[output_idx],
        holders=doc_ids[output_idx],
        bound_for=bucket_ids,
    )


def _pack_by_bucket(lot: np.ndarray, **columns: np.ndarray) -> dict:
    """Group by the bucket ids in ``lot``, collecting each column's values into one list per bucket."""
    order = np.argsort(
        lot.astype(np.min_scalar_type(-1 - np.abs(lot).max(initial=0))), kind="stable"
    )
    offsets = np.append(np.flatnonzero(run_start_mask(lot[order])), len(lot))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"lot": lot[order[offsets[:-1]]].astype(np.int32), **list_columns}


def _rebucket_windows(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, doc_ids, target_buckets in _iter_window_batches(packs):
        yield pa.record_batch(
            _pack_by_bucket(target_buckets, hashes=hashes, holders=doc_ids)
        )


def _iter_window_batches(packs: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a bucket's flattened lists as one array row per column, about ``FOLD_WINDOWS`` windows at a time."""
    buffer, num_windows = [], 0
    for batch in packs:
        buffer.append(
            np.stack(
                [
                    column.flatten().to_numpy()
                    for column in batch.drop_columns("lot").columns
                ]
            )
        )
        num_windows += buffer[-1].shape[1]
        if num_windows >= FOLD_WINDOWS:
            yield np.hstack(buffer)
            buffer, num_windows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _find_repeats(
    lot: tuple[pa.Scalar, ...], packs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_occurrences = np.empty((2, 0), np.int64)
    for windows in _iter_window_batches(packs):
        if lot[0].as_py() >= 0:
            windows = np.hstack([first_occurrences, windows])
            first_idx, repeat_idx = _split_first_and_repeated(*windows)
            first_occurrences = windows.take(first_idx, axis=1)
            windows = windows.take(repeat_idx, axis=1)
        yield pa.record_batch({"doc_id": windows[1], "hash": windows[0]})


def _remove_repeats(chunk: pa.RecordBatch, width: int) -> dict:
    words = Words.of(chunk["text"], not_blank)
    starts, hashes = _hash_windows(words, width, _WINDOW_BASE)
    # Salt each hash with its row index so a single lookup over the chunk only matches within a row.
    repeat_counts = chunk["repeats"].value_lengths().fill_null(0).to_numpy()
    repeat_keys = chunk["repeats"].flatten().to_numpy() + np.repeat(
        np.arange(len(chunk)), repeat_counts
    )
    is_repeat = pc.is_in(pa.array(hashes + words.texts[starts]), pa.array(repeat_keys))
    starts = starts[is_repeat.to_numpy(zero_copy_only=False)]

    is_interval_start = run_start_mask(words.texts[starts]) | (
        np.diff(starts, prepend=0) > width
    )
    start_word = starts[is_interval_start]
    end_word = starts[np.roll(is_interval_start, -1)] + width
    row_idx = words.texts[start_word]
    start_byte = words.starts[start_word]
    end_byte = np.minimum(
        np.append(words.starts, len(words.data))[end_word], words.offsets[row_idx + 1]
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([start_byte, end_byte]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_byte_counts = np.bincount(
        row_idx + 1, end_byte - start_byte, len(chunk) + 1
    ).astype(np.int64)
    return {
        "text": to_binary_array(
            words.data[keep_mask], words.offsets - np.cumsum(removed_byte_counts)
        ),
        "n_words": np.diff(words.bounds),
        "removed": to_struct_list_array(
            row_idx,
            len(chunk),
            start=start_word - words.bounds[row_idx],
            end=end_word - words.bounds[row_idx],
        ),
    }
