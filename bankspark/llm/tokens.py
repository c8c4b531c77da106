"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

A tokenizer that pre-tokenizes into words gives the same ids for a whole text as for its segments,
provided they end on word boundaries. Most segments in a corpus repeat, so each worker caches them.
"""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bankspark.llm.arrays import to_binary_array, to_byte_buffer

# End-of-document token id, appended to every document.
END_ID = 1

# Byte layout of token ids in a binary column.
ID_DTYPE = np.dtype("<u4")

# When a worker's cache of segments and ids exceeds this size, it keeps only the latest chunk's entries.
MEMORY_BYTES = 64 << 20

_PIECES_PER_CALL = 512

# If segmenting this text changes its token ids, the encoder falls back to tokenizing whole texts.
_PROBE_TEXT = "It's  a test,\tof\n\n words. \n End., café №5 1 2 x.y,z\r\n"


class TokenEncoder:
    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offset into them."""
        data, offsets = to_byte_buffer(texts)
        ids, offsets = self._encode_pieces(
            data, offsets, _piece_offsets(data, offsets) if self._by_word else offsets
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> bool:
        data, offsets = to_byte_buffer(pa.array([_PROBE_TEXT]))
        ids, _ = self._encode_pieces(data, offsets, _piece_offsets(data, offsets))
        ids_match = (
            ids.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        return ids_match and self._tokenizer.pre_tokenizer is not None

    def _encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        cache_idx = self._learn(segments.dictionary)
        encoded = self._ids.take(cache_idx)
        if self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._pieces, self._ids = segments.dictionary, encoded
        ids, byte_offsets = to_byte_buffer(encoded.take(segments.indices))
        return (
            ids.view(ID_DTYPE),
            byte_offsets[np.searchsorted(segment_offsets, offsets)]
            // ID_DTYPE.itemsize,
        )

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, tokenizing and caching any misses."""
        matches = pc.index_in(self._pieces, segments)
        cache_idx = np.full(len(segments), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        batches = (
            misses.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return cache_idx

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        words = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(segments) + 1)
        )
        return to_binary_array(
            np.array(encoding.ids, ID_DTYPE), token_offsets * ID_DTYPE.itemsize
        )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer for reuse across tasks. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_file)
    if path.name == tokenizer_file:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return spark.sparkContext.broadcast(
        _PickleByValue(TokenEncoder(path.read_text(encoding="utf-8")))
    )


class _PickleByValue:
    """Unpickles as the wrapped object, including its class; a plain broadcast pickles the class by reference."""

    def __init__(self, wrapped: object):
        self._wrapped = wrapped

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._wrapped),)


def _piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return segment offsets: text boundaries, whitespace after a visible character, ``.`` or ``,`` after a letter."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # No two-byte character from U+00C0 onward is whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
