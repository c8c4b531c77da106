"""Split a chunk of texts into dictionary-encoded word arrays, so a task processes each distinct word once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from bankspark.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)

# Regular expression that matches the same words as ``alphanumeric``.
ALPHANUMERIC_WORD = r"[0-9A-Za-z\u00C0-\u1FFF\u2040-\U0010FFFF]+"

_ALPHANUMERIC_BYTES = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 word bytes: everything except ASCII, Latin-1 and typographic symbols and spaces."""
    mask = np.frombuffer(bytearray(data).translate(_ALPHANUMERIC_BYTES), bool)
    latin = np.flatnonzero(data == 0xC2)
    typographic = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [latin, latin + 1, typographic, typographic + 1, typographic + 2]
        )
    ] = False
    return mask


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``vocabulary[codes[i]]``, spans ``data[starts[i]:ends[i]]`` and belongs to text ``texts[i]``.

    Text ``t`` spans bytes ``offsets[t]:offsets[t + 1]`` and words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(
        cls, texts: pa.Array, mask_fn: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split texts into words, defined as maximal runs of the bytes selected by ``mask_fn``."""
        data, offsets = to_byte_buffer(texts)
        mask = mask_fn(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(mask & ~continues_word[:-1])
        ends = np.flatnonzero(mask & ~continues_word[1:]) + 1
        words = to_binary_array(
            data[mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        vocabulary = words.dictionary.cast(pa.string())
        return cls(
            data,
            offsets,
            bounds,
            offsets_to_parent_indices(bounds),
            starts,
            ends,
            words.indices.to_numpy(),
            vocabulary,
        )

    def code_points(self, texts: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the given texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[texts]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_idx, byte_offsets)
                - np.searchsorted(continuation_idx, text_starts)
            )
        )

    def uses(self, forms: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Given one form per vocabulary entry, return the distinct forms and the distinct (text, form) index pairs."""
        forms = forms.dictionary_encode()
        pairs = np.sort(self.texts << 32 | forms.indices.to_numpy()[self.codes])
        pairs = pairs[run_start_mask(pairs)]
        return forms.dictionary, pairs >> 32, pairs & 0xFFFFFFFF
