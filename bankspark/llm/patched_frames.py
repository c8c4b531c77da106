"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values, in blocks of up to 128.

Each block subtracts its minimum and bit-packs the residuals at the width needed for a chosen percentile.
The high bits of the outliers follow as a list of patches. All numbers are little-endian::

    minimum (4 bytes) | count | width | patches | bytes per patch (1 byte each)
    count * width bits, least significant first, padded to a byte boundary
    the position of each patch in the block (1 byte each)
    the high bits of each patch

Encoding and decoding are vectorised: each block is a row of a matrix, and a mask marks the bytes in use.
"""

import numpy as np

from bankspark.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("count", "u1"),
        ("width", "u1"),
        ("patches", "u1"),
        ("patch_bytes", "u1"),
    ]
)


def encode_blocks(
    values: np.ndarray, counts: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` in blocks of sizes ``counts``, and return the encoded bytes and the block offsets."""
    block_ids = np.arange(len(counts))
    valid_mask = _prefix_mask(counts, BLOCK_VALUES)
    frames = np.full(valid_mask.shape, 2**32 - 1, "<u4")
    frames[valid_mask] = values
    sorted_frames = np.sort(frames, axis=1)
    minimum = sorted_frames[:, 0]
    frames = (frames - minimum[:, None]) * valid_mask

    header = np.zeros(len(counts), _HEADER_DTYPE)
    rank = np.maximum(np.ceil(counts * percentile / 100).astype(int), 1) - 1
    width = _bit_length(sorted_frames[block_ids, rank] - minimum)
    high_bits = frames >> width[:, None]
    patch_block_ids, patch_positions = np.divmod(
        np.flatnonzero(high_bits > 0), BLOCK_VALUES
    )
    header["minimum"], header["count"], header["width"] = minimum, counts, width
    header["patches"] = np.bincount(patch_block_ids, minlength=len(counts))
    header["patch_bytes"] = (
        _bit_length(sorted_frames[block_ids, counts - 1] - minimum) - width + 7
    ) // 8

    masks = _used_byte_masks(header)
    packed, positions, patches = (np.zeros(mask.shape, np.uint8) for mask in masks[1:])
    for bits in np.unique(width[width > 0]).tolist():
        packed[width == bits, : BLOCK_VALUES * bits // 8] = _pack_bits(
            frames[width == bits], bits
        )
    positions[masks[2]], patches.view("<u4")[masks[2]] = (
        patch_positions,
        high_bits[patch_block_ids, patch_positions],
    )
    matrix = np.hstack(
        [header.view(np.uint8).reshape(len(counts), -1), packed, positions, patches]
    )
    used_mask = np.hstack(masks)
    return matrix[used_mask], lengths_to_offsets(np.count_nonzero(used_mask, axis=1))


def decode_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode all blocks in ``data`` into a flat array, given the starting byte offset of each block."""
    header = data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    masks = _used_byte_masks(header)
    used_mask = np.hstack(masks)
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data
    _, packed, positions, patches = np.hsplit(
        matrix, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )

    width = header["width"]
    frames = np.zeros((len(header), BLOCK_VALUES), "<u4")
    for bits in np.unique(width[width > 0]).tolist():
        frames[width == bits] = _unpack_bits(
            packed[width == bits, : BLOCK_VALUES * bits // 8], bits
        )
    block_ids = np.repeat(np.arange(len(header)), header["patches"])
    frames[block_ids, positions[masks[2]]] |= (
        np.ascontiguousarray(patches).view("<u4")[masks[2]] << width[block_ids]
    )
    frames += header["minimum"][:, None]
    return frames[_prefix_mask(header["count"], BLOCK_VALUES)]


def _prefix_mask(counts: np.ndarray, num_columns: int) -> np.ndarray:
    return np.arange(num_columns, dtype=np.int16) < counts.astype(np.int16)[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _used_byte_masks(header: np.ndarray) -> list[np.ndarray]:
    """Return a mask of used bytes for each block section: header, packed bits, patch positions and patch high bits."""
    packed_bytes = (header["count"].astype(int) * header["width"] + 7) // 8
    patch_mask = _prefix_mask(header["patches"], max(1, header["patches"].max()))
    return [
        np.ones((len(header), _HEADER_DTYPE.itemsize), bool),
        _prefix_mask(packed_bytes, BLOCK_VALUES * int(header["width"].max()) // 8),
        patch_mask,
        (
            patch_mask[:, :, None] & _prefix_mask(header["patch_bytes"], 4)[:, None, :]
        ).reshape(len(header), -1),
    ]


def _value_byte_overlaps(bits: int) -> list[tuple[int, int, int]]:
    """Return ``(value index, byte index, bit shift)`` for each overlap when 8 values are packed into ``bits`` bytes."""
    pairs = (
        (value_idx, byte_idx, 8 * byte_idx - bits * value_idx)
        for value_idx in range(8)
        for byte_idx in range(bits)
    )
    return [
        (value_idx, byte_idx, shift)
        for value_idx, byte_idx, shift in pairs
        if -8 < shift < bits
    ]


def _pack_bits(frames: np.ndarray, bits: int) -> np.ndarray:
    values = np.ascontiguousarray(frames.reshape(-1, 8).T) & np.uint32(2**bits - 1)
    packed = np.zeros((bits, values.shape[1]), np.uint8)
    for value_idx, byte_idx, shift in _value_byte_overlaps(bits):
        packed[byte_idx] |= (
            values[value_idx] >> shift if shift >= 0 else values[value_idx] << -shift
        ).astype(np.uint8)
    return packed.T.reshape(len(frames), -1)


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    byte_rows = packed.reshape(-1, bits).T.astype(np.uint32, order="C")
    values = np.zeros((8, byte_rows.shape[1]), np.uint32)
    for value_idx, byte_idx, shift in _value_byte_overlaps(bits):
        values[value_idx] |= (
            byte_rows[byte_idx] << shift
            if shift >= 0
            else byte_rows[byte_idx] >> -shift
        )
    return (values & np.uint32(2**bits - 1)).T.reshape(len(packed), -1)
