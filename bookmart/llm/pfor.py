"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as offsets from the block minimum:

    header      8 bytes: `_HEADER_DTYPE`
    low bits    `width` bit planes of 16 bytes; plane j holds bit j of each offset
    exceptions  for each offset that needs more bits: its index in the block (1 byte) and its
                high bits (`high_bytes` bytes, little-endian)

A block's bit width covers a percentile of its offsets, so a few outliers do not increase it.
The encoder and decoder both lay out blocks as rows of a 2D array and mask the bytes each one uses.
"""

import math

import numpy as np

from bookmart.llm.arrays import sizes_to_bounds

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("least", "<u4"),
        ("count", "u1"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded blocks and the byte offset of each block."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    matrix = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    )
    matrix = matrix.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(matrix), _HEADER_DTYPE)
    headers["count"] = np.minimum(
        len(values) - BLOCK_SIZE * np.arange(len(matrix)), BLOCK_SIZE
    )
    headers["least"] = matrix.min(axis=1)
    matrix -= headers["least"][:, None]
    matrix.flat[len(values) :] = 0

    sorted_offsets = np.sort(matrix, axis=1)
    headers["width"] = _bit_length(
        sorted_offsets[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    headers["high_bytes"] = (
        _bit_length(sorted_offsets[:, -1]) - headers["width"] + 7
    ) // 8
    high_bits = (matrix >> headers["width"].astype(np.uint32)[:, None]).ravel()
    outliers = np.flatnonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(outliers // BLOCK_SIZE, minlength=len(matrix))
    exception_mask = _prefix_mask(headers["exceptions"])
    exceptions = np.zeros(exception_mask.shape, _EXCEPTION_DTYPE)
    exceptions["place"][exception_mask], exceptions["high"][exception_mask] = (
        outliers % BLOCK_SIZE,
        high_bits[outliers],
    )

    byte_planes = [
        (matrix >> shift).astype(np.uint8)
        for shift in range(0, headers["width"].max(), 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
        for bit in range(headers["width"].max())
    ]
    padded_blocks = np.hstack(
        [headers[:, None].view(np.uint8), *bit_planes, exceptions.view(np.uint8)]
    )
    used_mask = _used_bytes_mask(headers)
    return (
        padded_blocks[used_mask].tobytes(),
        sizes_to_bounds(np.count_nonzero(used_mask, axis=1))[:-1],
    )


def decode(
    blocks: bytes, block_starts: np.ndarray, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the non-empty range [`start`, `stop`), reading only the blocks that overlap it."""
    start_block = start // BLOCK_SIZE
    stop_block = (
        len(block_starts)
        if stop is None
        else min(-(-stop // BLOCK_SIZE), len(block_starts))
    )
    data = np.frombuffer(blocks, np.uint8)
    bounds = np.append(block_starts, len(blocks))
    headers = (
        data[bounds[start_block:stop_block, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    used_mask = _used_bytes_mask(headers)
    padded_blocks = np.zeros(used_mask.shape, np.uint8)
    padded_blocks[used_mask] = data[bounds[start_block] : bounds[stop_block]]

    max_width = int(headers["width"].max())
    bit_planes, exception_bytes = np.hsplit(
        padded_blocks[:, _HEADER_DTYPE.itemsize :], [max_width * _PLANE_BYTES]
    )
    matrix = np.zeros((len(padded_blocks), BLOCK_SIZE), "<u4")
    for shift in range(0, max_width, 8):
        byte_plane = np.zeros(matrix.size, np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            bit_plane = bit_planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
            byte_plane |= np.unpackbits(bit_plane) * (1 << bit % 8)
        matrix |= byte_plane.reshape(matrix.shape).astype("<u4") << shift

    exception_mask = _prefix_mask(headers["exceptions"])
    exceptions = np.frombuffer(exception_bytes.tobytes(), _EXCEPTION_DTYPE)[
        exception_mask.ravel()
    ]
    block_index = np.nonzero(exception_mask)[0]
    matrix[block_index, exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_index]
    )
    matrix += headers["least"][:, None]
    values = matrix.ravel()[: headers["count"].sum()]
    return values[
        start
        - start_block
        * BLOCK_SIZE : None if stop is None else stop - start_block * BLOCK_SIZE
    ]


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes each block uses when every section is padded to its maximum size."""
    entry_mask = np.arange(_EXCEPTION_DTYPE.itemsize) <= headers["high_bytes"][:, None]
    exception_bytes_mask = (
        _prefix_mask(headers["exceptions"])[:, :, None] & entry_mask[:, None, :]
    )
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1),
            exception_bytes_mask.reshape(len(headers), -1),
        ]
    )


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a 2D mask in which the first `counts[i]` entries of row i are true."""
    return np.arange(counts.max()) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
