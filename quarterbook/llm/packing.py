"""Serialise sequences of words or integers into a single compressed binary value.

This reduces shuffle size: one Spark row per word takes several times the size of the word itself.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_COMPRESSION_LEVEL = 1
_HEADER_BYTES = 8


def pack_words(words: Iterable[bytes]) -> bytes:
    """Compress one or more words, which must not contain line feeds."""
    return zstandard.compress(b"\n".join(words), _COMPRESSION_LEVEL)


def unpack_words(packed_values: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Decompress each packed value into its list of words."""
    return pc.split_pattern(
        pa.array(
            map(zstandard.decompress, packed_values.to_pylist()), pa.large_binary()
        ),
        b"\n",
    )


def pack_integers(numbers: np.ndarray) -> bytes:
    """Compress integers losslessly as a non-zero bitmap followed by the byte planes of the non-zero values."""
    nonzero_mask = numbers != 0
    values = numbers[nonzero_mask].astype(np.int64)
    # Zigzag encoding moves the sign to the lowest bit, so small magnitudes have all-zero high bytes.
    zigzag = (values << 1 ^ values >> 63).astype("<u8")
    byte_width = np.min_scalar_type(zigzag.max(initial=0)).itemsize
    planes = [
        np.packbits(nonzero_mask),
        *zigzag.view(np.uint8).reshape(-1, 8).T[:byte_width],
    ]
    data = b"".join(plane.tobytes() for plane in planes)
    return numbers.size.to_bytes(_HEADER_BYTES) + zstandard.compress(
        data, _COMPRESSION_LEVEL
    )


def unpack_integers(pack: bytes) -> np.ndarray:
    """Decompress packed integers into a flat array of the narrowest dtype that holds them."""
    size = int.from_bytes(pack[:_HEADER_BYTES])
    data = np.frombuffer(zstandard.decompress(pack[_HEADER_BYTES:]), np.uint8)
    bitmap_bytes = (size + 7) // 8
    nonzero_indexes = np.flatnonzero(
        np.unpackbits(data[:bitmap_bytes], count=size).view(bool)
    )
    if not len(nonzero_indexes):
        return np.zeros(size, np.int8)
    planes = data[bitmap_bytes:].reshape(-1, len(nonzero_indexes))
    zigzag = np.frombuffer(planes.T.tobytes(), f"<u{len(planes)}")
    numbers = np.zeros(size, f"i{len(planes)}")
    numbers[nonzero_indexes] = (zigzag >> 1 ^ -(zigzag & 1)).view(numbers.dtype)
    return numbers
