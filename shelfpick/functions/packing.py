"""Lossless compression of numeric arrays."""

import numpy as np
import pyarrow as pa

_HEADER_BYTES = 8


def compress_array(values: np.ndarray) -> bytes:
    """Flatten ``values``, shuffle them into byte planes and compress them with zstd.

    Exponents and the high bytes of ids vary little, but only compress well when contiguous.
    """
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return values.size.to_bytes(_HEADER_BYTES) + pa.compress(
        planes, "zstd", asbytes=True
    )


def restored(data: pa.BinaryScalar, kind: type[np.generic]) -> np.ndarray:
    """Decompress ``data`` produced by ``compress_array`` into a flat array of dtype ``kind``."""
    buffer = data.as_buffer()
    values = np.empty(int.from_bytes(buffer[:_HEADER_BYTES].to_pybytes()), kind)
    if len(values):
        planes = np.frombuffer(
            pa.decompress(buffer[_HEADER_BYTES:], values.nbytes, "zstd"), "u1"
        )
        for byte_offset, plane in enumerate(planes.reshape(values.itemsize, -1)):
            values.view(np.uint8)[byte_offset :: values.itemsize] = plane
    return values


class CompressedArrayReader:
    """Reads an array stored as ``compress_array`` chunks, decompressing them on demand."""

    def __init__(self, pieces: pa.ListScalar, kind: type[np.generic]):
        self._unread = (restored(chunk, kind) for chunk in pieces.values)
        self._rest = np.zeros(0, kind)

    def take(self, count: int) -> np.ndarray:
        """Read the next ``count`` values."""
        while len(self._rest) < count:
            self._rest = np.append(self._rest, next(self._unread))
        values, self._rest = self._rest[:count], self._rest[count:]
        return values
