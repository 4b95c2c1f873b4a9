"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Each control byte packs the lengths of four integers, two bits each, least significant first.
Control bytes are stored separately from the data, so one table lookup per control byte locates all
of its data bytes.
"""

import numpy as np

# Control bytes processed per chunk, sized so that temporary arrays stay in the CPU cache.
CHUNK_SIZE = 1 << 12
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of the stored bytes among its four integers' 16 little-endian bytes.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the control bytes and data bytes, zero-padding the input to a multiple of four."""
    quads = np.pad(values, (0, -len(values) % 4)).reshape(-1, 4)
    control = np.zeros(len(quads), np.uint8)
    data = [np.zeros(0, np.uint8)]
    for start in range(0, len(quads), CHUNK_SIZE):
        chunk = quads[start : start + CHUNK_SIZE].astype("<u4")
        extra_bytes = sum((chunk >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
        # The multiplication packs the four 2-bit lengths into the most significant byte.
        control[start : start + CHUNK_SIZE] = codes = (
            extra_bytes.view("<u4").ravel() * 0x01041040 >> 24
        )
        data.append(
            chunk.view(np.uint8).compress(_BYTE_MASKS.take(codes, axis=0).ravel())
        )
    return control, np.concatenate(data)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    decoded = np.zeros(16 * len(control), np.uint8)
    for start in range(0, len(control), CHUNK_SIZE):
        offsets = np.flatnonzero(
            _BYTE_MASKS.take(control[start : start + CHUNK_SIZE], axis=0)
        )
        decoded[16 * start :][offsets], data = (
            data[: len(offsets)],
            data[len(offsets) :],
        )
    return decoded.view("<u4")[:count]
