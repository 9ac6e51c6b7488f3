"""Stream VByte compression (Lemire, Kurz and Rupp, 2018), using one to four bytes per integer.

Byte lengths are stored separately from the data as 2-bit codes, four per control byte, so the
decoder can use a lookup table instead of branching on every byte.
"""

import numpy as np

# Maps each control byte to a mask of the bytes stored from its four 32-bit little-endian integers.
STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> 2 * np.arange(4)[:, None]) % 4
).reshape(256, 16)


def n_control_bytes(n_values: int) -> int:
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as control bytes followed by data bytes."""
    values = values.astype("<u4")
    length_codes = np.zeros(4 * n_control_bytes(len(values)), np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes()
        + values.view(np.uint8)[_stored_byte_indices(control, len(values))].tobytes()
    )


def decode(encoded: bytes | memoryview, n_values: int) -> np.ndarray:
    control, data = np.split(
        np.frombuffer(encoded, np.uint8), [n_control_bytes(n_values)]
    )
    value_bytes = np.zeros(4 * n_values, np.uint8)
    value_bytes[_stored_byte_indices(control, n_values)] = data
    return value_bytes.view("<u4")


def _stored_byte_indices(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(
        STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values]
    )
