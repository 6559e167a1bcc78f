"""Byte-aligned variable-length encoding of 32-bit values, with separate control and data streams.

Each value is stored as its one to four low bytes, little-endian. A control byte describes four
values, storing ``length - 1`` in two bits each, least significant first. The last group is
zero-padded. See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression"
(2018).
"""

import numpy as np

# Lookup tables mapping each control byte to which of its four values' sixteen bytes are stored.
_LENGTH_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 256**n_bytes).view(np.uint8) for n_bytes in (1, 2, 3))
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).take(_stored_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, scattering the data bytes with a vectorized table lookup."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_stored_byte_indices(control)] = data
    return padded.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
