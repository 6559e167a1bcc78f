"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hiringlake.llm.arrays import splitmix64, unpack
from hiringlake.llm.documents import ASCII_WHITESPACE

# Lookup tables that mark which byte values are part of a word.
NON_SPACE_TABLE = bytes(chr(byte) not in ASCII_WHITESPACE for byte in range(256))
LETTER_TABLE = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


class TokenizedTexts:
    """A batch of texts split into words, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    In ``data`` every text is followed by one space, and text ``t`` begins at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NON_SPACE_TABLE):
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, self.offsets = unpack(delimited, np.uint8)
        self.data = data.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        if not len(indices):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized eight-byte steps."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            chunks = uint64_view[self.starts[remaining] + offset] & masks
            hashes[remaining] = splitmix64(hashes[remaining] ^ chunks)
            remaining = np.flatnonzero(lengths > offset + 8)
        for i in remaining:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def tokenize_normalized(texts: pa.Array, digits: bool) -> TokenizedTexts:
    """Split texts into lowercase words of Unicode letters and marks, and optionally ``digits``."""
    separator_pattern = (
        r"[^\x00-\x7F\p{L}\p{M}\p{N}]" if digits else r"[^\x00-\x7F\p{L}\p{M}]"
    )
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, separator_pattern, " ")
    )
    return TokenizedTexts(normalized, ALPHANUMERIC_TABLE if digits else LETTER_TABLE)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each span of words, in time independent of the span's length.

    A span is hashed as the polynomial of its word hashes modulo 2**64. This equals the difference
    of two prefix sums, divided by the power of the base at the start of the span.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(hashes), _HASH_BASE_INVERSE, np.uint64).cumprod()
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
