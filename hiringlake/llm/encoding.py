"""Turning a batch of texts into token ids inside a task."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hiringlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    to_list_array,
    pack,
    concat_ranges,
    unpack,
)
from hiringlake.llm.documents import ASCII_WHITESPACE
from hiringlake.llm.words import TokenizedTexts

_MAX_CACHED_TOKENS = 8_000_000
_TEXTS_PER_CALL = 1024
_WORDS_PER_TEXT = 16
_PUNCTUATION_MASK = bytes(chr(byte) in ".,;:!?" for byte in range(256))
_PROBE_TEXTS = [
    "The",
    "it",
    "'s",
    "ΟΔΟΣ",
    "\u0301e",
    "1 23",
    "--",
    "日本語",
    "x\x1fy",
    "a.b,c;d:e!f?'s",
]


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Whether :class:`WordEncoder` gives the tokenizer's own ids, judged by probe texts.

    That takes a tokenizer that drops white space and never looks across it, or from a letter to a
    stop such as a comma.
    """
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    texts = pa.array(
        [
            gap.join(["", *_PROBE_TEXTS, *added, ""])
            for gap in (*ASCII_WHITESPACE, ASCII_WHITESPACE)
        ]
    )
    return all(
        map(
            np.array_equal,
            CachedWordEncoder(tokenizer)(texts),
            encode_texts(tokenizer, texts),
        )
    )


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and where each text's begin."""
    ids, lengths = [np.empty(0, np.uint32)], []
    for first in range(0, len(texts), _TEXTS_PER_CALL):
        some = (
            texts.slice(first, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = [
            one.ids
            for one in tokenizer.encode_batch_fast(some, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        lengths += map(len, encoded)
    return np.concatenate(ids), lengths_to_offsets(lengths)


class CachedWordEncoder:
    """:func:`encode_texts` for a tokenizer that encodes word by word, asking it once per word.

    The ids of words are remembered by hash. When that memory is full, it starts afresh.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = _MAX_CACHED_TOKENS):
        self._tokenizer = tokenizer
        self._capacity = capacity
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > self._capacity:
            self._forget()
        words = TokenizedTexts(_separate_punctuation(texts))
        hashes = words.hashes()
        chosen, codes = distinct(hashes)
        order = np.argsort(hashes[chosen])
        places = np.empty_like(order)
        places[order] = self._look_up(words, chosen[order], hashes[chosen[order]])
        starts = self._starts[places][codes]
        lengths = self._lengths[places][codes]
        return (
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty((2, 0), np.int32)

    def _look_up(
        self, words: TokenizedTexts, chosen: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Where the words with these ordered hashes are remembered, after learning the new ones."""
        places, is_known = find(self._hashes, hashes)
        is_new = ~is_known
        ids, starts, lengths = self._encode(words.strings(chosen[is_new]))
        self._hashes = np.insert(self._hashes, places[is_new], hashes[is_new])
        self._starts = np.insert(self._starts, places[is_new], len(self._ids) + starts)
        self._lengths = np.insert(self._lengths, places[is_new], lengths)
        self._ids = np.concatenate([self._ids, ids])
        return places + np.cumsum(is_new) - is_new

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' ids, and where each word's start and how many they are.

        Much of a call's cost is per text. So words of letters alone are sent several to a text and
        told apart by their end-of-word tokens, if there turns out to be exactly one for each.
        """
        is_joined = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        count = np.count_nonzero(is_joined)
        groups = to_list_array(
            words.filter(is_joined), [*range(0, count, _WORDS_PER_TEXT), count]
        )
        ids, _ = encode_texts(self._tokenizer, pc.binary_join(groups, " "))
        ends = 1 + np.flatnonzero(self._ends_word[ids])
        if len(ends) != count:
            is_joined = np.zeros_like(is_joined)
            ids = ids[:0]
            ends = ends[:0]
        more, more_bounds = encode_texts(self._tokenizer, words.filter(~is_joined))
        bounds = np.concatenate([[0], ends, len(ids) + more_bounds[1:]])
        places = (
            np.where(is_joined, is_joined.cumsum(), len(ends) + (~is_joined).cumsum())
            - 1
        )
        return np.concatenate([ids, more]), bounds[places], np.diff(bounds)[places]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """A space between each ASCII letter and a stop after it, which leaves fewer distinct words."""
    data, offsets = unpack(texts, np.uint8)
    stops = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_MASK), bool)
    )
    lowered = data[stops - 1] | 0x20
    stops = stops[(lowered >= ord("a")) & (lowered <= ord("z"))]
    return pack(
        np.insert(data, stops, ord(" ")), offsets + np.searchsorted(stops, offsets)
    )
