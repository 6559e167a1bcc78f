"""Text helpers and the library's shared definitions of whitespace, words and tokens."""

import operator
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring_index,
    translate,
    unhex,
)

# Unicode White_Space plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"

_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def before(text: Column, separator: str) -> Column:
    """Return the text before the first ``separator``, or the whole text if there is none."""
    return substring_index(text, separator, 1)


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words. A standalone pipe counts as a word."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    """Count the :func:`words` in the text."""
    return regexp_count(text, lit(f"{NON_SPACE}+"))


def has_more_words_than(text: Column, threshold: int) -> Column:
    """Check ``word_count(text) > threshold``, short-circuiting once the threshold is exceeded."""
    return text.rlike(f"^(?>{SPACE}*{NON_SPACE}+){{{threshold + 1}}}+")


def tokens(text: Column) -> Column:
    """Tokenize text into sequences of Unicode letters, numbers and underscores."""
    return regexp_extract_all(text, lit(f"{WORD_CHAR}+"), 0)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal ``substrings``."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def fold_case_and_accents(text: Column) -> Column:
    """Normalize text for name matching by lowercasing it and removing Latin accents."""
    accented_chars = "".join(_UNACCENTED_LETTERS)
    base_chars = "".join(_UNACCENTED_LETTERS.values())
    unaccented = translate(lower(text), accented_chars, base_chars)
    return regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def escape_regex(text: Column) -> Column:
    """Escape ``text`` for use as a literal in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a compact shuffle key."""
    return unhex(sha2(text, 256))
