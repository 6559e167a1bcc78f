"""Convert HTML bodies to plain text."""

import html
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from hiringlake.functions.expressions import nested_literal, let
from hiringlake.functions.text import strip

_LINE_BREAK = r"[\v\x1c-\x1e]"

# A quoted ">" is skipped only when the quotes delimit an attribute value.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>"""
_MARKUP_PATTERNS = (
    rf"(?<raw>script|style)(?=[\s/>]){_REST_OF_TAG}(?<!/>).*?(?:</\k<raw>(?=[\s/>])[^>]*+>|\z)",
    rf"[a-z]{_REST_OF_TAG}",
    r"!--(?:-?>|.*?--!?>)",
    r"(?!!--)[/!?][^>]*+>",
)
# Matches text followed by markup. Each match is anchored to the end of the previous one, so
# unclosed markup ("a <b ratio") ends the search in linear time and is preserved as text.
_TEXT_THEN_MARKUP = (
    rf"\G((?:[^<]+|<(?![A-Za-z/!?]))*+)<(?is:{'|'.join(_MARKUP_PATTERNS)})"
)

# Matches the part of a character reference after the "&".
_ENTITY = r"^(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]+);?"
# Looked up first because they account for nearly all occurrences. The empty string is a bare "&".
_COMMON_ENTITIES = ("", "#x2F;", "#x27;", "quot;", "amp;", "gt;", "lt;")
# Legacy entities such as "copy" need no semicolon and may be followed directly by other letters.
_LEGACY_ENTITIES = {
    name: value for name, value in html5.items() if not name.endswith(";")
}
# Control codes are dropped or, from 128 upward, decoded as Windows-1252.
_CONTROL_CODES = {
    str(code): html.unescape(f"&#{code};") for code in (*range(32), *range(127, 160))
}


def html_to_text(body: Column) -> Column:
    """Convert HTML to trimmed, non-blank lines of text, treating null as empty.

    Forums escape user input, so character references are decoded both before and after markup is
    stripped. Tags and comments become line breaks; scripts and styles are dropped.
    """
    markup = decode_entities(coalesce(body, lit("")))
    text = decode_entities(regexp_replace(markup, _TEXT_THEN_MARKUP, "$1\n"))
    lines = transform(split(text, _LINE_BREAK), strip)
    return array_join(array_remove(lines, ""), "\n")


def decode_entities(text: Column) -> Column:
    """Decode one level of HTML5 character references, leaving unknown ones unchanged."""

    def decode_leading_entity(fragment: Column) -> Column:
        return let(
            regexp_extract(fragment, _ENTITY, 0),
            lambda entity: concat(
                _decode_entity(entity), _strip_prefix(fragment, entity)
            ),
        )

    fragments = transform(
        split(text, "&"),
        lambda fragment, i: when(i == 0, fragment).otherwise(
            decode_leading_entity(fragment)
        ),
    )
    return array_join(fragments, "")


def _decode_entity(entity: Column) -> Column:
    common_entities = {name: html.unescape(f"&{name}") for name in _COMMON_ENTITIES}
    legacy_name = regexp_extract(entity, f"^(?:{'|'.join(_LEGACY_ENTITIES)})", 0)
    return coalesce(
        _look_up(common_entities, entity),
        when(
            entity.startswith("#"), let(_parse_code_point(entity), _decode_code_point)
        ),
        _look_up(html5, entity),
        concat(
            _look_up(_LEGACY_ENTITIES, legacy_name), _strip_prefix(entity, legacy_name)
        ),
        concat(lit("&"), entity),
    )


def _parse_code_point(entity: Column) -> Column:
    """Parse ``#65;`` or ``#x41;``. Eight digits suffice to detect an out-of-range code point."""
    digits = regexp_extract(entity, "#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    return (
        when(entity.rlike("^#[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )


def _decode_code_point(code: Column) -> Column:
    is_invalid = code.between(0xD800, 0xDFFF) | (code > sys.maxunicode)
    is_noncharacter = code.between(0xFDD0, 0xFDEF) | (code.bitwiseAND(0xFFFE) == 0xFFFE)
    return coalesce(
        when(is_invalid, "\ufffd").when(is_noncharacter, ""),
        _look_up(_CONTROL_CODES, code.cast("string")),
        decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"),
    )


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(nested_literal(mapping, "map<string, string>"), key)


def _strip_prefix(text: Column, prefix: Column) -> Column:
    return substr(text, length(prefix) + 1)
