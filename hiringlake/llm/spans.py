"""Column expressions for text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from hiringlake.functions.expressions import let

_CONTEXT_LENGTH = 40
_SCAN_BLOCK_SIZE = 128


def matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value`` and the unmatched context ``before`` it."""

    def build_spans(matched: Column, gaps: Column) -> Column:
        def build_span(value: Column, gap: Column, offset: Column) -> Column:
            start = offset + F.length(gap)
            return struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                substring(gap, -_CONTEXT_LENGTH, _CONTEXT_LENGTH).alias("before"),
            )

        segment_lengths = transform(
            matched, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            exclusive_scan(segment_lengths, lambda acc, length: acc + length),
            lambda offsets: transform(
                matched, lambda value, i: build_span(value, gaps[i], offsets[i])
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matched: when(size(matched) == 0, array()).otherwise(
            let(split(text, pattern), lambda gaps: build_spans(matched, gaps))
        ),
    )


def exclusive_scan(
    numbers: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of ``numbers`` using ``merge``, starting from 0.

    Appending to an array copies it, so the scan runs in small blocks, each seeded with the merged
    totals of the preceding blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, merge(element_at(acc, -1), value)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), merge))
        return let(
            scan(totals, lit(0)),
            lambda prefixes: transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 1, size(block)),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def max_preceding_ends(spans: Column) -> Column:
    """Return, for each span, the maximum ``end`` of all preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, end: greatest(acc, end))


def replace(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start and may overlap."""

    def redact(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32.substr(4 * start + 1, 4 * (end - start))
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's.
            return decode(concat(lit(b"\0\0\xfe\xff"), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(array_max(spans["end"]), F.length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    utf32 = encode(make_valid_utf8(text), "UTF-32")
    return let(
        spans,
        lambda spans: when(size(spans) == 0, text).otherwise(
            let(
                utf32,
                lambda utf32: let(
                    max_preceding_ends(spans),
                    lambda max_ends: redact(utf32, spans, max_ends),
                ),
            )
        ),
    )
