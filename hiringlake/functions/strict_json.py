"""Strict, standards-compliant JSON parsing.

Spark's parser accepts single quotes and stops after the first value, so ``{} and then prose``
parses successfully. To validate that the input is exactly one value, it is wrapped in an array and
followed by a sentinel containing the input's hash. The sentinel parses as the second of two
elements only if the input is a single, complete value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from hiringlake.functions.expressions import let

CORRUPT_RECORD_FIELD = "_mismatch"

_END_SENTINEL = "_end_of_text"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields_ddl``; return null for other input.

    The extra ``CORRUPT_RECORD_FIELD`` field is set when a value does not match its declared type.
    """
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), checksum, lit('"}]')
    )
    is_valid = let(
        from_json(wrapped_json, f"array<struct<{_END_SENTINEL} string>>", _OPTIONS),
        lambda pair: get(pair, 0).isNotNull()
        & (get(pair, 1)[_END_SENTINEL] == checksum),
    )
    return when(
        is_valid,
        from_json(text, f"{fields_ddl}, {CORRUPT_RECORD_FIELD} string", _OPTIONS),
    )


def parse_records(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON array of objects into structs; return null for other input."""
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), text, lit(f',[{{"{_END_SENTINEL}":"'), checksum, lit('"}]]')
    )
    is_valid = let(
        from_json(
            wrapped_json, f"array<array<struct<{_END_SENTINEL} string>>>", _OPTIONS
        ),
        lambda pair: has_no_nulls(get(pair, 0))
        & (get(get(pair, 1), 0)[_END_SENTINEL] == checksum),
    )
    return when(is_valid, from_json(text, f"array<struct<{fields_ddl}>>", _OPTIONS))


def has_no_nulls(values: Column) -> Column:
    """Check whether every element of an array is non-null."""
    return forall(values, isnotnull)
