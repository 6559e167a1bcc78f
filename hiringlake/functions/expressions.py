"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    from_json,
    lit,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that Spark constant-folds at plan time."""
    return from_json(lit(json.dumps(value)), data_type)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    (condition, value), *rest = cases
    result = when(condition, value)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def coalesce_empty_array(array_col: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(array_col, array().cast("array<string>"))


def join_with_pipes(array_col: Column | str) -> Column:
    """Join a string array into a ``|``-delimited string for flat exports."""
    return array_join(array_col, "|")
