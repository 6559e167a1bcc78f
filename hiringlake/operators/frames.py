"""DataFrame utilities shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, xxhash64


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    Catalyst inlines a column's expression into every pushed-down predicate, so filtering on a
    regular column recomputes it. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def nulls_last(*columns: str) -> list[Column]:
    """Return fields that make a struct sort by ``columns`` ascending, with nulls last."""
    return [
        field
        for name in columns
        for field in (col(name).isNull().alias(f"_no_{name}"), col(name))
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls last).

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    The remaining columns break ties.
    """
    order_by = [name for name in order_by if name not in keys]
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first_row = F.min(struct(*nulls_last(*order_by), *other_cols)).alias("_row")
    # Lead with a hash: the sort prefix is the first key's first 8 bytes, which IDs and text often share.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    return grouped.agg(first_row).select(*_unpack_row_columns(df, keys))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key. Aggregates like :func:`first_per_key`."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row = F.max(struct(*order_by, *other_cols)).alias("_row")
    return df.groupBy(*keys).agg(last_row).select(*_unpack_row_columns(df, keys))


def _unpack_row_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"_row.{name}" for name in df.columns]
