"""Top-N and row numbering without sorting a whole table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from hiringlake.functions.expressions import nested_literal
from hiringlake.session import materialize

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_BITS = 33


def top(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top N."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based ``position`` to all rows in sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using the
    partition row counts. Range boundaries are sampled and can change on recomputation, so the
    sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_counts, initial=1)), "array<bigint>"
    )
    position = get(offsets, partition_id) + col("_slot").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return sorted_df.select(position.alias("position"), *df.columns)
