"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_BYTES_KEY = "spark.hiringlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

STREAM_SALT_BUCKETS = 64

_BYTES_PER_FIELD = 16
_SLICES_PER_TASK = 8


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per ``key``.

    Uses a broadcast join if the table is small enough, and a salted join otherwise. Iterative
    callers with a known size bound can pass ``is_small`` to skip the size check. Either side may
    be evaluated twice, so materialize expensive inputs first.
    """
    if is_small is None:
        is_small = fits_broadcast(table)
    if is_small:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys with a hash of the ``spread_by`` columns.

    Each key gets salt buckets in proportion to its frequency, and its lookup rows are replicated
    to each bucket, so rare keys add no overhead. Frequencies are unknown for streaming input, so
    every key gets ``STREAM_SALT_BUCKETS`` buckets.
    """
    if rows.isStreaming:
        rows, table = (
            side.withColumn("_salts", lit(STREAM_SALT_BUCKETS))
            for side in (rows, table)
        )
    else:
        hot_keys = broadcast(_find_hot_keys(rows, key))
        rows, table = (
            side.withColumn("_hash", xxhash64(key))
            .join(hot_keys, "_hash", "left")
            .drop("_hash")
            for side in (rows, table)
        )
    num_salts = coalesce("_salts", lit(1))
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast limit. Use for joins without skew."""
    return broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its size is within the session's broadcast limit."""
    return table.agg(size_in_bytes(table)).first()[0] <= broadcast_limit(table)


def broadcast_limit(table: DataFrame) -> int:
    """Return the broadcast limit, in bytes, for the table's session."""
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's uncompressed size."""
    row_size = sum(
        (_field_size(field) for field in table.schema), lit(0).cast("bigint")
    )
    return coalesce(F.sum(row_size), lit(0))


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the hash and salt count of each key with more than ``1 / num_slices`` of the rows.

    There are at most ``num_slices`` such keys, so the result is safe to broadcast.
    """
    num_slices = _SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = rows.groupBy(xxhash64(key).alias("_hash")).count()
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = ceil(row_fraction * num_slices).cast("int")
    return key_counts.select("_hash", num_salts.alias("_salts")).filter(
        col("_salts") > 1
    )


def _field_size(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_FIELD)
    else:
        content = to_json(field.name)
    return coalesce(octet_length(content), lit(0)) + _BYTES_PER_FIELD
