"""Per-row calls to an external service, made from the executors."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from hiringlake.session import materialize

# Limits the number of calls repeated when a task is retried.
_CALLS_PER_TASK = 10_000


def call_per_row(
    requests_df: DataFrame,
    call_fn: Callable[..., str],
    arg_columns: Sequence[str],
    passthrough_columns: Sequence[str],
    concurrency: int,
) -> DataFrame:
    """Apply ``call_fn`` to each row's ``arg_columns`` and capture its ``reply`` or ``error``.

    The result also includes ``passthrough_columns``. Each task has ``concurrency`` calls in flight,
    and a failed call does not stop the others. The result is materialized, so reusing it or losing
    an executor later does not repeat any calls.
    """

    def try_call(*args: object) -> tuple[str | None, str | None]:
        try:
            reply = call_fn(*args)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        if not isinstance(reply, str):
            return None, f"The reply is {type(reply).__name__}, not text."
        return reply.encode(errors="replace").decode(), None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        try_call, *(batch[name].to_pylist() for name in arg_columns)
                    )
                )
                output_batch = batch.select(list(passthrough_columns))
                for index, name in enumerate(("reply", "error")):
                    values = pa.array(
                        [result[index] for result in results], pa.string()
                    )
                    output_batch = output_batch.append_column(name, values)
                yield output_batch

    schema = StructType([requests_df.schema[name] for name in passthrough_columns])
    schema.add("reply", StringType()).add("error", StringType())
    input_df = materialize(
        requests_df.select(*dict.fromkeys([*passthrough_columns, *arg_columns]))
    )
    num_calls = input_df.count()
    num_cores = requests_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_calls, num_cores), 1 + num_calls // _CALLS_PER_TASK)
    return materialize(
        input_df.repartition(num_partitions).mapInArrow(process_batches, schema)
    )
