"""Read a session's executed physical plans, including those for writes, checkpoints and streams."""

import io
import json
from collections.abc import Iterator
from pathlib import Path

import zstandard
from pyspark.sql import SparkSession


def executed_plans(
    spark: SparkSession, log_dir: Path, prefix: str
) -> Iterator[tuple[str, str]]:
    """Yield (job tag, plan) for each plan executed so far under a tag starting with ``prefix``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    (log,) = log_dir.glob("local-*")
    with zstandard.ZstdDecompressor().stream_reader(
        log.open("rb"), read_across_frames=True
    ) as raw:
        for line in io.TextIOWrapper(raw, encoding="utf-8"):
            if "SQLExecutionStart" in line[:100] and line.endswith("\n"):
                event = json.loads(line)
                plan = event["physicalPlanDescription"]
                yield from (
                    (tag, plan) for tag in event["jobTags"] if tag.startswith(prefix)
                )
