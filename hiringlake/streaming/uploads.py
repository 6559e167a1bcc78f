"""Process uploaded bronze files through to gold, recording each file's status in a ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from hiringlake.functions.expressions import first_match
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.frames import last_per_key
from hiringlake.operators.gold import gold_row_count
from hiringlake.operators.silver import (
    DEDUP_ORDER,
    WITHIN_DATE,
    deduplicate_by_id,
    deduplicate_by_text,
    with_extracted_fields,
)
from hiringlake.plans.layers import build_derived
from hiringlake.session import Scratch
from hiringlake.sources import array_files
from hiringlake.sources.dated import repartition_by_date, distinct_dates
from hiringlake.sources.folder import Folder
from hiringlake.sources.lake import Lake
from hiringlake.sources.logs import PartitionedStateLog
from hiringlake.sources.versioned import MergeOnReadTable
from hiringlake.streaming.runner import start

_UPLOAD_SCHEMA = "file_path string, run_date date, turn bigint, uploaded_at timestamp"
_COUNT_COLUMNS = ("records", "silver_rows", "gold_rows")


class UploadProcessor:
    """Builds a lake's silver and gold tables from the latest upload of each path.

    Uploads are appended to a log. A file's path determines its date, so each batch rebuilds its
    date partitions from the log, fully replacing earlier uploads of the same path. The ledger is
    committed last, so work left by an interrupted run is picked up again.
    """

    def __init__(self, lake: Lake, dictionary: AliasMatcher):
        self._lake, self._dictionary = lake, dictionary
        self._folder = lake.streams / "uploads"
        self._log = PartitionedStateLog(
            self._folder / "log", f"{_UPLOAD_SCHEMA}, length bigint, content string"
        )
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._ledger = MergeOnReadTable(
            self._folder / "ledger",
            f"{_UPLOAD_SCHEMA}, length bigint, status string, {counts_schema}",
            _get_latest_uploads,
        )

    def start(self, uploads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Call :meth:`apply` on each micro-batch of a stream of uploads."""
        writer = uploads.writeStream.foreachBatch(lambda batch, _: self.apply(batch))
        return start(writer, self._folder, interval)

    def watch(self, inbox: Folder, interval: str) -> StreamingQuery:
        """Call :meth:`poll` periodically, since Spark's file source misses overwritten files."""
        ticks = inbox.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = ticks.writeStream.foreachBatch(lambda *_: self.poll(inbox))
        return start(writer, self._folder / "clock", interval)

    def poll(self, inbox: Folder) -> None:
        """Call :meth:`apply` on files whose path, upload time or size differs from the ledger."""
        join_keys = ["file_path", "uploaded_at", "length"]
        with Scratch() as scratch:
            changed = array_files.list_files(inbox).join(
                self._ledger.read(), join_keys, "left_anti"
            )
            changed = scratch.write(changed.select(*join_keys))
            (min_upload_micros,) = changed.agg(
                unix_micros(F.min("uploaded_at"))
            ).first()
            if min_upload_micros is not None:
                # This predicate is pushed down to the scan, so older files are not opened.
                is_recent = col("uploaded_at") >= timestamp_micros(
                    lit(min_upload_micros)
                )
                files = array_files.list_files(inbox).filter(is_recent)
                self.apply(files.join(changed, "file_path", "left_semi"))

    def apply(self, uploads: DataFrame) -> None:
        """Load a batch with ``file_path``, ``content`` and ``uploaded_at`` (the ordering key)."""
        ledger_version = lit(self._ledger.version() + 1).cast("bigint")
        length = (
            col("length") if "length" in uploads.columns else octet_length("content")
        )
        uploads = uploads.withColumns(
            {
                "run_date": array_files.file_date(),
                "turn": ledger_version,
                "length": length.cast("bigint"),
            }
        )
        with Scratch() as scratch:
            uploads = scratch.write(uploads)
            self._log.append(uploads)
            dates = distinct_dates(uploads)
            files = _get_latest_uploads(self._log.read(dates))
            parsed = array_files.parse_files(files)
            files = parsed.unionByName(files.filter(~_is_json()), True).drop("content")
            files = scratch.write(files.withColumn("turn", ledger_version))
            posts = scratch.write(self._survivors(files))
            valid_dates = list(filter(None, dates))
            lake = self._lake
            lake.silver.replace(posts, valid_dates)
            build_derived(lake.silver, lake.gold, lake.gold_pairs, valid_dates)
            self._ledger.apply(_entries(files, posts))

    def ledger(self) -> DataFrame:
        """Return each path's ``run_date``, ``status``, and record, silver and gold row counts."""
        return self._ledger.read().select(
            "file_path", "run_date", "status", *_COUNT_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return ``file_path`` and ``content`` for files whose latest upload is unreadable."""
        quarantined = self.ledger().filter("status = 'quarantined'")
        uploads = self._log.read(distinct_dates(quarantined)).join(
            quarantined, "file_path", "left_semi"
        )
        return _get_latest_uploads(uploads).select("file_path", "content")

    def _survivors(self, files: DataFrame) -> DataFrame:
        """Build deduplicated silver rows with ``file_path``, breaking ties by the smallest path."""
        records = array_files.explode_records(files).dropna(subset=["run_date", "text"])
        records = records.select(*DEDUP_ORDER, "file_path")
        posts = deduplicate_by_text(
            deduplicate_by_id(records, WITHIN_DATE), WITHIN_DATE
        )
        return self._dictionary.tag(with_extracted_fields(repartition_by_date(posts)))


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    return last_per_key(uploads, ["file_path"], ["turn", "uploaded_at"])


def _is_json() -> Column:
    return col("file_path").endswith(".json")


def _entries(files: DataFrame, posts: DataFrame) -> DataFrame:
    status = first_match(
        [
            (~_is_json(), "ignored"),
            (col("records").isNull(), "quarantined"),
            (col("run_date").isNull(), "undated"),
        ],
        "loaded",
    )
    row_counts = posts.groupBy("file_path").agg(
        count("*").alias("silver_rows"), F.sum(gold_row_count()).alias("gold_rows")
    )
    entries = files.withColumns(
        {"status": status, "records": array_size("records").cast("long")}
    )
    return entries.join(row_counts, "file_path", "left").fillna(0, list(_COUNT_COLUMNS))
