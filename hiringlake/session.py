"""SparkSession setup, scoped configuration and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Reading text costs far more per byte than opening a file. With Spark's default, a table with many
# small date partitions and a few large ones has all its large files packed into one task.
BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

_SQL_DEFAULTS = {
    **BALANCED_SCAN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Text is expensive to process, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Shuffle files are not read again once the table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TEXT_WRITE_SETTINGS = {
    # zstd roughly halves the size of posts compared with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # With a single writer, each task first sorts its rows by partition, which spills to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

_AGGREGATE_PUSHDOWN_SETTINGS = {
    **BALANCED_SCAN_SETTINGS,
    "spark.sql.parquet.aggregatePushdown": "true",
    # Spark's default list minus Parquet, whose V1 reader does not support aggregate pushdown.
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
}

_STARTUP_SETTINGS = {
    # Loops and streams repeat the same stages; the default of 100 cannot cache one iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "hiringlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in filter_unset_settings(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``settings`` not already configured by the cluster or the user."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def text_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager tuned for writing full posts to a few partitions per task."""
    return scoped_settings(spark, filter_unset_settings(spark, _TEXT_WRITE_SETTINGS))


def row_count_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for loading Parquet tables and counting rows from file footers."""
    return scoped_settings(
        spark, filter_unset_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with ``spark``'s config plus ``settings``, isolated from other queries."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hiringlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet and optionally read it back in another session.

    Parquet allows column pruning and gives the planner accurate size statistics. A checkpoint
    keeps its plan's size estimate; an iterative self-join squares that estimate on every
    iteration, until planning takes longer than execution.
    """
    return _write_and_read_parquet(
        df, new_scratch_path(df.sparkSession, "table"), read_session
    )


class Scratch:
    """Manages a job's intermediate tables, deleting each on release or on context exit."""

    def __init__(self):
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._paths)

    def write(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize_as_parquet`, but track the new directory for cleanup."""
        path = new_scratch_path(df.sparkSession, "step")
        table = _write_and_read_parquet(df, path)
        self._paths[table] = path
        return table

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Write the next iteration's ``df``, then release the previous iteration's ``table``."""
        new_table = self.write(df)
        self.release(table)
        return new_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup because the job's result depends on it."""
        del self._paths[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`write`. They must not be read afterwards."""
        for table in tables:
            spark = table.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._paths.pop(table)
            )
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            path.getFileSystem(hadoop_conf).delete(path, True)


def _write_and_read_parquet(
    df: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    spark = df.sparkSession
    with scoped_settings(
        spark, filter_unset_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
    ):
        df.write.parquet(path)
    return (read_session or spark).read.schema(df.schema).parquet(path)
