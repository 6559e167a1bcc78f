"""Readers for the raw tables, each a Parquet file or folder named ``<name>.parquet``."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from hiringlake import schemas
from hiringlake.sources.folder import Folder

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


class RawTables:
    """Reads the tables defined in ``schemas.RAW_TABLES`` from one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. With ``spread``, repartition it if it is too small for Spark to split."""
        df = self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(
            self._table(name).pattern
        )
        return repartition_if_small(df, self._table(name)) if spread else df

    def stream(
        self, name: str, spread: bool = False, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream that also picks up files added later."""
        reader = self.spark.readStream.schema(schemas.RAW_TABLES[name])
        # The streaming file source accepts a single file only if the path is a glob pattern.
        pattern = f"{self._folder.pattern}/{{{name}}}.parquet"
        df = reader.options(**file_stream_options(files_per_batch)).parquet(pattern)
        return repartition_if_small(df, self._table(name)) if spread else df

    def _table(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"


def repartition_if_small(df: DataFrame, table: Folder) -> DataFrame:
    """Repartition ``df`` across cores if its source Parquet ``table`` is too small to split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(islice(table.file_sizes(), num_cores))
    is_splittable = (
        len(file_sizes) == num_cores or sum(file_sizes) >= num_cores * _ROW_GROUP_BYTES
    )
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_TASK_BYTES)
    return df if is_splittable or num_partitions < 2 else df.repartition(num_partitions)


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return file stream options. By default Spark skips files a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
