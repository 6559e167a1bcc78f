"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hiringlake.operators.joins import broadcast_if_small
from hiringlake.session import filter_unset_settings, materialize_as_parquet
from hiringlake.sources.folder import Folder
from hiringlake.sources.tables import repartition_if_small

ASCII_WHITESPACE = " \t\n\v\f\r"

# Reduce Spark's 64 MB default: the JVM and the Python worker hold several copies of each batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the Parquet table ``name``. With ``spread``, repartition a small table across cores."""
    table_path = Folder(spark, tables_dir) / f"{name}.parquet"
    df = spark.read.parquet(table_path.pattern)
    return repartition_if_small(df, table_path) if spread else df


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drop null IDs; treat null text as empty."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    for key, value in filter_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, leaving the columns unchanged."""
    excluded_ids = broadcast_if_small(
        materialize_as_parquet(excluded_docs.select("doc_id"))
    )
    docs = docs.filter(col("doc_id").isNotNull())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Sum ``column`` over all rows, returning 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism
