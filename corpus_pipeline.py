"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema, regardless of column names. Rows with a null
``doc_id`` are dropped, null text is treated as empty, duplicate rows are kept or dropped together,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hiringlake.llm import decontamination, mixing, near_dedup, quality
from hiringlake.llm.documents import read_table
from hiringlake.llm.queries import MIX_SHARE, plan_production_mix, write_and_index
from hiringlake.session import Scratch, new_scratch_path

# Config key for a new token file output directory. Defaults to a path in the shared scratch directory.
TOKEN_DIR_CONF_KEY = "spark.hiringlake.tokenFolder"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"), metadata=["n_chars"])
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the minimum id per near-duplicate cluster (five-word shingles, 0.8 similarity threshold)."""
    return near_dedup.deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with up to 20% edited."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling duplicates rows."""
    return mixing.sample_mix(
        docs, plan_production_mix(mixing.document_sizes(docs)), MIX_SHARE
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return the offset, length and checksum of each row in them."""
    output_dir = spark.conf.get(TOKEN_DIR_CONF_KEY, None) or new_scratch_path(
        spark, "tokens"
    )
    return write_and_index(docs, output_dir)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    (_, first_stage), *remaining_stages = STAGES
    with Scratch() as scratch:
        docs = scratch.write(first_stage(spark, docs, sf_dir))
        for _, stage in remaining_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return scratch.keep(docs)
