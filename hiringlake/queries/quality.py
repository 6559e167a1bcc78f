"""Data quality and pipeline audit queries."""

from pyspark.sql import DataFrame, SparkSession

from hiringlake import schemas
from hiringlake.analytics import quality
from hiringlake.operators.catchup import get_missed_posts
from hiringlake.operators.frames import empty
from hiringlake.plans.scans import validate_records
from hiringlake.queries.inputs import AS_OF, FIRST_DAY, Inputs
from hiringlake.sources.lake import Lake


def validate_bronze_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate bronze records, quarantine invalid ones and return failure counts per file."""
    records = Inputs(spark, sf_dir).read("bronze_posts", spread=True)
    return validate_records(records, Lake.scratch(spark).quarantine)


def ingest_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each story's hits accepted as job posts and those filtered out, by reason."""
    inputs = Inputs(spark, sf_dir)
    return quality.ingest_funnel(inputs.hits(), inputs.threads())


def missed_posts_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the job posts missed by daily ingestion, with the reason for each."""
    inputs = Inputs(spark, sf_dir)
    no_checkpoints = empty(spark, schemas.CHECKPOINTS)
    return get_missed_posts(
        inputs.hits(), inputs.threads(), no_checkpoints, FIRST_DAY, AS_OF.date()
    )


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold for each landing date."""
    inputs = Inputs(spark, sf_dir)
    return quality.layer_reconciliation(inputs.dated_records(), inputs.dictionary())


def extraction_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the posts matched by each extraction rule per month."""
    return quality.extraction_coverage(Inputs(spark, sf_dir).daily_posts(tagged=True))


def rule_label_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a confusion matrix of the work mode and seniority rules against manual labels."""
    inputs = Inputs(spark, sf_dir)
    return quality.rule_confusion_matrix(
        inputs.distinct_posts(), inputs.read("post_labels")
    )
