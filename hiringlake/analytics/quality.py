"""Data quality metrics: row count reconciliation across layers and extraction rule coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from hiringlake.functions import fields
from hiringlake.functions.times import month_label
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.gold import gold_row_count
from hiringlake.operators.job_posts import OUTCOMES, with_outcome
from hiringlake.operators.silver import WITHIN_DATE, deduplicate, enrich, with_month


def ingest_funnel(hits: DataFrame, threads: DataFrame) -> DataFrame:
    """Count hits per story, in total and by ingestion outcome."""
    outcome_counts = with_outcome(hits, threads).groupBy("story_id", "outcome").count()
    return outcome_counts.groupBy("story_id").agg(
        F.sum("count").alias("hits"),
        *(
            F.sum(when(col("outcome") == outcome, col("count")).otherwise(0)).alias(
                outcome
            )
            for outcome in OUTCOMES
        ),
    )


def layer_reconciliation(records: DataFrame, matcher: AliasMatcher) -> DataFrame:
    """Count the rows the daily jobs drop and write per landing date, given dated bronze records."""
    has_text = col("text").isNotNull()
    bronze_counts = records.groupBy("run_date").agg(
        count("*").alias("bronze_rows"),
        count_if(has_text).alias("texts"),
        count_distinct(when(has_text, struct("id"))).alias("ids"),
    )
    silver_counts = (
        enrich(deduplicate(records, WITHIN_DATE), matcher)
        .select("run_date", gold_row_count().alias("rows"))
        .groupBy("run_date")
        .agg(
            count("*").alias("silver_rows"),
            count_if(col("rows") == 0).alias("absent_from_gold"),
            F.sum("rows").alias("gold_rows"),
        )
    )
    return (
        bronze_counts.join(silver_counts, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "bronze_rows",
            (col("bronze_rows") - col("texts")).alias("null_text"),
            (col("texts") - col("ids")).alias("repeated_id"),
            (col("ids") - col("silver_rows")).alias("repeated_text"),
            "silver_rows",
            "absent_from_gold",
            "gold_rows",
        )
    )


def extraction_coverage(posts: DataFrame) -> DataFrame:
    """Count silver posts per month matched by each extraction rule, by all rules and by none."""
    coverage_flags = {
        "with_company": fields.is_named(col("company")),
        "with_location": col("location") != fields.NO_WORK_MODE,
        "with_roles": size("roles") > 0,
        "with_tech": size("tech_stack") > 0,
    }
    return (
        with_month(posts)
        .withColumns(coverage_flags)
        .groupBy("month")
        .agg(
            count("*").alias("posts"),
            *(count_if(name).alias(name) for name in coverage_flags),
            count_if(least(*coverage_flags)).alias("complete"),
            count_if(~greatest(*coverage_flags)).alias("nothing_found"),
        )
        .withColumn("month", month_label(col("month")))
    )


def rule_confusion_matrix(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of rule output vs. manual labels for silver posts with unique ids.

    ``share`` is the fraction of posts with that ``label``, i.e. recall where ``rule_label`` matches.
    """
    predictions = posts.select("id", col("location").alias("work_mode"), "seniority")
    label_pairs = (
        struct(
            lit(field).alias("field"),
            labels[field].alias("label"),
            predictions[field].alias("rule_label"),
        )
        for field in predictions.columns[1:]
    )
    counts = (
        predictions.join(labels, predictions["id"] == labels["post_id"])
        .select(inline(array(*label_pairs)))
        .dropna(subset="label")
        .groupBy("field", "label", "rule_label")
        .agg(count("*").alias("posts"))
    )
    label_total = F.sum("posts").over(Window.partitionBy("field", "label"))
    return counts.withColumn("share", col("posts") / label_total)
