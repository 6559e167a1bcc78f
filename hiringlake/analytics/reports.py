"""Report page metrics from gold rows. All sorts include tie-breakers for deterministic results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    row_number,
)

from hiringlake.operators.ranking import number_rows, top

TOP_TECHNOLOGIES = 10
EXPLORER_ROWS = 50


def value_counts(
    gold: DataFrame, column: str, count_col: str = "gold_rows"
) -> DataFrame:
    """Count rows per non-null value of ``column``."""
    return (
        gold.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def top_technologies(gold: DataFrame, limit: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Return the top technologies by post count. Gold lists each technology once per post."""
    return top(value_counts(gold, "tech", "posts"), [desc("posts"), asc("tech")], limit)


def distinct_roles(gold: DataFrame) -> DataFrame:
    """Return the distinct non-null roles for the role filter."""
    return gold.select("role").filter(col("role").isNotNull()).distinct()


def seniority_distribution(gold: DataFrame) -> DataFrame:
    """Count gold rows and posts per seniority. ``share`` is row-based, so long posts weigh more."""
    counts = (
        gold.filter(col("seniority").isNotNull())
        .groupBy("seniority", "run_date", "job_id")
        .count()
        .groupBy("seniority")
        .agg(F.sum("count").alias("gold_rows"), count("*").alias("posts"))
    )
    global_window = Window.partitionBy()
    return counts.withColumn(
        "share", col("gold_rows") / F.sum("gold_rows").over(global_window)
    )


def panels(gold: DataFrame, max_techs: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Count gold rows for the top technologies chart and the seniority chart in a single scan."""
    return _ranked_panels(_unpivot_labels(gold), "gold_rows", max_techs)


def post_panels(pairs: DataFrame, max_techs: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Build the :func:`panels` charts from role-technology pairs, counting each post once."""
    return _ranked_panels(_unpivot_labels(pairs).distinct(), "posts", max_techs)


def job_explorer(gold: DataFrame, limit: int = EXPLORER_ROWS) -> DataFrame:
    """Return the most recent rows for the job explorer."""
    return top(gold, _newest_first(), limit).select(
        "position", "run_date", "company", "location", "role", "tech", "description"
    )


def rank_by_recency(gold: DataFrame) -> DataFrame:
    """Number all rows from newest to oldest."""
    return number_rows(gold, _newest_first())


def _unpivot_labels(gold: DataFrame) -> DataFrame:
    chart_data = gold.select(
        "run_date", "job_id", col("tech").alias("technologies"), "seniority"
    )
    return chart_data.unpivot(["run_date", "job_id"], None, "panel", "label").dropna(
        subset="label"
    )


def _ranked_panels(labels: DataFrame, count_col: str, max_techs: int) -> DataFrame:
    counts = labels.groupBy("panel", "label").agg(count("*").alias(count_col))
    position = row_number().over(
        Window.partitionBy("panel").orderBy(desc(count_col), "label")
    )
    return counts.select(
        "panel", position.alias("position"), "label", count_col
    ).filter((col("panel") == "seniority") | (col("position") <= max_techs))


def _newest_first() -> list[Column]:
    return [
        desc_nulls_last("run_date"),
        *map(asc_nulls_last, ("job_id", "role", "tech")),
    ]
