"""Data quality checks that validate bronze records against the expected ingest output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from hiringlake.functions.text import has_more_words_than
from hiringlake.functions.times import is_iso_time, landing_date
from hiringlake.operators.job_posts import MIN_WORDS

VALIDATION_ERRORS = ("no_id", "no_text", "short_text", "bad_time")


def with_validation_errors(records: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``faults``, an array of validation errors. A null ``created_at`` is allowed."""
    text = col("text")
    created_at = col("created_at")
    conditions = {
        "no_id": coalesce("id", lit("")) == "",
        "no_text": text.isNull(),
        "short_text": ~has_more_words_than(text, min_words),
        "bad_time": created_at.isNotNull() & ~is_iso_time(created_at),
    }
    errors = array(*(when(conditions[error], error) for error in VALIDATION_ERRORS))
    return records.withColumn("faults", array_compact(errors))


def count_errors_per_file(validated: DataFrame) -> DataFrame:
    """Count total records, records with each validation error and valid records per file."""
    counts = validated.groupBy("file_name").agg(
        count("*").alias("records"),
        *(
            count_if(array_contains("faults", error)).alias(error)
            for error in VALIDATION_ERRORS
        ),
        count_if(size("faults") == 0).alias("valid"),
    )
    run_date = landing_date("file_name").alias("run_date")
    return counts.select("file_name", run_date, "records", *VALIDATION_ERRORS, "valid")
