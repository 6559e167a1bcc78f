"""From bronze records to silver posts: remove repeats, then read the fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, lower

from hiringlake import schemas
from hiringlake.functions import fields
from hiringlake.functions.expressions import coalesce_empty_array
from hiringlake.functions.times import landing_date, month_index
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.frames import first_per_key

# Of two repeats, the one that comes first in this order survives.
DEDUP_ORDER = ("run_date", "created_at", "id", "text", "author")

# How far repeats are looked for: as the daily job does, or as a backfill does.
WITHIN_DATE = ("run_date",)
ACROSS_DATES = ()


def with_run_date(records: DataFrame) -> DataFrame:
    """Add ``run_date``, the day a record landed, from its ``file_name``. It may be null."""
    return records.withColumn("run_date", landing_date("file_name"))


def drop_null_text(records: DataFrame) -> DataFrame:
    """Drop records whose text is null. Empty text stays."""
    return records.filter(col("text").isNotNull()).select(*DEDUP_ORDER)


def deduplicate_by_id(records: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Drop re-landed and edited records. Null ids count as one id."""
    return first_per_key(records, ["id", *scope], DEDUP_ORDER)


def deduplicate_by_text(records: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Drop reposts. Whole texts are compared, so no hash collision can merge two posts."""
    return first_per_key(records, ["text", *scope], DEDUP_ORDER)


def deduplicate(records: DataFrame, scope: Sequence[str]) -> DataFrame:
    """One record per id and then one per text, among those that have a text."""
    return deduplicate_by_text(deduplicate_by_id(drop_null_text(records), scope), scope)


def with_keys(posts: DataFrame) -> DataFrame:
    """Add ``original_id``, the text's hash ``comment_key`` and the lower-cased ``text_clean``."""
    return posts.withColumns(
        {
            "original_id": col("id"),
            "comment_key": F.hash("text"),
            "text_clean": lower("text"),
        }
    )


def with_extracted_fields(posts: DataFrame) -> DataFrame:
    """Add the keys and every field that needs no dictionary. Unused ones are never computed."""
    text = col("text")
    described = with_keys(posts).withColumns(
        {
            "company": fields.company(text),
            "location": fields.work_mode(col("text_clean")),
            "roles": fields.roles(text),
        }
    )
    return described.withColumn("seniority", fields.seniority(col("roles")))


def enrich(posts: DataFrame, dictionary: AliasMatcher) -> DataFrame:
    """Dated posts in the silver schema."""
    return dictionary.tag(with_extracted_fields(posts)).select(
        *schemas.column_names(schemas.SILVER)
    )


def retag_tech_stacks(posts: DataFrame, dictionary: AliasMatcher) -> DataFrame:
    """Silver posts as ``dictionary`` tags them, with their earlier tags in ``old_stack``."""
    return dictionary.tag(posts.withColumnRenamed("tech_stack", "old_stack"))


def diff_tech_stacks(retagged: DataFrame) -> DataFrame:
    """The posts of :func:`with_new_stacks` whose tags differ, with what is added and removed."""
    old = coalesce_empty_array("old_stack")
    new = col("tech_stack")
    added = array_except(new, old)
    removed = array_except(old, new)
    return retagged.filter(new != old).select(
        "run_date", "id", "tech_stack", added.alias("added"), removed.alias("removed")
    )


def deduplicate_across_dates(posts: DataFrame) -> DataFrame:
    """Silver posts with each id and each text only once, for jobs that pay or learn per post."""
    return deduplicate_by_text(deduplicate_by_id(posts, ACROSS_DATES), ACROSS_DATES)


def with_month(posts: DataFrame) -> DataFrame:
    """The silver posts that have a landing date, with the number of its ``month``."""
    return posts.dropna(subset="run_date").withColumn("month", month_index("run_date"))


def filter_known_employers(posts: DataFrame) -> DataFrame:
    """The silver posts whose employer is known."""
    return posts.filter(fields.is_named(col("company")))
