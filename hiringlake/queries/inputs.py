"""Shared query inputs, derived from the raw tables without materializing any layer."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower
from pyspark.sql.types import ArrayType

from hiringlake.functions.expressions import join_with_pipes
from hiringlake.operators import silver
from hiringlake.operators.dictionary import AliasMatcher, build_alias_map
from hiringlake.operators.gold import pair_by_position
from hiringlake.operators.job_posts import job_posts
from hiringlake.operators.threads import filter_hiring_threads
from hiringlake.plans.layers import enrich_by_date
from hiringlake.sources.bronze import BronzeTable
from hiringlake.sources.tables import RawTables

# Fixed as-of time for the queries, start date of the history and run date of the daily job.
AS_OF = datetime(2026, 1, 19)
FIRST_DAY = date(2024, 8, 1)
SILVER_DAY = date(2026, 1, 3)
SILVER_DAY_WINDOW = [SILVER_DAY + timedelta(offset) for offset in (-1, 0, 1)]


class Inputs(RawTables):
    """Accessors for the raw tables and the derived datasets that most queries share."""

    def stories(self) -> DataFrame:
        """Read the story hits."""
        return self.read("story_hits")

    def threads(self) -> DataFrame:
        """Return the official hiring threads."""
        return filter_hiring_threads(self.stories())

    def hits(self) -> DataFrame:
        """Read the comment hits, repartitioned for parallel cleaning."""
        return self.read("comment_hits", spread=True)

    def job_posts(self) -> DataFrame:
        """Return the job posts from all hiring threads."""
        return job_posts(self.hits(), self.threads())

    def replies(self) -> DataFrame:
        """Read the raw model replies, repartitioned for parallel parsing."""
        return self.read("model_replies", spread=True)

    def alias_map(self) -> DataFrame:
        """Build the alias map from the dictionary entries."""
        return build_alias_map(self.read("tech_aliases"))

    def dictionary(self) -> AliasMatcher:
        """Return a matcher for the technology aliases."""
        return AliasMatcher(self.alias_map())

    def bronze(self) -> BronzeTable:
        """Return the bronze table."""
        return BronzeTable(self.read("bronze_posts"))

    def records(self) -> DataFrame:
        """Read bronze with ``text_clean``, keeping duplicates and repartitioning for extraction."""
        return self.read("bronze_posts", spread=True).withColumn(
            "text_clean", lower("text")
        )

    def dated_records(self) -> DataFrame:
        """Return the bronze records that daily jobs process: those with a non-null ``run_date``."""
        return self.bronze().read().dropna(subset="run_date")

    def daily_posts(self, tagged: bool = False) -> DataFrame:
        """Compute silver deduplicated per date (daily jobs); add ``tech_stack`` if ``tagged``."""
        return self._posts(self.dated_records(), silver.WITHIN_DATE, tagged)

    def distinct_posts(self, tagged: bool = False) -> DataFrame:
        """Compute silver deduplicated across dates (backfill); add ``tech_stack`` if ``tagged``."""
        return self._posts(self.bronze().read(), silver.ACROSS_DATES, tagged)

    def silver_by_date(self) -> DataFrame:
        """Return tagged :meth:`daily_posts` partitioned by date, like the stored silver table."""
        posts = silver.deduplicate(self.dated_records(), silver.WITHIN_DATE)
        return enrich_by_date(posts, self.dictionary())

    def gold(self) -> DataFrame:
        """Compute the gold rows that the daily jobs produce."""
        return pair_by_position(self.daily_posts(tagged=True))

    def _posts(
        self, records: DataFrame, dedup_scope: Sequence[str], tagged: bool
    ) -> DataFrame:
        posts = silver.deduplicate(records, dedup_scope)
        return (
            silver.enrich(posts, self.dictionary())
            if tagged
            else silver.with_extracted_fields(posts)
        )


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a ``|``-delimited string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_with_pipes(name) for name in array_columns})
