"""A table of the current version of every job post, with edits and deletions applied."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from hiringlake.operators.job_posts import (
    POST_VERSIONS_SCHEMA,
    newest_versions,
    build_post_versions,
)
from hiringlake.operators.threads import filter_hiring_threads
from hiringlake.sources.folder import Folder
from hiringlake.sources.versioned import MergeOnReadTable


class CurrentPosts:
    """Merge-on-read table of posts. Batches are applied idempotently and in any order."""

    def __init__(self, folder: Folder):
        self._versions = MergeOnReadTable(folder, POST_VERSIONS_SCHEMA, newest_versions)

    def apply(self, stories: DataFrame, hits: DataFrame) -> None:
        """Apply the upserts and deletes from one batch of hits."""
        self._versions.apply(build_post_versions(hits, filter_hiring_threads(stories)))

    def replay(self, stories: DataFrame, hits: DataFrame, num_batches: int) -> None:
        """Replay history in equal ``seen_at`` intervals, committing each separately."""
        seen_micros = unix_micros("seen_at")
        first, last = hits.agg(F.min(seen_micros), F.max(seen_micros)).first()
        if first is None:
            return
        versions = build_post_versions(hits, filter_hiring_threads(stories))
        bounds = (
            first + (last + 1 - first) * i // num_batches
            for i in range(num_batches + 1)
        )
        for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds):
            in_interval = (col("seen_at") >= start) & (col("seen_at") < end)
            self._versions.apply(versions.filter(in_interval))

    def read(self) -> DataFrame:
        """Return the comments whose latest version is a job post."""
        return self._versions.read().filter(col("text").isNotNull())
