"""Dashboard tables and the end-to-end pipeline that builds them from raw hits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hiringlake.analytics import reports
from hiringlake.operators.dictionary import AliasMatcher
from hiringlake.operators.gold import filter_by_roles
from hiringlake.plans.ingest import catch_up
from hiringlake.sources.dated import DatePartitionedTable
from hiringlake.sources.folder import Folder
from hiringlake.sources.lake import Lake
from hiringlake.streaming.refresh import refresh_on_arrival


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's three tables, each evaluated lazily."""

    roles: DataFrame
    panels: DataFrame
    explorer: DataFrame

    def export(self, folder: Folder) -> "Dashboard":
        """Write each table as JSON for the frontend and return the exported tables."""
        exported = {}
        for name, table in vars(self).items():
            table.write.json(
                (folder / name).path, mode="overwrite", ignoreNullFields=False
            )
            exported[name] = folder.spark.read.json(
                (folder / name).pattern, table.schema
            )
        return Dashboard(**exported)


def dashboard(gold: DatePartitionedTable, roles: Sequence[str] = ()) -> Dashboard:
    """Build the dashboard filtered by ``roles``. The list of available roles is not filtered."""
    gold_df = gold.read()
    filtered_df = filter_by_roles(gold_df, roles)
    return Dashboard(
        roles=reports.distinct_roles(gold_df),
        panels=reports.panels(filtered_df),
        explorer=reports.job_explorer(filtered_df),
    )


def run_dashboard_pipeline(
    stories: DataFrame,
    hits: DataFrame,
    dictionary: AliasMatcher,
    lake: Lake,
    start_date: date,
    end_date: date,
    roles: Sequence[str] = (),
) -> Dashboard:
    """Ingest a date range, refresh silver and gold, and return the dashboard.

    The refresh tracks processed bronze files in its own checkpoint. It is a no-op when there are no
    new files, but still picks up batches that an interrupted run landed and never processed.
    """
    catch_up(stories, hits, lake.bronze, lake.checkpoints, start_date, end_date)
    layers = (lake.bronze, dictionary, lake.silver, lake.gold)
    checkpoint = lake.streams / "refresh"
    refresh_on_arrival(*layers, checkpoint, gold_pairs=lake.gold_pairs)
    return dashboard(lake.gold, roles)
