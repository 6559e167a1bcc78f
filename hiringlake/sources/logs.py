"""Tables that grow by appending."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from hiringlake import schemas
from hiringlake.functions.times import utc_date
from hiringlake.operators.joins import broadcast_if_small
from hiringlake.sources.dated import DatePartitionedTable, Dates, run_date_in
from hiringlake.sources.folder import Folder


class PartitionedStateLog:
    """What a stream must remember, kept by the week of its ``run_date`` and read by date.

    This takes the place of streaming state, so a batch costs what its dates hold and not what the
    stream has ever seen. A replayed batch appends its rows again, so readers take them as a set.
    """

    def __init__(self, folder: Folder, schema: str):
        self._weeks = DatePartitionedTable(folder, f"week date, {schema}")

    def append(self, rows: DataFrame) -> None:
        """Add rows."""
        self._weeks.append(rows.withColumn("week", trunc("run_date", "week")))

    def read(self, dates: Dates | None = None) -> DataFrame:
        """The rows of ``dates``, or all."""
        self._weeks.folder.create()
        if dates is None:
            return self._weeks.read().drop("week")
        weeks = {day and day - timedelta(day.weekday()) for day in dates}
        return self._weeks.read(weeks).filter(run_date_in(dates)).drop("week")


class ReplyStore:
    """Every raw reply or failure of the language model, in the shape of ``model_replies``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._months = DatePartitionedTable(
            folder, f"month date, {schemas.RAW_TABLES['model_replies']}"
        )

    def append(self, replies: DataFrame) -> None:
        """Add replies. The files of earlier ones are not touched."""
        self._months.append(
            replies.withColumn("month", trunc(utc_date("replied_at"), "month"))
        )

    def read(self) -> DataFrame:
        """All replies."""
        self.folder.create()
        return self._months.read().drop("month")

    def erase(self, post_ids: DataFrame) -> None:
        """Rewrite the months that have a reply about one of the posts, without those replies."""
        post_ids = broadcast_if_small(post_ids.toDF("post_id"))
        affected = (
            self._months.read().join(post_ids, "post_id", "left_semi").select("month")
        )
        if months := [month for (month,) in affected.distinct().collect()]:
            remaining = self._months.read(months).join(post_ids, "post_id", "left_anti")
            self._months.replace(remaining, months)
