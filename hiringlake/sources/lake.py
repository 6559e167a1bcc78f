"""Storage layout for the tables of one deployment."""

from pyspark.sql import SparkSession

from hiringlake import schemas
from hiringlake.operators.dictionary import Boundary, AliasMatcher
from hiringlake.session import new_scratch_path
from hiringlake.sources.bronze import BronzeFolder
from hiringlake.sources.dated import DatePartitionedTable
from hiringlake.sources.folder import Folder
from hiringlake.sources.logs import ReplyStore
from hiringlake.sources.versioned import VersionedTable


class Lake:
    """The standard layout under one root. Jobs accept individual tables, so any layout works."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)
        self.bronze = BronzeFolder(self.root / "bronze")
        self.silver = DatePartitionedTable(self.root / "silver", schemas.SILVER)
        self.gold = DatePartitionedTable(self.root / "gold", schemas.GOLD)
        self.gold_pairs = DatePartitionedTable(
            self.root / "gold_pairs", schemas.GOLD_PAIRS
        )
        self.replies = ReplyStore(self.root / "replies")
        self.daily_authors = VersionedTable(
            self.root / "daily_authors", schemas.DAILY_AUTHORS
        )
        self.checkpoints = VersionedTable(
            self.root / "checkpoints", schemas.CHECKPOINTS
        )
        self.alias_map = VersionedTable(self.root / "alias_map", schemas.ALIAS_MAP)
        self.current_posts = self.root / "current_posts"
        self.quarantine = self.root / "quarantine"
        self.streams = self.root / "streams"
        self.models = self.root / "models"
        self.reports = self.root / "reports"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def dictionary(self, boundary: Boundary = Boundary.WORD) -> AliasMatcher:
        """Return a matcher for the published technology dictionary."""
        if not self.alias_map.version():
            raise FileNotFoundError(
                f"No dictionary is published at {self.alias_map.folder.path}."
            )
        return AliasMatcher(self.alias_map.read(), boundary)

    def register_views(self) -> None:
        """Register each existing layer as a temporary view of the same name for ``spark.sql``."""
        layers = {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
            "gold_pairs": self.gold_pairs,
            "replies": self.replies,
        }
        for name, layer in layers.items():
            if layer.folder.exists():
                layer.read().createOrReplaceTempView(name)
