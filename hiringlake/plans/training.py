"""Jobs that train a model on silver posts, evaluate it on later posts and save it for scoring.

Each training run writes ``model`` and then ``metrics`` to a new version folder. A folder without
metrics belongs to an interrupted run and is never loaded.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from hiringlake.functions import fields
from hiringlake.functions.expressions import let
from hiringlake.learning.features import HASHED_COLUMN
from hiringlake.learning.models import LabelModel, PayModel, PostModel
from hiringlake.learning.segments import segment_summary, with_segment
from hiringlake.learning.splits import TEST, TRAIN, filter_split, with_split
from hiringlake.session import materialize, materialize_as_parquet
from hiringlake.sources.folder import Folder

log = logging.getLogger(__name__)

LABELS = ("work_mode", "seniority", "role_category")

_METRICS_FILE = "metrics.json"


@dataclass(frozen=True)
class Training:
    """Scored posts (with ``split``, ``target`` and ``predicted``) and evaluation metrics."""

    scored: DataFrame
    metrics: dict


def train_label_classifier(
    posts: DataFrame, labels: DataFrame, label: str, test_from: date, folder: Folder
) -> Training:
    """Train a text classifier for one of the hand-annotated ``LABELS``. Post ids must be unique."""
    targets = labels.select(col("post_id").alias("id"), col(label).alias("target"))
    return _train(LabelModel, posts.join(targets, "id", "left"), test_from, folder)


def train_salary_regressor(
    posts: DataFrame, currency: str, test_from: date, folder: Folder
) -> Training:
    """Train a salary midpoint regressor on posts that list a pay range in ``currency``."""
    midpoint = let(
        fields.pay_range(col("text")),
        lambda pay: when(pay["currency"] == currency, fields.pay_midpoint(pay)),
    )
    dataset = posts.withColumn("target", midpoint).drop("text", "text_clean")
    return _train(PayModel, dataset, test_from, folder)


def load_latest_model(model_cls: type[PostModel], folder: Folder) -> PostModel:
    """Load the model from the latest completed training run in ``folder``."""
    for name in reversed(folder.names()):
        if (folder / name).recall(_METRICS_FILE):
            return model_cls.load((folder / name / "model").path)
    raise FileNotFoundError(f"No model has been trained in {folder.path}.")


def segment_market(posts: DataFrame, reports: Folder) -> DataFrame:
    """Assign each post a ``segment`` and write per-segment summaries to the ``segments`` report."""
    segmented = with_segment(materialize(posts))
    segment_summary(segmented).write.json((reports / "segments").path, mode="overwrite")
    return segmented


def _train(
    model_cls: type[PostModel], posts: DataFrame, test_from: date, folder: Folder
) -> Training:
    posts = materialize_as_parquet(
        model_cls.with_slots(with_split(posts, "target", test_from))
    )
    model = model_cls.train(filter_split(posts, TRAIN))
    train_count, baseline = (
        filter_split(posts, TRAIN).agg(count("*"), model_cls.constant_guess()).first()
    )
    test_metrics = model.score(filter_split(posts, TEST)).agg(
        count("*").alias("test_posts"),
        model_cls.measure(col("predicted")).alias(model_cls.measure_name),
        model_cls.measure(lit(baseline)).alias(f"baseline_{model_cls.measure_name}"),
    )
    metrics = {"train_posts": train_count, **test_metrics.first().asDict()}
    log.info("Trained %s for %s: %s", model_cls.__name__, folder.path, metrics)
    if model.is_trained:
        next_version = (
            max(map(int, filter(str.isdecimal, folder.names())), default=0) + 1
        )
        version_folder = folder / f"{next_version:06d}"
        model.save((version_folder / "model").path)
        version_folder.remember(_METRICS_FILE, json.dumps(metrics))
    return Training(model.score(posts).drop(HASHED_COLUMN), metrics)
