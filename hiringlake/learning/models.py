"""Models that predict one value per post: a label from its text, or pay from its profile."""

import logging
from abc import ABC, abstractmethod
from itertools import compress
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    mode,
    percentile_approx,
    stddev_pop,
)

from hiringlake.learning import features
from hiringlake.session import Scratch

log = logging.getLogger(__name__)

_MIN_POSTS_PER_TASK = 1_500

_LABEL_REG_PARAM = 0.03
_L1_RATIO = 0.5
_L1_PENALTY = _LABEL_REG_PARAM * _L1_RATIO


class PostModel(ABC):
    """Base model that fits ``target`` and adds ``predicted``, null if it had no training data."""

    value_type: str
    measure_name: str
    # Features in less than this fraction of the training posts have zero weight at the optimum.
    weightless_below = 0.0

    def __init__(self, pipeline: PipelineModel | None):
        self._stages = pipeline

    @classmethod
    def with_slots(cls, posts: DataFrame) -> DataFrame:
        """Add hashed features if missing. Store the result to train and score without rehashing."""
        if features.HASHED_COLUMN in posts.columns:
            return posts
        return features.with_slots(posts, cls.terms())

    @classmethod
    def train(cls, posts: DataFrame) -> Self:
        """Train a model. Every post must have a non-null ``target``."""
        with Scratch() as scratch:
            examples = scratch.write(
                cls.with_slots(posts).select("target", features.HASHED_COLUMN)
            )
            num_examples = examples.count()
            if not num_examples:
                return cls(None)
            # Avoid small partitions: every task sends a full gradient on each solver iteration.
            parallelism = posts.sparkSession.sparkContext.defaultParallelism
            examples = examples.coalesce(
                min(parallelism, 1 + num_examples // _MIN_POSTS_PER_TASK)
            )
            vectorizer = features.fit_vectorizer(
                examples, num_examples * cls.weightless_below
            )
            examples = vectorizer.transform(features.with_active_features(examples))
            # Persist because the solver scans its input more than once before caching it.
            examples = examples.select("target", "features").persist()
            try:
                return cls(PipelineModel([vectorizer, *cls.fit(examples)]))
            finally:
                examples.unpersist()

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    @property
    def is_trained(self) -> bool:
        """Whether a pipeline was fitted. False if the training set was empty."""
        return self._stages is not None

    def save(self, path: str) -> None:
        """Write a trained model to a new directory."""
        self._stages.save(path)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted`` column to ``posts``."""
        if not self.is_trained:
            return posts.withColumn("predicted", lit(None).cast(self.value_type))
        featurized_posts = features.with_active_features(
            self.with_slots(posts), self.weighted_slots()
        )
        return self._stages.transform(featurized_posts).select(
            *posts.columns, "predicted"
        )

    def weighted_slots(self) -> list[int] | None:
        """Return the feature indices that affect a trained model's output, or None if all may."""
        return None

    @staticmethod
    @abstractmethod
    def terms() -> Column:
        """Return the expression that extracts the model's input terms from a post."""

    @staticmethod
    @abstractmethod
    def fit(examples: DataFrame) -> list[Transformer]:
        """Fit and return the pipeline stages that map ``features`` to ``predicted``."""

    @staticmethod
    @abstractmethod
    def constant_guess() -> Column:
        """Return an aggregate for the baseline: the best constant prediction of ``target``."""

    @staticmethod
    @abstractmethod
    def measure(prediction: Column) -> Column:
        """Return an aggregate metric that evaluates ``prediction`` against ``target``."""


class LabelModel(PostModel):
    """Logistic regression on a post's tokens.

    Most tokens in a post are uninformative and manual labels are noisy, so the regularization
    includes an L1 term that drives the weights of those tokens to zero.

    A weight is nonzero only if its loss gradient exceeds the L1 penalty. Features are standardized
    and no residual exceeds 1, so for a feature present in a fraction p of the posts the gradient is
    at most sqrt(p / (1 - p)). Pruning features too rare to reach the penalty leaves the optimum
    unchanged and keeps the solver's vectors from growing with every new name or typo.
    """

    value_type = "string"
    measure_name = "accuracy"
    weightless_below = _L1_PENALTY**2 / (1 + _L1_PENALTY**2)
    terms = staticmethod(features.text_terms)

    def weighted_slots(self) -> list[int]:
        vectorizer, classifier, _ = self._stages.stages
        has_nonzero_weight = classifier.coefficientMatrix.toArray().any(axis=0)
        return [
            int(index) for index in compress(vectorizer.vocabulary, has_nonzero_weight)
        ]

    @staticmethod
    def fit(examples: DataFrame) -> list[Transformer]:
        label_indexer = StringIndexer(inputCol="target", outputCol="class").fit(
            examples
        )
        classifier = LogisticRegression(
            labelCol="class",
            regParam=_LABEL_REG_PARAM,
            elasticNetParam=_L1_RATIO,
            tol=1e-3,
            maxIter=features.MAX_SOLVER_ITERATIONS,
        ).fit(label_indexer.transform(examples))
        log.info(
            "The classifier converged in %d steps.", classifier.summary.totalIterations
        )
        classifier.setRawPredictionCol("").setProbabilityCol("")
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        )
        return [classifier, label_decoder]

    @staticmethod
    def constant_guess() -> Column:
        return mode("target", deterministic=True)

    @staticmethod
    def measure(prediction: Column) -> Column:
        return avg((prediction == col("target")).cast("int"))


class PayModel(PostModel):
    """Ridge regression of pay on a post's titles, seniority, work mode and technologies."""

    value_type = "double"
    measure_name = "mean_absolute_error"
    terms = staticmethod(features.profile_terms)

    @staticmethod
    def fit(examples: DataFrame) -> list[Transformer]:
        # Spark divides regParam by the target's stddev; rescale so the penalty weighs as 3 posts.
        reg_param = examples.agg(3 * stddev_pop("target") / count("*")).first()[0]
        regressor = LinearRegression(
            labelCol="target",
            predictionCol="predicted",
            regParam=reg_param,
            standardization=False,
            maxIter=features.MAX_SOLVER_ITERATIONS,
        ).fit(examples)
        log.info(
            "The regression converged in %d steps.", regressor.summary.totalIterations
        )
        return [regressor]

    @staticmethod
    def constant_guess() -> Column:
        return percentile_approx("target", 0.5)

    @staticmethod
    def measure(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("target")))
