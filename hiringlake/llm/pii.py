"""Weakly supervised PII detection that needs no manual labels and no Python on executors.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each (see
``pii_labelers``). Spark counts spans across the corpus, grouped by votes and shape features.
Expectation-maximisation on those counts estimates each labeler's reliability, and the resulting
soft labels train a logistic span classifier. The classifier is a column expression, so inference
needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    exp,
    explode_outer,
    floor,
    get,
    least,
    lit,
    log2,
    regexp_replace,
    sort_array,
    transform,
    when,
    zip_with,
)

from hiringlake.functions.expressions import nested_literal, let
from hiringlake.llm.documents import texts
from hiringlake.llm.pii_labelers import (
    BASE_PATTERNS,
    KINDS,
    LABELERS,
    Labeler,
    candidates,
    is_well_formed,
)
from hiringlake.llm.spans import max_preceding_ends, replace
from hiringlake.operators.frames import with_column_once

_LENGTH_BINS = 8
_DIGIT_BINS = 5

# Smoothing prior: each labeler starts with 8 correct votes out of 10.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 10, 0.8
_L2_PENALTY = 0.01
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span model with estimated labeler accuracies and one weight per feature value."""

    labelers: Mapping[str, Labeler]
    reliabilities: Mapping[str, float]
    weights: list[list[float]]

    def chance(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = nested_literal(self.weights, "array<array<double>>")
        terms = zip_with(
            weights, _span_features(span, self.labelers), lambda row, value: row[value]
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit(docs: DataFrame, labelers: Mapping[str, Labeler] = LABELERS) -> SpanClassifier:
    """Train a span classifier on all candidate spans in the documents.

    Only one count per feature combination is collected to the driver. The row count is bounded by
    the labelers rather than the corpus size: under 100,000 for the defaults, and usually dozens.
    """
    spans_df = (
        texts(docs)
        .select(explode_outer(candidates(col("text"))).alias("span"))
        .dropna()
    )
    rows = sorted(
        spans_df.groupBy(_span_features(col("span"), labelers)).count().collect()
    )
    cardinalities = [len(KINDS), _LENGTH_BINS, _DIGIT_BINS, *[3] * len(labelers)]
    features = np.array([row[0] for row in rows], int).reshape(-1, len(cardinalities))
    counts = np.array([row[1] for row in rows], float)
    votes = features[:, 3:] - 1

    reliabilities, soft_labels = estimate_reliabilities(votes, counts)
    one_hot = np.hstack(
        [np.eye(size)[values] for size, values in zip(cardinalities, features.T)]
    )
    # Treat spans with no positive vote as negative examples.
    weights = _fit_logistic_regression(
        one_hot, soft_labels * (votes > 0).any(axis=1), counts
    )
    feature_weights = [
        part.tolist() for part in np.split(weights, np.cumsum(cardinalities)[:-1])
    ]
    return SpanClassifier(
        labelers, dict(zip(labelers, reliabilities.tolist())), feature_weights
    )


def find(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Return each document's ``doc_id``, PII ``spans`` sorted by start, and ``redacted`` text.

    A span has a ``start``, an exclusive ``end`` and a ``kind``. Well-formed email addresses, IP
    addresses, card numbers and international phone numbers are always included, even if they
    overlap. Spans of other kinds are included if their probability is at least ``threshold`` and
    they overlap none of those base spans. Null text is treated as empty. Duplicate rows are each
    processed, rows with a null id are dropped, and other columns are ignored.
    """

    def is_base(span: Column) -> Column:
        return span["kind"].isin(*BASE_PATTERNS)

    def is_accepted(span: Column) -> Column:
        meets_threshold = classifier.chance(span) >= threshold
        return when(is_base(span), is_well_formed(span)).otherwise(meets_threshold)

    def resolve_overlaps(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            next_start = coalesce(get(spans, i + 1)["start"], span["end"])
            return is_base(span) | (
                (max_ends[i] <= span["start"]) & (span["end"] <= next_start)
            )

        return F.filter(spans, should_keep)

    accepted = F.filter(candidates(col("text")), is_accepted)
    sorted_spans = sort_array(
        transform(accepted, lambda span: span.dropFields("value", "before"))
    )
    spans = let(
        sorted_spans,
        lambda spans: let(
            max_preceding_ends(spans),
            lambda max_ends: resolve_overlaps(spans, max_ends),
        ),
    )
    redacted = replace(col("text"), col("spans")).alias("redacted")
    return with_column_once(texts(docs), "spans", spans).select(
        "doc_id", "spans", redacted
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of votes using EM.

    Assumes that labelers make independent errors and are no worse than random guessing.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    max_delta = 1.0
    while max_delta > _TOLERANCE:
        soft_labels = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        n_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        updated = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        updated = updated.clip(0.5, 1 - _TOLERANCE)
        reliabilities, max_delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities, soft_labels


def _span_features(span: Column, labelers: Mapping[str, Labeler]) -> Column:
    """Encode a span's kind, length, digit ratio and votes as zero-based category indices."""
    length = F.length(span["value"])
    n_digits = F.length(regexp_replace(span["value"], "[^0-9]", ""))
    return array(
        array_position(lit(list(KINDS)), span["kind"]) - 1,
        least(floor(log2(length)), lit(_LENGTH_BINS - 1)),
        floor((_DIGIT_BINS - 1) * (n_digits / length)),
        *(labeler(span) + 1 for labeler in labelers.values()),
    ).cast("array<int>")


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on soft labels using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while np.abs(step).max() > _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            return weights
        weights -= step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
