"""Toxicity severity scoring using ordinal (cumulative-link) regression on sparse text features.

A single weight vector maps each text to a latent score, and ordered thresholds divide that score into grades. Sharing
the weights lets the rare severe grades benefit from examples of the mild ones. Any number of grades is supported,
including binary labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from lastleg.llm.arrays import iter_text_slices
from lastleg.llm.ordinal import SparseRows, fit_ordinal, sigmoid
from lastleg.llm.tasks import (
    add_library_to_worker_path,
    apply_text_udf,
    sanitize_text,
    checkpoint_rows,
)
from lastleg.llm.text_features import extract_text_features
from lastleg.operators.staging import broadcast_if_small

REJECTION_THRESHOLD = 0.25

# Before feature selection, a text has roughly one feature per byte.
_SCREENING_BYTES = 1024 * 1024


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """An ordinal model with hashed ``features``, their ``weights``, and ``thresholds`` between adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def assess(self, texts: pa.Array, rejection_threshold: float) -> pa.StructArray:
        """Return the expected grade, median grade and rejection flag for each text."""
        feature_matrix = extract_text_features(texts, self.features)
        latent_scores = np.bincount(
            feature_matrix.rows,
            feature_matrix.values * self.weights[feature_matrix.columns],
            len(texts),
        )
        probs_above = sigmoid(latent_scores[:, None] - self.thresholds)
        expected = self.grades[0] + probs_above @ np.diff(self.grades)
        median = self.grades[(probs_above > 0.5).sum(axis=1)]
        rejected = (expected >= rejection_threshold) & (latent_scores > 0)
        return pa.StructArray.from_arrays(
            [expected, median, rejected], ["severity", "grade", "rejected"]
        )


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_z_score: float = 3.5,
    penalty: float = 0.1,
) -> SeverityModel:
    """Train a severity model on the documents that have an integer ``grade`` in ``labels``.

    The model is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id. Null grades and
    null texts are excluded, and duplicate ids or texts are deduplicated, keeping the highest grade. Feature selection
    runs on the executors and keeps features associated with higher grades by at least ``min_z_score`` standard errors,
    so only the sample's values for those features are collected to the driver. With fewer than two distinct grades,
    the model always predicts the observed grade, or 0 if there is none.
    """
    add_library_to_worker_path(documents.sparkSession)
    texts = documents.filter("text IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    max_grades = (
        labels.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(bigint(grade)) AS grade"))
    )
    matched_labels = max_grades.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast_if_small(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    sample = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "grade")
        .agg(expr("max(text) AS text"))
    )
    examples = checkpoint_rows(
        sample.groupBy("text").agg(
            expr("max(grade) AS grade"), expr("bigint(min(doc_id)) AS doc_id")
        )
    )

    targets = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades, ranks = np.unique(targets["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(0), np.array([grades.sum()])
        )

    base_rates = {
        int(grade): float(np.mean(ranks > rank))
        for rank, grade in enumerate(grades[:-1])
    }
    features = _select_features(examples, len(ranks), base_rates, min_z_score)
    doc_ids, columns, values = (
        column.to_numpy()
        for column in _extract_feature_values(examples, features).columns
    )
    rows = np.searchsorted(targets["doc_id"].to_numpy(), doc_ids)
    weights, thresholds = fit_ordinal(
        SparseRows(rows, columns, values), len(features), ranks, penalty
    )
    return SeverityModel(features, weights, thresholds, grades)


def assess_toxicity(
    documents: DataFrame,
    model: SeverityModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Add the expected ``severity``, predicted ``grade`` and ``rejected`` (severity at least ``rejection_threshold``).

    Each row is scored independently on its full text, without a shuffle. A text with no evidence of toxicity, such as
    a null or empty one, gets the model's baseline severity and is never rejected. Other columns are preserved, except
    that existing columns with the output names are replaced.
    """
    assessment = _assessment_column(documents, model, rejection_threshold)
    return documents.withColumns(
        {name: assessment[name] for name in ("severity", "grade", "rejected")}
    )


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    rejection_threshold: float = REJECTION_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that :func:`assess_toxicity` rejects, leaving the others unchanged."""
    return documents.filter(
        ~_assessment_column(documents, model, rejection_threshold)["rejected"]
    )


def _assessment_column(
    documents: DataFrame, model: SeverityModel, rejection_threshold: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_schema = "severity double, grade bigint, rejected boolean"
    return apply_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.assess(texts, rejection_threshold),
        result_schema,
    )


def _select_features(
    examples: DataFrame,
    num_examples: int,
    base_rates: dict[int, float],
    min_z_score: float,
) -> np.ndarray:
    """Select the features whose documents exceed some grade significantly more often than that grade's base rate."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SCREENING_BYTES):
                feature_matrix = extract_text_features(batch["text"][row_slice])
                features, feature_indices, doc_counts = np.unique(
                    feature_matrix.columns, return_inverse=True, return_counts=True
                )
                for grade, base_rate in base_rates.items():
                    counts_above = np.bincount(
                        feature_indices,
                        batch["grade"][row_slice].to_numpy()[feature_matrix.rows]
                        > grade,
                    )
                    excess = (counts_above - doc_counts * base_rate) / np.sqrt(
                        base_rate * (1 - base_rate)
                    )
                    cutoffs = np.full(len(features), grade)
                    yield pa.record_batch(
                        {
                            "feature": features,
                            "cut": cutoffs,
                            "holders": doc_counts,
                            "excess": excess,
                        }
                    )

    partial_stats = examples.mapInArrow(
        compute_partial_stats,
        "feature bigint, cut bigint, holders bigint, excess double",
    )
    z_score = expr(
        f"sum(excess) / sqrt(sum(holders) * (1 - sum(holders) / {num_examples + 1})) AS excess"
    )
    significant_df = (
        partial_stats.groupBy("feature", "cut")
        .agg(z_score)
        .filter(col("excess") >= min_z_score)
    )
    return np.unique(
        significant_df.select("feature").toArrow()["feature"].to_numpy()
    ).astype(np.int32)


def _extract_feature_values(examples: DataFrame, features: np.ndarray) -> pa.Table:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                feature_matrix = extract_text_features(
                    batch["text"][row_slice], features
                )
                doc_ids = batch["doc_id"][row_slice].take(feature_matrix.rows)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "place": feature_matrix.columns,
                        "value": feature_matrix.values,
                    }
                )

    entries = examples.mapInArrow(
        featurize_batches, "doc_id bigint, place bigint, value double"
    ).toArrow()
    return entries.sort_by([("doc_id", "ascending"), ("place", "ascending")])
