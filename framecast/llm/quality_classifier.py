"""Document quality classifier that combines text features with host and path priors.

Logistic regression on surface features gives each text's evidence: the log likelihood ratio of good
to bad. Its predictions across all documents give each host and path a prior, and Bayes' rule combines
the two. Strong evidence dominates the score, while ambiguous texts depend mostly on the prior.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.llm.batches import map_text_slices
from framecast.llm.corpus import (
    DOC_KEY_COL,
    DOC_KEY_FIELD,
    select_key_and_text,
    resolve_labels,
)
from framecast.llm.site_priors import with_site_priors
from framecast.llm.text_features import extract_surface_features
from framecast.sources.scratch import materialize, temporary_tables

L2_PENALTY = 1.0
MAX_NEWTON_STEPS = 100
# Clip priors away from 0 and 1 so that text evidence can still override them.
PRIOR_FLOOR = 1e-3


class TextModel(NamedTuple):
    """A linear model of the log odds that a text is good, plus the base log odds of its training labels."""

    weights: list[float]
    intercept: float
    base_odds: float

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log odds for a feature array."""
        terms = F.transform(
            F.lit(self.weights).cast("array<double>"),
            lambda weight, i: weight * features[i],
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


def fit_text_model(sample: pa.Table) -> TextModel:
    """Fit ridge logistic regression of ``is_good`` on ``features``. Return a constant model if a class is missing."""
    labels = sample["is_good"].to_numpy().astype(float)
    base_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if not 0 < labels.sum() < len(labels):
        return TextModel([], base_log_odds, base_log_odds)
    features = np.stack(sample["features"].to_numpy()).astype(float)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + L2_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - L2_PENALTY * coefs
        )
        coefs += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    weights = coefs[:-1] / scale
    return TextModel(weights.tolist(), float(coefs[-1] - weights @ mean), base_log_odds)


def _extract_features(part: pa.RecordBatch) -> Iterator[dict]:
    features = extract_surface_features(part["text"])
    offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
    yield {name: part[name] for name in (DOC_KEY_COL, "host", "path")} | {
        "features": pa.ListArray.from_arrays(offsets, features.ravel())
    }


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    label: str = "quality",
    max_labelled_rows: int = 20_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Compute ``evidence``, ``host_prior``, ``path_prior``, ``quality_score`` and ``kept`` for each row.

    ``host`` and ``path`` are expressions over ``docs``, such as ``url_host`` and ``url_section`` of a
    URL; nulls are treated as empty strings. ``labels`` has ``doc_id`` and a ``label`` column in which
    1 means good. The text model is fitted on at most ``max_labelled_rows`` labelled rows, sampled by
    hash, while the priors are estimated from all documents.

    Rows scoring at least ``min_score`` are marked ``kept``. With no labels, every score is 0.5.
    """
    site_cols = {"host": host, "path": path}
    texts = select_key_and_text(
        docs,
        *[
            F.coalesce(expr.cast("string"), F.lit("")).alias(name)
            for name, expr in site_cols.items()
        ],
    )
    with temporary_tables(docs.sparkSession) as store:
        schema = f"{DOC_KEY_FIELD}, host string, path string, features array<float>"
        featurized = store(
            map_text_slices(texts, _extract_features, schema)
        ).withColumn("doc_id", F.col(f"{DOC_KEY_COL}.doc_id"))
        sample = (
            featurized.join(resolve_labels(labels, label), "doc_id")
            .orderBy(F.xxhash64(DOC_KEY_COL))
            .limit(max_labelled_rows)
        )
        model = fit_text_model(sample.select("features", "is_good").toArrow())
        scored = materialize(
            featurized.withColumn("log_odds", model.log_odds(F.col("features"))).drop(
                "features"
            )
        )
    with_priors = with_site_priors(
        scored.withColumn("text_score", _sigmoid(F.col("log_odds"))), "text_score"
    )
    prior = F.least(
        F.greatest("path_prior", F.lit(PRIOR_FLOOR)), F.lit(1 - PRIOR_FLOOR)
    )
    return (
        with_priors.withColumn("evidence", F.col("log_odds") - model.base_odds)
        .withColumn(
            "quality_score", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
        )
        .withColumn("kept", F.col("quality_score") >= min_score)
        .drop("log_odds")
    )
