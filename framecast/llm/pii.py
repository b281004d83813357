"""Detect PII using regex candidate generation, gradient-boosted trees and calibrated thresholds.

Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are always
reported. Looser patterns generate many more candidate spans, which overlap and are mostly false positives.
A classifier scores those by format and context, with a threshold per PII kind calibrated on held-out examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framecast.llm.batches import map_text_slices
from framecast.llm.corpus import (
    DOC_KEY_COL,
    DOC_KEY_FIELD,
    doc_key,
    select_key_and_text,
)
from framecast.llm.pii_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    find_base_spans,
    find_loose_spans,
    extract_span_features,
)
from framecast.llm.spans import collect_document_spans
from framecast.sources.scratch import materialize

CANDIDATE_SCHEMA = f"{DOC_KEY_FIELD}, kind string, start bigint, end bigint, is_base boolean, features array<double>"
CANDIDATES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SpanModel:
    """Candidate span classifier with per-kind score thresholds. Kinds without a threshold are rejected."""

    trees: GBTClassificationModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Replace the candidates' ``features`` column with a ``score`` between 0 and 1."""
        other_cols = [name for name in candidates.columns if name != "features"]
        if self.trees is None:
            return candidates.select(*other_cols, F.lit(0.0).alias("score"))
        scored = self.trees.transform(
            candidates.withColumn("features", array_to_vector("features"))
        )
        return scored.select(
            *other_cols, vector_to_array("probability")[1].alias("score")
        )


def _generate_candidate_batches(part: pa.RecordBatch) -> Iterator[dict]:
    prefiltered = part.filter(pc.match_substring_regex(part["text"], PREFILTER_PATTERN))

    def iter_candidate_rows() -> Iterator[tuple]:
        for row_index, text in enumerate(prefiltered["text"].to_pylist()):
            base_spans = find_base_spans(text)
            for is_base, spans in (
                (True, base_spans),
                (False, find_loose_spans(text, base_spans)),
            ):
                yield from (
                    (row_index, *span, is_base, extract_span_features(text, span))
                    for span in spans
                )

    for batch in batched(iter_candidate_rows(), CANDIDATES_PER_BATCH):
        row_indices, *columns = map(list, zip(*batch))
        yield {
            DOC_KEY_COL: prefiltered[DOC_KEY_COL].take(row_indices),
            **dict(zip(("kind", "start", "end", "is_base", "features"), columns)),
        }


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per base span or loose candidate, with its features."""
    return map_text_slices(
        select_key_and_text(docs), _generate_candidate_batches, CANDIDATE_SCHEMA
    )


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float | None:
    """Return the threshold that minimizes errors subject to ``min_precision``, midway between adjacent scores.

    Return None if no such threshold does better than rejecting every candidate.
    """
    negated_scores, score_ranks = np.unique(-scores, return_inverse=True)
    predicted_positives = np.cumsum(np.bincount(score_ranks))
    true_positives = np.cumsum(np.bincount(score_ranks, labels))
    gain = np.where(
        true_positives >= min_precision * predicted_positives,
        2 * true_positives - predicted_positives,
        0,
    )
    if not (gain > 0).any():
        return None
    best_index = gain.argmax()
    return float(np.append(-negated_scores, 0)[best_index : best_index + 2].mean())


def fit_span_model(
    examples: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.95,
    trees: int = 20,
    depth: int = 5,
) -> SpanModel:
    """Fit a model on documents whose ``spans`` label the ``kind``, ``start`` and ``end`` of all their PII.

    At most ``max_examples`` documents are sampled by hash. Three quarters are used for training and the rest
    for threshold calibration. A candidate is positive if it exactly matches a labelled span. If there are
    no training candidates, the model adds nothing to the base spans.
    """
    selected_examples = (
        examples.select("doc_id", "text", "spans")
        .orderBy(F.xxhash64(doc_key()))
        .limit(max_examples)
    )
    sample = materialize(selected_examples)
    span_keys = [DOC_KEY_COL, "kind", "start", "end"]
    ground_truth = sample.select(
        doc_key().alias(DOC_KEY_COL), F.inline("spans")
    ).select(*span_keys, F.lit(1.0).alias("label"))
    candidates = generate_candidate_spans(sample).where(~F.col("is_base"))
    labelled = candidates.join(ground_truth.distinct(), span_keys, "left").fillna(
        {"label": 0.0}
    )
    # The sample is bounded, so use one sorted partition to make training independent of cluster size.
    labelled = materialize(labelled.repartition(1).sortWithinPartitions(*span_keys))
    is_held_out = F.pmod(F.col(f"{DOC_KEY_COL}.text_hash"), F.lit(4)) == 0
    training = labelled.where(~is_held_out).select(
        "label", array_to_vector("features").alias("features")
    )
    if training.isEmpty():
        return SpanModel()
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=1
    )
    gbt_model = classifier.fit(training)
    held_out = (
        SpanModel(gbt_model)
        .score(labelled.where(is_held_out))
        .select("kind", "score", "label")
        .toPandas()
    )
    thresholds = {
        kind: calibrate_threshold(
            rows["score"].to_numpy(), rows["label"].to_numpy(), min_precision
        )
        for kind, rows in held_out.groupby("kind")
    }
    return SpanModel(
        gbt_model,
        {
            kind: min_score
            for kind, min_score in thresholds.items()
            if min_score is not None
        },
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's key, ``doc_id`` and PII ``spans``: all base spans plus candidates the model accepts.

    Overlapping accepted candidates are merged to avoid partial redaction. A merged span takes the kind of
    its highest-scoring candidate, with ties going to the kind that sorts last. Texts with no detections,
    including null and empty texts, get an empty list. Use ``redaction.redact`` to mask the spans.
    """
    threshold = F.lit(None).cast("double")
    for kind, min_score in model.thresholds.items():
        threshold = F.when(F.col("kind") == kind, min_score).otherwise(threshold)
    accepted = (
        model.score(generate_candidate_spans(docs))
        .where(F.col("is_base") | (F.col("score") >= threshold))
        .distinct()
    )
    # Base spans of the same kind never overlap, so a separate layer per kind keeps them from being merged.
    layered = accepted.withColumn(
        "layer", F.when(F.col("is_base"), F.col("kind"))
    ).repartition(DOC_KEY_COL)
    span_window = Window.partitionBy(DOC_KEY_COL, "layer").orderBy(
        "start", "end", "kind"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        layered.withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("cluster", F.count_if("is_apart").over(span_window))
        .groupBy(DOC_KEY_COL, "is_base", "layer", "cluster")
        .agg(
            F.max(F.struct("score", "kind"))["kind"].alias("kind"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    return collect_document_spans(docs, merged, KINDS)
