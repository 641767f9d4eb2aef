"""Document-level toxicity scoring from the span tagger's marginals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from clickloom.llm.common.tasks import Columns, sanitize_text, with_computed_columns
from clickloom.llm.common.training import AdaGradWeights
from clickloom.llm.toxicity.cues import CueRules, find_cues, label_cue_spans
from clickloom.llm.toxicity.tagger import (
    SPANS_SCHEMA,
    TaggerSettings,
    tag_texts,
    train_tagger,
)
from clickloom.operators.joins import Lookup
from clickloom.sources.workspace import temporary_table

# Prior calibration weights: a score of 0.5 at about 0.5 expected toxic words, regardless of document length.
_DEFAULT_CALIBRATION = (2.0, 3.0, 0.0)
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the calibration weights that turn its output into a document score.

    A document's log odds are the dot product of ``calibration`` and (1, log expected toxic word count, log total
    word count). This lets the model learn from the labels whether one borderline word makes a long text toxic.
    """

    tagger: AdaGradWeights
    calibration: Sequence[float] = _DEFAULT_CALIBRATION

    def judge(self, texts: Sequence[str]) -> Columns:
        """Return the toxicity score and toxic spans of each text."""
        expected_counts, word_counts, spans = tag_texts(self.tagger, texts)
        return (
            _sigmoid(
                _build_calibration_features(expected_counts, word_counts)
                @ self.calibration
            )
            * (word_counts > 0),
            spans,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: CueRules = CueRules(),
    settings: TaggerSettings = TaggerSettings(),
) -> ToxicityModel:
    """Train a model on all documents that have a label in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Span labels are derived from the cues found in those documents; if you have annotated spans, use ``train_tagger``
    instead. Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. Unless both
    classes are present, no cues are found and the model never predicts a span.
    """
    doc_labels = labels.filter(isnotnull("toxic")).groupBy("doc_id")
    doc_labels = Lookup(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic")), "doc_id"
    )
    labelled_docs = doc_labels.join_to(
        docs.select("doc_id", "text"), spread_by=["text"]
    ).select(sanitize_text(), "toxic")
    with temporary_table(
        label_cue_spans(labelled_docs, find_cues(labelled_docs, rules)), "examples"
    ) as examples:
        tagger = train_tagger(examples, settings)
        return ToxicityModel(tagger, _fit_calibration(tagger, examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans`` as code point offsets.

    Only ``text`` is read. Text that is null or has no words scores 0 and has no spans. Duplicate rows are scored
    independently, and existing columns with either output name are overwritten. Does not shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"toxicity double, toxic_spans {SPANS_SCHEMA}"
    return with_computed_columns(
        docs, [sanitize_text()], lambda texts: model_bc.value.judge(texts), schema
    )


def _fit_calibration(
    tagger: AdaGradWeights, labelled_docs: DataFrame
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit Gaussian prior on document counts binned by the two log features."""
    tagger_bc = labelled_docs.sparkSession.sparkContext.broadcast(tagger)

    def compute_binned_features(texts: list[str]) -> Columns:
        return (
            _build_calibration_features(*tag_texts(tagger_bc.value, texts)[:2])
            .round(1)
            .T[1:]
        )

    binned_docs = with_computed_columns(
        labelled_docs,
        [sanitize_text()],
        compute_binned_features,
        "evidence double, length double",
    )
    histogram = (
        binned_docs.groupBy(lit(1.0), "evidence", "length", col("toxic").cast("double"))
        .count()
        .toArrow()
    )
    *feature_columns, labels, doc_counts = (
        column.to_numpy() for column in histogram.columns
    )
    features = np.column_stack(feature_columns)
    weights = np.array(_DEFAULT_CALIBRATION)
    for _ in range(_CALIBRATION_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (doc_counts * (labels - probs)) - (
            weights - _DEFAULT_CALIBRATION
        )
        hessian = (features.T * doc_counts * probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, 5 * np.linalg.norm(step))
    return tuple(weights.tolist())


def _build_calibration_features(
    expected_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log(expected_counts + 0.01),
            np.log1p(word_counts),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
