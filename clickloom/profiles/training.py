"""Training of the multinomial logistic regression on bag-of-domains features."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from clickloom.operators.histories import merge_labels
from clickloom.profiles.features import (
    build_vocabulary,
    rank_labels,
    to_training_examples,
)
from clickloom.profiles.model import PLACEHOLDER_DOMAIN, ProfileModel, Hyperparameters
from clickloom.profiles.sharded import ShardedExamples, ShardedFit
from clickloom.schemas import DOUBLE, INT, build_struct
from clickloom.sources.literals import create_literal_df
from clickloom.sources.workspace import checkpoint_df

logger = logging.getLogger(__name__)

# A regularised fit that runs until the loss converges to about nine digits.
CONVERGED_PARAMS = Hyperparameters(
    elastic_net=0.5, max_iter=2000, reg_param=0.01, tolerance=1e-9
)

LOSS_HISTORY = "loss_history"

# On every iteration a task scans its non-zero features and emits a classes-by-terms gradient. Each task should
# therefore have several features per term, but few enough to cache, and should merge only a few gradients.
_MIN_FEATURES_PER_TERM = 4
_MAX_FEATURES_PER_TASK = 20_000_000
_GRADIENTS_PER_MERGE = 16

# Spark ML collects a gradient on every iteration. Up to this many weights (1 MB), that is cheaper than two shuffles.
_MAX_COLLECTED_WEIGHTS = 2**17

# Collecting small gradients also adds up. Fall back to sharded training if a fit is still running when weights times
# iterations reaches this limit.
_MAX_COLLECTED_PER_FIT = 2**25


@dataclass(frozen=True)
class TrainingSet:
    """Examples encoded as ``label`` and ``features``, using a vocabulary and labels derived only from those examples.

    ``terms`` is the vocabulary size and ``tasks`` is the number of partitions in ``vectors``.
    """

    vectorizer: CountVectorizerModel
    labels: list[str]
    vectors: DataFrame
    terms: int
    tasks: int

    @classmethod
    def of(cls, examples: DataFrame, tasks: int | None = None) -> TrainingSet:
        """Collect the labels and vocabulary, and checkpoint the examples as vectors in ``tasks`` partitions.

        Defaults to one partition per core, provided there are enough non-zero features to justify it.
        """
        spark = examples.sparkSession
        labels = [
            row.gender_age
            for row in rank_labels(examples).orderBy("label_index").collect()
        ]
        if not labels:
            raise ValueError("training needs labelled rows")
        vocabulary = build_vocabulary(examples).toArrow().sort_by("term_index")
        terms = vocabulary["domain"].to_pylist() or [PLACEHOLDER_DOMAIN]
        num_nonzeros = sum(vocabulary["history_count"].to_pylist())
        tasks = tasks or choose_num_tasks(
            num_nonzeros, len(terms), spark.sparkContext.defaultParallelism
        )

        vectorizer = _build_vectorizer(spark, terms)
        indexer = StringIndexerModel.from_labels(labels, "gender_age", "label")
        vectors = vectorizer.transform(indexer.transform(examples)).select(
            "label", "features"
        )
        # Floating-point sums are order-sensitive, so row order should not depend on how the input was read.
        vectors = vectors.repartition(tasks).sortWithinPartitions(
            xxhash64("label", "features")
        )
        # Drop the lineage and per-feature metadata to avoid sending the vocabulary on every iteration.
        return cls(
            vectorizer,
            labels,
            checkpoint_df(vectors.withMetadata("features", {})),
            len(terms),
            tasks,
        )

    @property
    def wide(self) -> bool:
        """Whether there are enough weights to need sharded training. A single class needs no iterations."""
        return (
            len(self.labels) > 1
            and len(self.labels) * self.terms > _MAX_COLLECTED_WEIGHTS
        )

    def sharded(self, vectors: DataFrame | None = None) -> ShardedExamples:
        """Prepare the training vectors, or ``vectors`` with the same vocabulary and labels, for a sharded fit."""
        return ShardedExamples(
            self.vectors if vectors is None else vectors, self.terms, len(self.labels)
        )

    def fit(self, settings: Hyperparameters) -> ProfileModel:
        """Fit a model to the training vectors."""
        regression = LogisticRegression(
            family="multinomial",
            elasticNetParam=settings.elastic_net,
            maxIter=settings.max_iter,
            regParam=settings.reg_param,
            tol=settings.tolerance,
            aggregationDepth=max(
                2, math.ceil(math.log(self.tasks, _GRADIENTS_PER_MERGE))
            ),
        )
        model = None if self.wide else self._short_fit(regression)
        if model is None:
            with self.sharded() as examples, ShardedFit(examples, settings) as fit:
                losses = fit.descend()
                model = _build_regression_model(
                    self.vectors.sparkSession, regression, *fit.coefficients()
                )
        else:
            losses = model.summary.objectiveHistory
        return ProfileModel.assemble(self.vectorizer, model, self.labels, losses)

    def _short_fit(
        self, regression: LogisticRegression
    ) -> LogisticRegressionModel | None:
        """Fit with Spark ML, or return ``None`` if finishing would collect too many gradients to the driver."""
        requested_iters = regression.getMaxIter()
        allowed_iters = min(
            requested_iters, _MAX_COLLECTED_PER_FIT // (len(self.labels) * self.terms)
        )
        model = regression.fit(self.vectors, {regression.maxIter: allowed_iters})
        if (
            allowed_iters < requested_iters
            and model.summary.totalIterations >= allowed_iters
        ):
            logger.info(
                "The fit has not ended after %d iterations, and starts again in shards",
                allowed_iters,
            )
            return None
        model.set(model.maxIter, requested_iters)
        return model


def prepare_examples(histories: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """The labelled rows as stored examples, so that the many passes of training reduce each URL only once.

    Rows of a ``panel``, whose gender and age come separately, are added and marked ``from_panel``.
    """
    examples = to_training_examples(histories).withColumn("from_panel", lit(False))
    if panel is not None:
        examples = examples.union(
            to_training_examples(merge_labels(panel)).withColumn(
                "from_panel", lit(True)
            )
        )
    return checkpoint_df(examples)


def train(
    examples: DataFrame,
    model_path: str,
    settings: Hyperparameters = Hyperparameters(),
    tasks: int | None = None,
) -> ProfileModel:
    """Fit a model and save it with its loss history, replacing the previous model."""
    spark = examples.sparkSession
    model = TrainingSet.of(examples, tasks).fit(settings)
    losses = model.losses
    logger.info(
        "The loss fell from %.6f to %.6f in %d iterations",
        losses[0],
        losses[-1],
        len(losses) - 1,
    )
    loss_df = create_literal_df(
        spark, build_struct(iteration=INT, loss=DOUBLE), enumerate(losses)
    ).coalesce(1)
    model.save(spark, model_path, {LOSS_HISTORY: loss_df})
    return model


def choose_num_tasks(num_nonzeros: int, terms: int, cores: int) -> int:
    """Choose one task per core if there are enough non-zero features, and more only if tasks would be too large."""
    max_useful_tasks = math.ceil(num_nonzeros / (_MIN_FEATURES_PER_TERM * terms))
    return max(
        1,
        min(cores, max_useful_tasks),
        math.ceil(num_nonzeros / _MAX_FEATURES_PER_TASK),
    )


def _build_regression_model(
    spark: SparkSession,
    regression: LogisticRegression,
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> LogisticRegressionModel:
    """Build a standard Spark ML model from classes-by-terms weights, intercepts and the params of ``regression``."""
    sc = spark.sparkContext
    matrix = _py2java(
        sc, DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
    ).compressed()
    java_args = (
        regression.uid,
        matrix,
        _py2java(sc, DenseVector(intercepts)),
        len(intercepts),
        True,
    )
    model = LogisticRegressionModel(
        sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(*java_args)
    )
    return regression._copyValues(model)


def _build_vectorizer(spark: SparkSession, terms: list[str]) -> CountVectorizerModel:
    """Build a vectorizer like ``CountVectorizerModel.from_vocabulary``, but without a JVM call per term."""
    jvm = spark.sparkContext._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("/").split("/".join(terms), -1)
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    return model.setInputCol("domains").setOutputCol("features")
