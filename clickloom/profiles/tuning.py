"""Hyperparameter tuning for the classifier using cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    lit,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
)

from clickloom.profiles.model import ProfileModel, Hyperparameters
from clickloom.profiles.sharded import ShardedFit
from clickloom.profiles.training import TrainingSet, train
from clickloom.schemas import BOOLEAN, DOUBLE, INT, LONG, build_struct
from clickloom.session import run_concurrently
from clickloom.sources.literals import create_literal_df
from clickloom.sources.workspace import checkpoint_df

# Every combination of these L1 ratios, iteration limits and regularisation strengths.
PARAM_GRID = tuple(
    Hyperparameters(*values)
    for values in product((0.1, 0.5, 0.9), (5, 10), (0.001, 0.01))
)
NUM_FOLDS = 3

# An optimiser uses about 2.5 kB per vocabulary term for ten classes; concurrent fits share about 2 GB.
_MAX_TERMS_IN_MEMORY = 750_000

_CANDIDATE_SCHEMA = build_struct(
    elastic_net=DOUBLE,
    max_iter=INT,
    reg_param=DOUBLE,
    labelled_rows=LONG,
    mean_accuracy=DOUBLE,
    is_best=BOOLEAN,
)


def assign_folds(examples: DataFrame, folds: int, seed: int) -> DataFrame:
    """Randomly assign examples to near-equal folds, checkpointing so task retries cannot change the assignment."""
    shuffled = examples.sortWithinPartitions(rand(seed))
    round_robin_index = monotonically_increasing_id() % 2**33 + spark_partition_id()
    return checkpoint_df(shuffled.withColumn("fold", round_robin_index % folds))


def cross_validate(
    examples: DataFrame,
    grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = NUM_FOLDS,
    seed: int = 0,
) -> dict[Hyperparameters, float]:
    """Return each candidate's accuracy on held-out rows, averaged across folds.

    ``CrossValidator`` would build the vocabulary and read the held-out rows once per candidate and fold, and would
    fail on a label missing from a fold's training rows. Here both steps run once per fold, and rows with unseen
    labels count as misclassified.
    """
    if folds < 2 or examples.count() < folds:
        raise ValueError(
            "cross-validation needs at least two folds and a labelled row for each"
        )
    folds_df = assign_folds(examples, folds, seed)

    def evaluate_fold(fold: int) -> list[float | None]:
        training_set = TrainingSet.of(folds_df.filter(col("fold") != fold))
        held_out = folds_df.filter(col("fold") == fold)
        parallelism = _max_concurrent_fits(training_set, folds)
        if training_set.wide:
            return _evaluate_sharded_candidates(
                training_set, grid, held_out, parallelism
            )
        return _evaluate_models(
            training_set,
            run_concurrently(
                folds_df.sparkSession, training_set.fit, grid, parallelism
            ),
            held_out,
        )

    scores = run_concurrently(folds_df.sparkSession, evaluate_fold, range(folds), folds)
    return {
        settings: fmean(score for score in fold_scores if score is not None)
        for settings, fold_scores in zip(grid, zip(*scores))
    }


def tune(
    examples: DataFrame, model_path: str, grid: Sequence[Hyperparameters] = PARAM_GRID
) -> DataFrame:
    """Cross-validate the grid, then train the best candidate on all examples and save it.

    Returns one row per candidate; ``is_best`` flags the hyperparameters of the saved model.
    """
    scores = cross_validate(examples, grid)
    best_settings = train(examples, model_path, max(scores, key=scores.get)).settings
    row_count = examples.count()
    report_rows = [
        (
            settings.elastic_net,
            settings.max_iter,
            settings.reg_param,
            row_count,
            accuracy,
            settings == best_settings,
        )
        for settings, accuracy in scores.items()
    ]
    return create_literal_df(examples.sparkSession, _CANDIDATE_SCHEMA, report_rows)


def _max_concurrent_fits(training_set: TrainingSet, folds: int) -> int:
    """Return how many fits a fold can run concurrently, given its share of cores and optimiser memory."""
    cores = training_set.vectors.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        min(cores / training_set.tasks, _MAX_TERMS_IN_MEMORY / training_set.terms)
        / folds
    )


def _evaluate_models(
    training_set: TrainingSet, models: Sequence[ProfileModel], held_out: DataFrame
) -> list[float | None]:
    """Compute each model's accuracy in a single pass over ``held_out``. Accuracies are ``None`` if it is empty."""
    predictions = training_set.vectorizer.transform(held_out).withMetadata(
        "features", {}
    )
    true_label = _label_index(training_set)
    accuracy_exprs = []
    for index, model in enumerate(models):
        regression = (
            model.regression.setRawPredictionCol("")
            .setProbabilityCol("")
            .setPredictionCol(f"guess{index}")
        )
        predictions = regression.transform(predictions)
        accuracy_exprs.append(avg((col(f"guess{index}") == true_label).cast("double")))
    return list(predictions.agg(*accuracy_exprs).first())


def _evaluate_sharded_candidates(
    training_set: TrainingSet,
    grid: Sequence[Hyperparameters],
    held_out: DataFrame,
    parallelism: int,
) -> list[float | None]:
    """Fit each candidate and compute its accuracy without collecting its weights to the driver."""
    vectors = training_set.vectorizer.transform(held_out).withMetadata("features", {})
    vectors = checkpoint_df(
        vectors.select(_label_index(training_set).alias("label"), "features")
    )
    with training_set.sharded() as examples, training_set.sharded(
        vectors.coalesce(training_set.tasks)
    ) as eval_examples:

        def evaluate_candidate(settings: Hyperparameters) -> float | None:
            with ShardedFit(examples, settings) as fit:
                fit.descend()
                return fit.accuracy(eval_examples)

        return run_concurrently(
            held_out.sparkSession, evaluate_candidate, grid, parallelism
        )


def _label_index(training_set: TrainingSet) -> Column:
    """Return each row's label index, or -1 if the label is not in the training set."""
    return array_position(lit(training_set.labels), col("gender_age")) - 1
