"""Reports on the gender and age classifier.

Training reports always fit a new model and save it in the application directory. Scoring and evaluation reports
load the model from there so that their results are consistent, training it first only if it does not exist yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, log

from clickloom.jobs.scoring import score_store
from clickloom.operators.histories import merge_labels
from clickloom.plans.work_area import JobContext
from clickloom.profiles import evaluation
from clickloom.profiles.features import rank_labels, to_training_examples
from clickloom.profiles.model import ProfileModel
from clickloom.profiles.training import CONVERGED_PARAMS, prepare_examples, train
from clickloom.profiles.tuning import tune
from clickloom.schemas import AUDIENCE, MESSAGE_POSITION, PREDICTION
from clickloom.session import run_concurrently
from clickloom.sources.dataset import Dataset
from clickloom.sources.files import FileSystemClient
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.stored_topics import TopicReplayer
from clickloom.sources.workspace import get_application_dir
from clickloom.streaming import scoring
from clickloom.streaming.runs import await_available_data, running
from clickloom.tables import PREDICTIONS


@dataclass(frozen=True)
class TrainingRecipe:
    """A training configuration. ``fit`` takes the examples from ``tables`` and the model output path."""

    name: str
    fit: Callable[[DataFrame, str], object]
    tables: tuple[str, ...] = ("labelled_visits",)

    def examples(self, data: Dataset) -> DataFrame:
        """The labelled rows of the recipe's tables."""
        return prepare_examples(
            *[data.table(name, spread=True) for name in self.tables]
        )

    def model_path(self, data: Dataset) -> str:
        """Return the model path in the application directory. The path changes when the training tables change."""
        input_signature = " ".join(
            FileSystemClient(data.spark).signature(data.path(name))
            for name in self.tables
        )
        return f"{get_application_dir(data.spark)}/model-{self.name}-{hashlib.sha256(input_signature.encode()).hexdigest()[:32]}"

    def saved(self, data: Dataset) -> str:
        """Return the saved model's path, training the model first if it does not exist."""
        model_path = self.model_path(data)
        if not OutputDirectory(data.spark, model_path).exists():
            self.fit(self.examples(data), model_path)
        return model_path

    def load(self, data: Dataset) -> ProfileModel:
        """Load the saved model, training it first if it does not exist."""
        return ProfileModel.load(data.spark, self.saved(data))


PLAIN_RECIPE = TrainingRecipe("plain", train)
PANEL_RECIPE = TrainingRecipe("panel", train, ("labelled_visits", "panel_visits"))
TUNED_RECIPE = TrainingRecipe("tuned", tune)
CONVERGED_RECIPE = TrainingRecipe(
    "converged", partial(train, settings=CONVERGED_PARAMS)
)


def profile_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then return the saved model's per-class metrics on the training set.

    The model is an unregularised multinomial logistic regression on each history's visit counts per domain.
    Unlabelled histories are excluded. Histories with no domains are included as all-zero feature vectors.
    """
    dataset = Dataset(spark, data_dir)
    report = _build_training_report(
        dataset, PLAIN_RECIPE, PLAIN_RECIPE.model_path(dataset)
    )
    return report.select(
        "gender_age",
        "label_index",
        "train_rows",
        "vocabulary_size",
        "predicted_rows",
        "correct_rows",
    )


def profile_retrain_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the union of the training set and the panel, overwriting the previous model.

    The vocabulary and labels are rebuilt. Returns per-class counts of training rows, rows from the panel and rows
    the new model predicts correctly. Only a working copy of the model is overwritten, because reports that use the
    panel as a holdout set need a model that was not trained on it.
    """
    ctx = JobContext(spark, data_dir)
    model_path = f"{ctx.scratch}/model"
    PLAIN_RECIPE.load(ctx).save(spark, model_path)
    report = _build_training_report(ctx, PANEL_RECIPE, model_path)
    return report.select(
        "gender_age", "train_rows", "panel_rows", "vocabulary_size", "correct_rows"
    )


def profile_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold cross-validation accuracy of twelve hyperparameter combinations.

    The best candidate, marked by ``is_best``, is refitted on all labelled rows and saved.
    """
    dataset = Dataset(spark, data_dir)
    return tune(TUNED_RECIPE.examples(dataset), TUNED_RECIPE.model_path(dataset))


def profile_tuned_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's accuracy on the panel, along with the hyperparameters selected by grid search.

    Cross-validation accuracy is optimistically biased because it was used for model selection. The panel was held out.
    """
    dataset = Dataset(spark, data_dir)
    model = TUNED_RECIPE.load(dataset)
    best_params = model.settings
    return evaluation.build_accuracy_report(
        model, _load_panel_examples(dataset)
    ).select(
        lit(best_params.elastic_net).alias("elastic_net"),
        lit(best_params.max_iter).alias("max_iter"),
        lit(best_params.reg_param).alias("reg_param"),
        "*",
    )


def profile_converged_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularised model to convergence and report its loss.

    ``start_loss`` is the label entropy, the lowest loss achievable without domain features. The model is saved
    with its per-iteration loss history.
    """
    dataset = Dataset(spark, data_dir)
    examples = CONVERGED_RECIPE.examples(dataset)
    model = train(examples, CONVERGED_RECIPE.model_path(dataset), CONVERGED_PARAMS)
    class_prior = col("row_share")
    return rank_labels(examples).agg(
        F.sum("row_count").alias("train_rows"),
        lit(len(model.vocabulary)).alias("vocabulary_size"),
        F.sum(-class_prior * log(class_prior)).alias("start_loss"),
        lit(model.losses[-1]).alias("final_loss"),
        lit(len(model.losses) - 1).alias("iterations"),
    )


def profile_domain_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted domains for each class in the converged model.

    Weights apply to standardised features, so popular and rare domains are comparable.
    """
    dataset = Dataset(spark, data_dir)
    examples = to_training_examples(dataset.table("labelled_visits", spread=True))
    return evaluation.get_top_domains_by_weight(
        CONVERGED_RECIPE.load(dataset), examples
    )


def profile_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's accuracy on the held-out panel users.

    ``baseline`` is the accuracy of always predicting the most frequent training label.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.build_accuracy_report(
        PLAIN_RECIPE.load(dataset), _load_panel_examples(dataset)
    )


def profile_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix on the panel.

    Returns one row per pair of true class and model class, including pairs with a zero count.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.confusion_matrix(
        PLAIN_RECIPE.load(dataset), _load_panel_examples(dataset)
    )


def profile_score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's most probable class from their visible cells in the versioned visit table."""
    ctx = JobContext(spark, data_dir)
    return score_store(ctx.table("visit_store"), PLAIN_RECIPE.saved(ctx), ctx.output)


def profile_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history topic with a streaming query and return the published predictions.

    Every message gets a prediction. Malformed messages are scored as empty histories.
    """
    ctx = JobContext(spark, data_dir)
    topic = ctx.topic("visit_topic")
    scoring.publish_predictions(
        PLAIN_RECIPE.saved(ctx), topic, ctx.sink, ctx.run
    ).awaitTermination()
    messages = ctx.sink.read(spark).select(
        from_json(col("key").cast("string"), MESSAGE_POSITION).alias("key"),
        from_json(col("value").cast("string"), PREDICTION).alias("value"),
    )
    return messages.select("key.*", "value.*")


def profile_audience_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published breakdown of scored histories by day and predicted class, including empty classes."""
    ctx = JobContext(spark, data_dir)
    topic = ctx.topic("visit_topic")
    scoring.publish_audience(
        PLAIN_RECIPE.saved(ctx), topic, ctx.sink, ctx.run
    ).awaitTermination()
    return ctx.sink.last_published(spark, AUDIENCE, "arrival_day", "gender_age")


def profile_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap the model of a running stream and return each message's predicted class and ``model_version``.

    The saved classifier (version 1) scores the first half of the topic's time range. It is then overwritten by the
    model retrained with the panel (version 2), which the same streaming query uses to score the second half.
    """
    ctx = JobContext(spark, data_dir)
    initial_model, retrained_model = run_concurrently(
        spark, lambda recipe: recipe.load(ctx), (PLAIN_RECIPE, PANEL_RECIPE), at_once=2
    )
    store = ctx.store()
    model_path = f"{ctx.scratch}/model"
    replayer = TopicReplayer(
        ctx.table("visit_topic", spread=True), f"{ctx.scratch}/replay", spans=2
    )
    run_config = replace(ctx.run, interval="100 milliseconds")
    initial_model.save(spark, model_path)
    with running(
        scoring.store_predictions(model_path, replayer.topic, store, run_config)
    ) as query:
        replayer.deliver(0)
        await_available_data(query)
        retrained_model.save(spark, model_path)
        replayer.deliver(1)
        await_available_data(query)
    return store.read(PREDICTIONS)


def _build_training_report(
    data: Dataset, recipe: TrainingRecipe, model_path: str
) -> DataFrame:
    examples = recipe.examples(data)
    recipe.fit(examples, model_path)
    return evaluation.build_class_report(
        ProfileModel.load(data.spark, model_path), examples
    )


def _load_panel_examples(data: Dataset) -> DataFrame:
    return to_training_examples(merge_labels(data.table("panel_visits", spread=True)))
