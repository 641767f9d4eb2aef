"""Check that wide models train without collecting gradients to the driver and match Spark ML at every iteration."""

import pickle
from random import Random

import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression

from clickloom.plans import profiles
from clickloom.profiles import training, tuning
from clickloom.profiles.model import ProfileModel, Hyperparameters
from clickloom.schemas import LABELLED_HISTORY
from clickloom.session import run_concurrently
from tests import awkward
from tests.support import make_df, make_history, collect_sorted, write_dataset

CARS_URL = "http://cars.example/"

# The "M:old" label covers two of the three histories with a visit and one of the three without.
HISTORIES = [
    make_history("u", *urls, gender_age=label)
    for urls, labels in (
        ([CARS_URL], ["M:old", "M:old", "M:young"]),
        ([], ["M:old", "M:young", "M:young"]),
    )
    for label in labels
]


def forbid_collected_gradients(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("a gradient is collected per iteration"),
    )


def force_sharded_fit(monkeypatch):
    monkeypatch.setattr(training, "_MAX_COLLECTED_WEIGHTS", 0)
    forbid_collected_gradients(monkeypatch)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(7)
    rows = [make_history("u", "http://all/", gender_age="only once")]
    for label in rng.choices(range(3), (3, 2, 1), k=150):
        urls = [
            f"http://{rng.randrange(12) + 3 * label}/" for _ in range(rng.randrange(6))
        ]
        rows.append(make_history("u", "http://all/", *urls, gender_age=str(label)))
    return training.prepare_examples(make_df(spark, LABELLED_HISTORY, rows))


@pytest.fixture
def wide_data(tmp_path, monkeypatch):
    force_sharded_fit(monkeypatch)
    panel_rows = [make_history("u", gender="M", age="old")] * 3
    return write_dataset(
        tmp_path,
        **awkward.tables() | {"labelled_visits": HISTORIES, "panel_visits": panel_rows},
    )


def test_sharded_fit_matches_spark_ml(spark, examples, monkeypatch):
    training_set = training.TrainingSet.of(examples, tasks=2)
    candidates = [
        Hyperparameters(max_iter=13),
        Hyperparameters(0.5, 13, 0.01),
        Hyperparameters(0.0, 50, 0.5, 0.01),
    ]
    reference_models = run_concurrently(spark, training_set.fit, candidates, 3)
    force_sharded_fit(monkeypatch)
    for model, reference in zip(
        run_concurrently(spark, training_set.fit, candidates, 3), reference_models
    ):
        assert model.settings == reference.settings and model.losses == pytest.approx(
            reference.losses, abs=1e-10
        )
        for attr in ("coefficientMatrix", "interceptVector"):
            actual, expected = (
                getattr(fitted.regression, attr).toArray()
                for fitted in (model, reference)
            )
            assert actual == pytest.approx(expected, abs=1e-8)


def test_wide_model_is_collected_to_driver_once(spark, tmp_path, monkeypatch):
    rows = [
        make_history(
            "u", *(f"http://{n}.{label}/" for n in range(1400)), gender_age=label
        )
        for label in "abcdefghij"
    ]
    examples = training.prepare_examples(make_df(spark, LABELLED_HISTORY, rows))
    original_collect = RDD.collect
    result_sizes = []

    def collect_spy(rdd):
        results = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    forbid_collected_gradients(monkeypatch)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    training.train(examples, str(tmp_path), Hyperparameters(max_iter=3), tasks=12)
    assert sum(result_sizes) < 1.1 * 8 * 10 * 14_000
    scored_df = ProfileModel.load(spark, str(tmp_path)).score(examples)
    assert collect_sorted(scored_df, "gender_age", "predicted_label") == [
        (label, label) for label in "abcdefghij"
    ]


def test_narrow_model_switches_to_sharded_fit_at_collect_limit(examples, monkeypatch):
    training_set = training.TrainingSet.of(examples, tasks=2)
    params = Hyperparameters(0.5, 8, 0.01)
    reference = training_set.fit(params)
    original_fit = LogisticRegression.fit
    iteration_counts = []

    def fit_spy(*args):
        fitted = original_fit(*args)
        iteration_counts.append(fitted.summary.totalIterations)
        return fitted

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    three_gradient_limit = 3 * len(training_set.labels) * training_set.terms
    monkeypatch.setattr(
        training, "_MAX_COLLECTED_PER_FIT", three_gradient_limit, raising=False
    )
    model = training_set.fit(params)
    assert iteration_counts == [3]
    assert model.settings == params and model.losses == pytest.approx(
        reference.losses, abs=1e-10
    )
    actual, expected = (
        fitted.regression.coefficientMatrix.toArray() for fitted in (model, reference)
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_early_convergence_skips_refit_and_preserves_hyperparameters(
    spark, examples, tmp_path, monkeypatch
):
    monkeypatch.delattr(training.ShardedFit, "descend")
    params = Hyperparameters(0.0, 10**9, 0.5, 0.01)
    training.train(examples, str(tmp_path), params)
    assert ProfileModel.load(spark, str(tmp_path)).settings == params


def test_cross_validation_does_not_collect_sharded_weights(examples, monkeypatch):
    grid = [Hyperparameters(0.5, 3, 0.01)]
    expected = tuning.cross_validate(examples, grid)
    force_sharded_fit(monkeypatch)
    monkeypatch.delattr(tuning.ShardedFit, "coefficients")
    assert tuning.cross_validate(examples, grid) == pytest.approx(expected, abs=1e-12)


def test_wide_model_scores_stored_users(spark, wide_data):
    predictions = set(
        collect_sorted(
            profiles.profile_score_store(spark, wide_data), "gender_age", "probability"
        )
    )
    assert list(predictions) == [("M:young", pytest.approx(2 / 3, abs=1e-5))]


def test_wide_model_reports_domain_weights(spark, wide_data):
    old, young = collect_sorted(profiles.profile_domain_weights(spark, wide_data))
    assert (
        old == ("M:old", 1, "cars.example", pytest.approx(-young[3]), 3)
        and old[3] > 0.3
    )


def test_tuning_saves_best_wide_model_with_its_hyperparameters(
    spark, examples, tmp_path, monkeypatch
):
    force_sharded_fit(monkeypatch)
    grid = [Hyperparameters(0.9, 1, 10.0), Hyperparameters(0.1, 2, 0.001)]
    assert collect_sorted(
        tuning.tune(examples, str(tmp_path), grid), "reg_param", "is_best"
    ) == [(0.001, True), (10.0, False)]
    assert ProfileModel.load(spark, str(tmp_path)).settings == grid[1]


def test_stream_switches_between_wide_models(spark, wide_data):
    predictions = collect_sorted(
        profiles.profile_model_rollover(spark, wide_data), "model_version", "gender_age"
    )
    assert set(predictions) == {(1, "M:young"), (2, "M:old")}


def test_wide_model_retraining_includes_panel_data(spark, wide_data):
    assert collect_sorted(profiles.profile_retrain_merged(spark, wide_data)) == [
        ("M:old", 6, 3, 1, 6),
        ("M:young", 3, 0, 1, 0),
    ]


def test_wide_model_reports_audience_shares(spark, wide_data):
    audience = collect_sorted(
        profiles.profile_audience_stream(spark, wide_data),
        "gender_age",
        "message_share",
    )
    assert set(audience) == {("M:old", 0.0), ("M:young", 1.0)}


def test_wide_model_reports_per_class_training_metrics(spark, wide_data):
    assert collect_sorted(profiles.profile_train(spark, wide_data)) == [
        ("M:old", 0, 3, 1, 3, 2),
        ("M:young", 1, 3, 1, 3, 2),
    ]
