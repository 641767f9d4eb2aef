"""Tests for the classifier: held-out accuracy, optimality of the converged fit, and consistency across scoring modes."""

import json
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    spark_partition_id,
    unix_seconds,
    when,
)

from clickloom.functions.epoch import DAY, utc_day
from clickloom.plans import histories as history_reports
from clickloom.plans import profiles
from clickloom.profiles import evaluation, features, tuning
from clickloom.profiles.model import ProfileModel, Hyperparameters
from clickloom.profiles.training import (
    CONVERGED_PARAMS,
    LOSS_HISTORY,
    TrainingSet,
    prepare_examples,
    choose_num_tasks,
    train,
)
from clickloom.schemas import AUDIENCE, LABELLED_HISTORY
from clickloom.session import configured
from clickloom.sources.dataset import Dataset
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.workspace import ScratchSpace
from clickloom.streaming import scoring
from clickloom.tables import PREDICTIONS
from tests.support import (
    make_df,
    make_history,
    run_duckdb_query,
    stopping,
    collect_sorted,
)

FAST_SETTINGS = Hyperparameters(max_iter=10)
CARS = "http://cars.example/"
YARN = "http://yarn.example/"


def make_training_examples(spark, *labelled_urls):
    rows = [
        make_history("u", *urls, gender_age=label) for label, *urls in labelled_urls
    ]
    return prepare_examples(make_df(spark, LABELLED_HISTORY, rows))


@pytest.fixture
def model_path(spark, tmp_path):
    path = str(tmp_path / "model")
    train(
        make_training_examples(spark, ("old", CARS), ("old",), ("young", YARN)),
        path,
        FAST_SETTINGS,
    )
    return path


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9])
def test_vocabulary_keeps_top_domains_by_count_then_name(spark, size):
    urls = [f"http://{name}/" for name in "dddccbbaef"]
    examples = make_training_examples(
        spark, ("x", *urls), ("x", "http://d/"), (None, "http://f/")
    )
    vocabulary = features.build_vocabulary(examples, size)
    ranking = [
        (0, "d", 4, 2),
        (1, "b", 2, 1),
        (2, "c", 2, 1),
        (3, "a", 1, 1),
        (4, "e", 1, 1),
        (5, "f", 1, 1),
    ]
    assert (
        collect_sorted(
            vocabulary, "term_index", "domain", "visit_count", "history_count"
        )
        == ranking[:size]
    )


@pytest.mark.parametrize(
    "rows",
    [[("a",), ("a", "ftp://x"), ("b",)], [("a", CARS), ("a", YARN)]],
    ids=["no domain", "one class"],
)
def test_degenerate_training_sets_predict_majority_class(spark, tmp_path, rows):
    examples = make_training_examples(spark, *rows)
    train(examples, str(tmp_path), FAST_SETTINGS)
    predictions = ProfileModel.load(spark, str(tmp_path)).score(examples).collect()
    assert all(
        row.predicted_label == "a" and 0.5 <= row.probability <= 1
        for row in predictions
    )


def test_feature_order_matches_vocabulary_indices(spark):
    urls = [
        "http://я/",
        "http://\U0001f600/",
        "http://\U0001f600/",
        "http://a\\%00",
        "http:",
    ]
    examples = make_training_examples(spark, ("a", *urls))
    assert TrainingSet.of(examples).vectorizer.vocabulary == [
        "\U0001f600",
        "",
        "a\\\0",
        "я",
    ]


def test_weights_are_independent_of_row_order(spark):
    rng = Random(3)
    rows = [
        (rng.choice("abc"), *rng.choices([CARS, YARN, "http://c/"], k=n % 5))
        for n in range(60)
    ]
    # Gradients are summed in task completion order, so only a single-task fit is bitwise reproducible.
    training_sets = [
        TrainingSet.of(make_training_examples(spark, *ordering), tasks=1)
        for ordering in (rows, rows[::-1])
    ]
    models = [
        training_set.fit(FAST_SETTINGS).regression for training_set in training_sets
    ]
    assert models[0].coefficientMatrix == models[1].coefficientMatrix


def test_long_tail_of_ties_is_pruned_before_final_ranking(spark):
    visit_count = when(col("id") % 1000 == 999, 5).otherwise(1)
    domain = format_string("%06d", col("id") * 7919 % 100_000)
    totals_df = spark.range(100_000).select(
        domain.alias("domain"), visit_count.alias("visit_count")
    )
    expected = sorted(collect_sorted(totals_df), key=lambda row: (-row[1], row[0]))[
        :30_000
    ]
    with ScratchSpace() as scratch, configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted(
            features.get_most_visited_domains(totals_df, 30_000, scratch)
        ) == sorted(expected)


def test_fit_uses_multiple_tasks_and_matches_single_task_fit(spark):
    rng = Random(3)
    rows = [
        (rng.choice("abc"), *rng.choices([CARS, YARN, "http://c/"], k=n % 5))
        for n in range(200)
    ]
    multi_task, single_task = (
        TrainingSet.of(make_training_examples(spark, *rows), num_tasks)
        for num_tasks in (None, 1)
    )
    assert (
        multi_task.vectors.select(spark_partition_id()).distinct().count()
        == multi_task.tasks
        > 1
    )
    weights = [
        dataset.fit(FAST_SETTINGS).regression.coefficientMatrix.toArray()
        for dataset in (multi_task, single_task)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-9)


def test_task_count_grows_with_history_length():
    task_counts = [
        choose_num_tasks(700_000 * num_domains, 262_144, cores=1000)
        for num_domains in (12, 300, 3000, 60_000)
    ]
    assert task_counts == [9, 201, 1000, 2100]


def test_training_requires_labels(spark):
    with pytest.raises(ValueError, match="labelled rows"):
        TrainingSet.of(make_training_examples(spark, (None, CARS)))


def test_interrupted_save_preserves_previous_model(spark, model_path):
    examples = make_training_examples(spark, ("a", CARS), ("b", YARN))
    with stopping(PipelineModel, "save", afterwards=True):
        train(examples, model_path, FAST_SETTINGS)
    assert ProfileModel.load(spark, model_path).labels == ["old", "young"]
    train(examples, model_path, FAST_SETTINGS)
    assert ProfileModel.load(spark, model_path).labels == ["a", "b"]
    assert PipelineModel.load(model_path).stages[-1].getLabels() == ["a", "b"]


def test_converged_fit_matches_reference_proximal_gradient_descent(spark, tmp_path):
    rng, domains = Random(5), "abcdef"
    labels = [rng.choice([0, 0, 1, 2]) for _ in range(90)]
    counts = np.array(
        [
            [rng.randrange(2 + 2 * (term % 3 == label)) for term in range(5)] + [1]
            for label in labels
        ]
    )
    urls = [
        [
            f"http://{domain}"
            for domain, count in zip(domains, row)
            for _ in range(count)
        ]
        for row in counts
    ]
    examples = make_training_examples(
        spark,
        *[(str(label), *visited_urls) for label, visited_urls in zip(labels, urls)],
    )
    model = train(examples, str(tmp_path), CONVERGED_PARAMS)

    nonconstant = counts[:, :5]
    x = (nonconstant - nonconstant.mean(axis=0)) / nonconstant.std(axis=0, ddof=1)
    y = np.eye(3)[labels]
    weights = np.zeros((5, 3))
    intercepts = np.zeros(3)
    for _ in range(20_000):
        exp_logits = np.exp(x @ weights + intercepts)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        intercepts -= 0.5 * (probs - y).mean(axis=0)
        updated_weights = weights - 0.5 * (x.T @ (probs - y) / len(x) + 0.005 * weights)
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.5 * 0.005, 0
        )
    min_loss = (
        -np.log(probs[y == 1]).mean()
        + 0.005 * np.abs(weights).sum()
        + 0.0025 * (weights**2).sum()
    )

    losses = collect_sorted(
        spark.read.parquet(
            f"{OutputDirectory(spark, str(tmp_path)).current().path}/{LOSS_HISTORY}"
        )
    )
    assert losses[-1] == (
        model.regression.summary.totalIterations,
        pytest.approx(min_loss, abs=1e-7),
    )
    ranking = evaluation.get_top_domains_by_weight(model, examples).collect()
    assert len(ranking) == 3 * len(domains)
    for row in ranking:
        term = domains.index(row.domain)
        assert row.weight == pytest.approx(
            weights[term, int(row.gender_age)] if term < 5 else 0, abs=0.005
        )
        assert row.visit_count == counts[:, term].sum()


def test_folds_are_balanced_with_duplicate_rows(spark):
    folds_df = tuning.assign_folds(
        make_training_examples(spark, *[("a", CARS)] * 300), folds=3, seed=0
    )
    assert all(
        abs(count - 100) <= 4
        for _, count in collect_sorted(folds_df.groupBy("fold").count())
    )


def test_cross_validation_does_not_leak_held_out_rows(spark):
    unique_examples = make_training_examples(
        spark, *[(f"class {n}", f"http://{n}.example/") for n in range(6)]
    )
    assert tuning.cross_validate(unique_examples, [FAST_SETTINGS]) == {
        FAST_SETTINGS: 0.0
    }


def test_predictions_are_published_once_per_message(spark, model_path, feed, sink, run):
    for payload in (
        json.dumps(make_history("u", YARN, "http://unseen.example/")),
        "not JSON",
    ):
        feed.send(payload)
        scoring.publish_predictions(
            model_path, feed.topic, sink, run
        ).awaitTermination()
    assert collect_sorted(sink.read(spark), "value") == [
        (b'{"gender_age":"old"}',),
        (b'{"uid":"u","gender_age":"young"}',),
    ]


def test_audience_is_republished_for_updated_days(spark, model_path, feed, sink, run):
    feed.send(json.dumps(make_history("u", CARS)), arrived=DAY)
    for url in (CARS, YARN):
        feed.send(json.dumps(make_history("u", url)))
        scoring.publish_audience(model_path, feed.topic, sink, run).awaitTermination()
    republished_df = sink.published(spark, AUDIENCE).filter("delivery = 1")
    assert collect_sorted(republished_df, *AUDIENCE.names[1:]) == [
        ("old", 1, 2, 0.5),
        ("young", 1, 2, 0.5),
    ]


def test_new_model_scores_only_new_messages(spark, model_path, feed, store, run):
    feed.send(json.dumps(make_history("u", CARS)))
    scoring.store_predictions(model_path, feed.topic, store, run).awaitTermination()
    train(
        make_training_examples(spark, ("racer", CARS), ("knitter", YARN)),
        model_path,
        FAST_SETTINGS,
    )
    feed.send(json.dumps(make_history("u", CARS)))
    scoring.store_predictions(model_path, feed.topic, store, run).awaitTermination()
    assert collect_sorted(store.read(PREDICTIONS)) == [
        (0, 0, "u", "old", 1),
        (1, 1, "u", "racer", 2),
    ]


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_training_report_matches_labels_and_vocabulary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report = profiles.profile_train(spark, data_dir).collect()
    ranked_labels = collect_sorted(
        history_reports.label_index(spark, data_dir),
        "gender_age",
        "label_index",
        "row_count",
    )
    assert sorted(row[:3] for row in report) == ranked_labels
    assert {row.vocabulary_size for row in report} == {
        history_reports.domain_vocabulary(spark, data_dir).count()
    }
    total_rows = sum(row.train_rows for row in report)
    assert sum(row.predicted_rows for row in report) == total_rows
    assert all(
        row.correct_rows <= min(row.train_rows, row.predicted_rows) for row in report
    )
    margin = 0.15 if data == "sample_data" else 0
    assert (
        sum(row.correct_rows for row in report)
        >= max(row.train_rows for row in report) + margin * total_rows
    )


def test_saved_model_beats_baseline_on_held_out_users(spark, sample_data):
    [result] = profiles.profile_test_accuracy(spark, sample_data).collect()
    assert (
        result.accuracy
        == result.correct_rows / result.test_rows
        >= result.baseline + 0.05
    )
    assert result.test_rows == len(
        run_duckdb_query(
            sample_data, "FROM panel_visits WHERE gender || age IS NOT NULL"
        )
    )
    matrix = profiles.profile_confusion_matrix(spark, sample_data).collect()
    assert (len(matrix), sum(row.row_count for row in matrix)) == (
        100,
        result.test_rows,
    )
    assert (
        sum(row.row_count for row in matrix if row.actual_label == row.predicted_label)
        == result.correct_rows
    )


def test_streaming_and_batch_predictions_match(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    batch_df = scoring.score_messages(
        dataset.table("visit_topic"), profiles.PLAIN_RECIPE.load(dataset)
    )
    stream_rows = collect_sorted(profiles.profile_score_stream(spark, sample_data))
    assert stream_rows == collect_sorted(
        batch_df, "msg_partition", "msg_offset", "uid", "predicted_label"
    )
    assert len({row[3] for row in stream_rows}) >= 5
    audience = profiles.profile_audience_stream(spark, sample_data).collect()
    expected = Counter(
        collect_sorted(batch_df, utc_day(unix_seconds("arrived_at")), "predicted_label")
    )
    assert (
        Counter({(row.arrival_day, row.gender_age): row.messages for row in audience})
        == expected
    )


def test_every_stored_user_is_scored(spark, awkward_data):
    predictions = profiles.profile_score_store(spark, awkward_data).collect()
    counts = run_duckdb_query(
        awkward_data,
        "SELECT uid, least(count(*), 4096) AS cells FROM visit_store GROUP BY uid",
    )
    assert {row.uid: row.visit_count for row in predictions} == {
        row["uid"]: row["cells"] for row in counts.to_pylist()
    }
    assert all(
        row.gender_age is not None and 0.25 <= row.probability <= 1
        for row in predictions
    )


def test_grid_search_flags_best_of_twelve_candidates(spark, sample_data):
    candidates = profiles.profile_grid_search(spark, sample_data).collect()
    [best] = [row for row in candidates if row.is_best]
    majority_share = (
        history_reports.label_index(spark, sample_data)
        .agg(F.max("row_share"))
        .first()[0]
    )
    assert len({row[:3] for row in candidates}) == 12
    assert (
        best.mean_accuracy
        == max(row.mean_accuracy for row in candidates)
        >= majority_share + 0.05
    )
    [panel_result] = profiles.profile_tuned_accuracy(spark, sample_data).collect()
    assert (
        panel_result[:3] == best[:3]
        and panel_result.accuracy >= panel_result.baseline + 0.05
    )


def test_converged_model_reduces_loss_and_ranks_domain_weights(spark, awkward_data):
    [summary] = profiles.profile_converged_fit(spark, awkward_data).collect()
    assert (
        0 < summary.final_loss < summary.start_loss
        and 0 < summary.iterations < CONVERGED_PARAMS.max_iter
    )
    ranking = collect_sorted(profiles.profile_domain_weights(spark, awkward_data))
    assert ranking == sorted(ranking, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[1] for row in ranking] == list(range(1, 11)) * 4


def test_retraining_includes_panel_data(spark, awkward_data):
    query = """
        SELECT label, count(*), count(panel) FROM (
            SELECT gender_age AS label, NULL AS panel FROM labelled_visits
            UNION ALL SELECT gender || ':' || age, 1 FROM panel_visits)
        WHERE label IS NOT NULL GROUP BY label ORDER BY label"""
    report = collect_sorted(
        profiles.profile_retrain_merged(spark, awkward_data),
        "gender_age",
        "train_rows",
        "panel_rows",
    )
    assert report == [
        tuple(row.values()) for row in run_duckdb_query(awkward_data, query).to_pylist()
    ]


def test_retraining_overwrites_model_at_same_path(spark, sample_data, monkeypatch):
    original_save, save_calls = ProfileModel.save, []

    def save_spy(model, session, path, *reports):
        version = original_save(model, session, path, *reports)
        save_calls.append((path, len(ProfileModel.load(session, path).vocabulary)))
        return version

    initial_vocab_size = len(
        profiles.PLAIN_RECIPE.load(Dataset(spark, sample_data)).vocabulary
    )
    monkeypatch.setattr(ProfileModel, "save", save_spy)
    report = profiles.profile_retrain_merged(spark, sample_data).collect()
    assert save_calls == [
        (save_calls[0][0], initial_vocab_size),
        (save_calls[0][0], report[0].vocabulary_size),
    ]
    assert (
        len(profiles.PLAIN_RECIPE.load(Dataset(spark, sample_data)).vocabulary)
        == initial_vocab_size
        < save_calls[1][1]
    )
    class_counts = [row.train_rows for row in report]
    assert sum(row.correct_rows for row in report) >= max(class_counts) + 0.15 * sum(
        class_counts
    )


def test_running_stream_switches_models_without_gaps_or_duplicates(spark, awkward_data):
    scored_df = profiles.profile_model_rollover(spark, awkward_data)
    topic_df = Dataset(spark, awkward_data).table("visit_topic")
    assert collect_sorted(scored_df, "msg_partition", "msg_offset") == collect_sorted(
        topic_df, "msg_partition", "msg_offset"
    )
    versions = [
        version
        for _, version in collect_sorted(
            scored_df.join(topic_df, "msg_offset"), "arrived_at", "model_version"
        )
    ]
    assert versions == sorted(versions) and set(versions) == {1, 2}
