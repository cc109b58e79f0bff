"""Test trained models against an exact reference solution, or on held-out workers when none exists."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from labourlake.inputs import read_workers
from labourlake.ml.split import fold, hold_out
from labourlake.plans import training
from labourlake.sources.lake import Lake
from labourlake.variables import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from tests.support import by_hand
from tests.support.build import make_respondent, write_lake
from tests.support.by_hand import (
    auc,
    build_design_matrix,
    fit_reference_coefficients,
    sigmoid,
)
from tests.support.compare import assert_rows_equal, collect_rows


def get_workers_with_splits(spark, lake, num_folds=2):
    splits_df = hold_out(read_workers(spark, lake)).workers.select(
        "respondent_id", "split", fold(num_folds).alias("fold")
    )
    return by_hand.workers(lake).join(splits_df.toPandas().set_index("respondent_id"))


def compute_reference_scores(
    train_pdf,
    eval_pdf,
    c=1.0,
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
):
    coefficients = fit_reference_coefficients(
        build_design_matrix(train_pdf, train_pdf, numeric, categorical),
        train_pdf.informal,
        c,
    )
    return sigmoid(
        build_design_matrix(train_pdf, eval_pdf, numeric, categorical) @ coefficients
    )


def accuracy(eval_pdf, scores):
    return ((scores > 0.5) == eval_pdf.informal).mean()


def test_custom_target_excludes_workers_with_missing_labels(spark, odd_lake):
    predictions_df = training.train_logistic_model(
        spark, odd_lake, target="informal_proxy"
    )
    labelled_pdf = by_hand.workers(odd_lake).query("contributes in (1, 2)")
    assert_rows_equal(
        predictions_df.select("respondent_id", "informal_proxy"),
        (labelled_pdf.contributes - 1).astype(int).items(),
    )


@pytest.mark.parametrize(
    ("categories", "target"), [([1, 3], "informal"), ([1, 2], "no_such_column")]
)
def test_training_is_skipped_without_two_classes(
    spark, tmp_path, output, caplog, categories, target
):
    respondents = [
        make_respondent(respondent_id, job_category=category)
        for respondent_id, category in enumerate(categories * 5)
    ]
    lake = write_lake(spark, tmp_path / "in", respondents=respondents)
    assert training.train_logistic_model(spark, lake, output, target).isEmpty()
    assert "No model was trained" in caplog.text
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "train", [training.train_random_forest, training.train_gradient_boosting]
)
def test_tree_models_depend_only_on_training_features(
    spark, odd_lake, tmp_path, output, train
):
    baseline_df = train(spark, odd_lake, output)
    valid_df = baseline_df.where(
        "score BETWEEN 0 AND 1 AND prediction = INT(score > 0.5)"
    )
    assert valid_df.count() == len(by_hand.workers(odd_lake))
    expected = collect_rows(baseline_df.where("split = 'train'"))

    is_test = col("split") == "test"
    overrides = {
        name: when(is_test, 77).otherwise(col(name)) for name in ("sector", "age")
    }
    modified_df = hold_out(read_workers(spark, odd_lake)).workers.withColumns(
        overrides | {"income_usual": lit(1)}
    )
    modified_lake = Lake(spark, tmp_path / "other")
    modified_lake.gold.overwrite(modified_df)
    retrained_df = train(spark, modified_lake.root, output, source="gold")
    assert_rows_equal(
        retrained_df.where(~is_test).select(baseline_df.columns), expected
    )
    assert retrained_df.where("score IS NULL").isEmpty()


def test_saving_model_does_not_overwrite_non_model_data(spark, tmp_path):
    respondents = [make_respondent(n, job_category=1 + n % 2, age=n) for n in range(10)]
    lake = write_lake(spark, tmp_path, respondents=respondents)
    with pytest.raises(ValueError, match="other than a model"):
        training.train_logistic_model(spark, lake, model_path=lake)
    assert len(by_hand.workers(lake)) == 10


def test_forest_feature_importance_ranks_predictive_features_higher(spark, medium_lake):
    importance_pdf = (
        training.forest_feature_importance(spark, medium_lake)
        .toPandas()
        .set_index("variable")
        .sort_values("rank")
    )
    assert sorted(importance_pdf.index) == sorted(FEATURES) and list(
        importance_pdf["rank"]
    ) == list(range(1, 17))
    assert (
        importance_pdf.importance.is_monotonic_decreasing
        and importance_pdf.importance.sum() == pytest.approx(1)
    )
    assert (
        importance_pdf["rank"]["firm_size"]
        < importance_pdf["rank"][["in_school", "household_size"]].min()
    )
    assert set(importance_pdf.index[importance_pdf.protected]) == {"sex", "race"}


@pytest.mark.parametrize("kind", ["bigint", "boolean", "double"])
def test_training_accepts_numeric_and_boolean_targets(spark, odd_lake, output, kind):
    read_workers(spark, odd_lake).withColumn(
        "goal", col("informal").cast(kind)
    ).write.parquet(output)
    predictions_df = training.train_logistic_model(spark, output, target="goal")
    assert_rows_equal(
        predictions_df.select("respondent_id", "goal"),
        by_hand.workers(odd_lake).informal.items(),
    )


def test_training_rejects_non_binary_target(spark, odd_lake, output):
    read_workers(spark, odd_lake).withColumn("goal", col("informal") / 2).write.parquet(
        output
    )
    with pytest.raises(Exception, match="must be 0 or 1, not 0.5"):
        training.train_logistic_model(spark, output, target="goal")


def test_compare_models_with_default_hyperparameters(spark, small_lake, output):
    metrics_by_model = {
        row.model: row
        for row in training.compare_models(spark, small_lake, output).collect()
    }
    workers_pdf = get_workers_with_splits(spark, small_lake)
    train_pdf = workers_pdf[workers_pdf.split == "train"]
    test_pdf = workers_pdf[workers_pdf.split == "test"]
    assert {
        (row.train_rows, row.test_rows, row.tp + row.fn)
        for row in metrics_by_model.values()
    } == {(len(train_pdf), len(test_pdf), test_pdf.informal.sum())}
    assert metrics_by_model["logistic_regression"].auc == pytest.approx(
        auc(test_pdf.informal, compute_reference_scores(train_pdf, test_pdf)), abs=0.002
    )
    assert [
        row.chosen
        for row in sorted(metrics_by_model.values(), key=lambda row: -row.auc)
    ] == [True, False, False]
