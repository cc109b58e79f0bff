"""Tests for feature selection and the train/test split."""

import math

import pytest
from pyspark.sql.functions import expr, lit

from labourlake.inputs import read_workers
from labourlake.ml.encoding import Encoding, Features
from labourlake.ml.split import hold_out
from labourlake.plans.training import encode_features, train_test_split
from labourlake.variables import CATEGORICAL_FEATURES, FEATURES, RECORD_KEY
from tests.support import by_hand


def people(spark, count, partitions=1):
    ids_df = spark.range(count, numPartitions=partitions).toDF("respondent_id")
    return ids_df.withColumns({column: lit(1) for column in RECORD_KEY})


def chosen(split):
    return {row.respondent_id for row in split.test.collect()}


@pytest.mark.parametrize("count", [0, 1, 5, 11, 15])
def test_holdout_size_is_20_percent_rounded_up(spark, count):
    split = hold_out(people(spark, count))
    assert (
        len(chosen(split))
        == split.test_rows
        == count - split.train_rows
        == math.ceil(count / 5)
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_pass_count(spark):
    test_ids = chosen(hold_out(people(spark, 90_001)))
    assert len(test_ids) == 18_001
    assert (
        chosen(hold_out(people(spark, 90_001, partitions=7), max_sorted=2)) == test_ids
    )
    assert chosen(hold_out(people(spark, 90_001), seed=1)) != test_ids


def test_saved_split_preserves_all_workers_and_is_balanced_across_groups(
    spark, medium_lake, output
):
    workers_pdf = by_hand.workers(medium_lake)
    split_pdf = (
        train_test_split(spark, medium_lake, output)
        .toPandas()
        .set_index("respondent_id")
        .loc[workers_pdf.index]
    )
    columns = [*FEATURES, "informal"]
    assert split_pdf[columns].astype(float).equals(workers_pdf[columns].astype(float))
    assert spark.read.parquet(
        f"{output}/model_input.parquet/split=test"
    ).count() == math.ceil(len(workers_pdf) / 5)
    for column in ["year", "feed_id", *CATEGORICAL_FEATURES]:
        group_stats = (
            (split_pdf.split == "test")
            .groupby(workers_pdf[column])
            .agg(["size", "mean"])
        )
        assert (
            group_stats["mean"][group_stats["size"] >= 2000].between(0.15, 0.25).all()
        )


@pytest.mark.parametrize(
    "column", ["income_usual", "job_category", "registered", "informal"]
)
def test_rejects_features_with_target_leakage(column):
    with pytest.raises(ValueError, match=column):
        Features(numeric=["age", column])


def test_saved_encoding_is_fitted_on_training_years(spark, odd_lake, output):
    encode_features(spark, odd_lake, output)
    fitted = Encoding.fit(
        read_workers(spark, odd_lake).where("year < 2022"), Features()
    )
    saved = Encoding.load(spark, f"{output}/models/encoding")
    assert saved == fitted and saved.slots == fitted.slots


def test_rejects_workers_without_any_id(spark):
    missing_id_df = people(spark, 10).withColumns(
        {"respondent_id": expr("nullif(respondent_id, 3)"), "record_id": lit(None)}
    )
    with pytest.raises(ValueError, match="1 workers have neither"):
        hold_out(missing_id_df)
