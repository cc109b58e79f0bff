"""Training jobs for informality models. Workers are read from a lake's `source` table or a Gold table path.

Unless a job states otherwise, models use only the sixteen allowed features, are fitted without
sample weights on the same 80% training split, and are deterministic.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from labourlake.inputs import RESPONDENTS, read_workers, get_worker_key_columns
from labourlake.ml.classifiers import (
    BOOSTING,
    DEFAULT_MODELS,
    FOREST,
    LOGISTIC,
    Classifier,
    ModelSettings,
    TrainingSet,
    fit_all,
    fit_forest,
    fitters,
    labelled_rows,
)
from labourlake.ml.encoding import DEFAULT_FEATURES, Encoding, Features
from labourlake.ml.metrics import SUMMARY_METRICS, CONFUSION_COLUMNS, evaluate
from labourlake.ml.split import Split, hold_out
from labourlake.operators.grouping import rank_variables
from labourlake.session import run_concurrently
from labourlake.sources import schemas
from labourlake.sources.lake import Lake
from labourlake.sources.small import Schema, create_local_df
from labourlake.sources.storage import materialize, new_scratch_path
from labourlake.variables import (
    FEATURES,
    NUMERIC_FEATURES,
    PERSON_KEY,
    PROTECTED,
    TARGET,
)

logger = logging.getLogger(__name__)

BEST_MODEL_PATH = "models/chosen"

METRICS_SCHEMA = {
    "model": "string",
    **dict.fromkeys(["train_rows", "test_rows", *CONFUSION_COLUMNS], "bigint"),
    **dict.fromkeys([*SUMMARY_METRICS, "auc"], "double"),
    "chosen": "boolean",
}
_IMPORTANCES_SCHEMA = {
    "variable": "string",
    "train_rows": "bigint",
    "protected": "boolean",
    "importance": "double",
}


class ModelSelection(NamedTuple):
    """The best model, the test set, the best model's test scores, and the metrics of all candidates."""

    classifier: Classifier
    test: DataFrame
    scores: DataFrame
    metrics: DataFrame


def skip_training(spark: SparkSession, schema: Schema) -> DataFrame:
    """Log a warning that training was skipped and return an empty DataFrame with `schema`."""
    logger.warning(
        "No model was trained: the data is empty, lacks the target or has only one class."
    )
    return create_local_df(spark, schema)


@contextmanager
def _training_set(
    split: Split, models: ModelSettings, target: str = TARGET
) -> Iterator[TrainingSet]:
    with labelled_rows(
        split.train, split.train_rows, FEATURES, target, models.partitions
    ) as labelled_df:
        yield TrainingSet.of(labelled_df, DEFAULT_FEATURES)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    source: str,
    model_name: str,
    model_path: str,
    models: ModelSettings,
    target: str = TARGET,
) -> DataFrame:
    """Fit and save the given model, then reload it and score every worker."""
    workers_df = read_workers(spark, data_dir, source, target)
    key_schema = {
        column: schemas.GOLD[column]
        for column in get_worker_key_columns(spark, data_dir, source)
    }
    schema = {
        **key_schema,
        "split": "string",
        target: "int",
        "score": "double",
        "prediction": "int",
    }
    if target not in workers_df.columns:
        return skip_training(spark, schema)
    split = hold_out(workers_df.filter(col(target).isNotNull()))
    with _training_set(split, models, target) as training_set:
        if not (
            training_set.has_both_classes
            if model_name == LOGISTIC
            else training_set.size
        ):
            return skip_training(spark, schema)
        fitters(models)[model_name](training_set).save(spark, model_path)
    return Classifier.load(spark, model_path).score(split.workers).select(*schema)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Features = DEFAULT_FEATURES,
    source: str = RESPONDENTS,
) -> DataFrame:
    """Write the features and target of all workers as `model_input`, partitioned into train and test."""
    split = hold_out(read_workers(spark, data_dir, source))
    model_input_df = split.workers.selectExpr(
        *PERSON_KEY, *features.names, TARGET, "split"
    )
    published_df = Lake.for_output(spark, output_dir).publish(
        "model_input", model_input_df, ["split"]
    )
    return published_df.selectExpr(
        *get_worker_key_columns(spark, data_dir, source),
        *features.names,
        TARGET,
        "split",
    )


def encode_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = 2022,
    source: str = RESPONDENTS,
) -> DataFrame:
    """Fit the encoding on the years before `first_test_year`, save it, and apply it to every worker."""
    workers_df = read_workers(spark, data_dir, source).withColumn(
        "is_train", col("year") < first_test_year
    )
    encoding = Encoding.fit(workers_df.filter("is_train"), DEFAULT_FEATURES)
    encoding.save(spark, Lake.for_output(spark, output_dir).path("models/encoding"))
    imputed = encoding.imputed()
    return workers_df.select(
        *get_worker_key_columns(spark, data_dir, source),
        "is_train",
        lit(len(encoding.slots)).alias("slot_count"),
        encoding.slot_numbers().alias("slots"),
        *[imputed[name].alias(name) for name in NUMERIC_FEATURES],
    )


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    target: str = TARGET,
    source: str = RESPONDENTS,
    partitions: int | None = None,
) -> DataFrame:
    """Fit and save the baseline logistic regression for the 0/1 column `target`, and score every worker.

    Every row carries the same `test_accuracy`. If there is no usable training data, log a warning
    and return an empty DataFrame.
    """
    model_path = model_path or new_scratch_path(spark, LOGISTIC)
    models = ModelSettings(partitions=partitions)
    scored_df = _train_and_score(
        spark, data_dir, source, LOGISTIC, model_path, models, target
    )
    (accuracy,) = (
        scored_df.filter("split = 'test'")
        .selectExpr(f"avg(CAST(prediction = {target} AS INT))")
        .first()
    )
    logger.info("Test accuracy of the model in %s: %s", model_path, accuracy)
    return scored_df.withColumn("test_accuracy", lit(accuracy).cast("double"))


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    source: str = RESPONDENTS,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Fit and save a random forest, and score every worker with it."""
    return _train_and_score(
        spark,
        data_dir,
        source,
        FOREST,
        model_path or new_scratch_path(spark, FOREST),
        models,
    )


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    source: str = RESPONDENTS,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Fit and save gradient-boosted trees, and score every worker with them."""
    return _train_and_score(
        spark,
        data_dir,
        source,
        BOOSTING,
        model_path or new_scratch_path(spark, BOOSTING),
        models,
    )


def select_best_model(
    split: Split, target: Lake, models: ModelSettings = DEFAULT_MODELS
) -> ModelSelection | None:
    """Fit all three models, write their test scores and metrics, and save the one with the best AUC.

    The test set is materialized once, concurrently with training, and shared by all models. Return
    None unless the training set contains both classes.
    """
    materialize_test_set = partial(
        materialize, split.test.select(*PERSON_KEY, *FEATURES, TARGET)
    )
    with _training_set(split, models) as training_set:
        if not training_set.has_both_classes:
            return None
        classifiers, test_df = run_concurrently(
            target.spark, [partial(fit_all, training_set, models), materialize_test_set]
        )
    score_dfs = [
        classifier.score(test_df).select(
            *PERSON_KEY, *PROTECTED, lit(name).alias("model"), TARGET, "score"
        )
        for name, classifier in classifiers.items()
    ]
    test_scores_df = target.publish("test_scores", reduce(DataFrame.union, score_dfs))

    # An unpartitioned window is safe here: there is only one row per model.
    is_best = row_number().over(Window.orderBy(desc_nulls_last("auc"), "model")) == 1
    extra_columns = {
        "train_rows": lit(split.train_rows),
        "test_rows": lit(split.test_rows),
        "chosen": is_best,
    }
    metrics_table = target.table("model_metrics", METRICS_SCHEMA)
    metrics_table.overwrite(
        evaluate(test_scores_df, ["model"]).withColumns(extra_columns)
    )
    metrics_df = metrics_table.read()
    name = metrics_df.filter("chosen").first().model
    best_model = classifiers[name].save(target.spark, target.path(BEST_MODEL_PATH))
    return ModelSelection(
        best_model, test_df, test_scores_df.filter(col("model") == name), metrics_df
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RESPONDENTS,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Compare logistic regression, a random forest and gradient boosting on the same split, and save the best."""
    selection = select_best_model(
        hold_out(read_workers(spark, data_dir, source)),
        Lake.for_output(spark, output_dir),
        models,
    )
    return selection.metrics if selection else skip_training(spark, METRICS_SCHEMA)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    source: str = RESPONDENTS,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Rank the features by their impurity-based importance in a random forest."""
    split = hold_out(read_workers(spark, data_dir, source))
    with _training_set(split, models) as training_set:
        importances = (
            fit_forest(training_set, models).importances()
            if training_set.size
            else dict.fromkeys(FEATURES, 0.0)
        )
    rows = [
        (name, split.train_rows, name in PROTECTED, importance)
        for name, importance in importances.items()
    ]
    return create_local_df(spark, _IMPORTANCES_SCHEMA, rows).select(
        "*", rank_variables("importance")
    )
