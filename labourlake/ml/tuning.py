"""Cross-validation of the logistic regression model's regularisation strength."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from labourlake.ml.classifiers import TrainingSet
from labourlake.ml.encoding import Encoding, Features
from labourlake.ml.fold_models import held_out_scores
from labourlake.ml.metrics import log_loss, predicts_informal


class Trial(NamedTuple):
    """Out-of-fold metrics for one value of `c`."""

    c: float
    scored_rows: int
    log_loss: float
    accuracy: float


def build_training_sets(
    df: DataFrame, features: Features, num_folds: int
) -> tuple[TrainingSet, list[TrainingSet]]:
    """Build a training set of all labelled rows, plus one per `fold` that excludes that fold.

    Each set's encoding is fitted only on its own rows.
    """
    # The extra fold ID matches no rows, so excluding it gives the full training set.
    fold_ids = range(num_folds + 1)
    counts = (
        df.groupBy("fold")
        .agg(count("*").alias("size"), expr("count_if(label = 1) positives"))
        .collect()
    )
    training_sets = []
    for fold_id, encoding in zip(
        fold_ids, Encoding.fit_outside(df, features, fold_ids)
    ):
        train_counts = [row for row in counts if row.fold != fold_id]
        size = sum(row.size for row in train_counts)
        positives = sum(row.positives for row in train_counts)
        training_sets.append(
            TrainingSet(df.filter(col("fold") != fold_id), encoding, size, positives)
        )
    return training_sets[-1], training_sets[:-1]


def cross_validate(
    full_set: TrainingSet, fold_sets: Sequence[TrainingSet], c_values: Sequence[float]
) -> list[Trial]:
    """Compute out-of-fold metrics for each of `c_values`, using the sets from `build_training_sets`.

    Return an empty list if any fold's training set does not contain both classes.
    """
    if not all(training_set.has_both_classes for training_set in fold_sets):
        return []
    is_correct = predicts_informal().cast("int") == col("label")
    aggregates = [count("*"), avg(log_loss("label")), avg(is_correct.cast("int"))]
    with held_out_scores(full_set, fold_sets, c_values) as scored:
        results = sorted(scored.groupBy("setting").agg(*aggregates).collect())
    return [Trial(c_values[c_index], *metrics) for c_index, *metrics in results]
