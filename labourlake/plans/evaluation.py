"""Evaluate models from their stored scores. Scores are deduplicated, and invalid ones are excluded."""

from pyspark.sql import DataFrame, SparkSession

from labourlake.inputs import read_scored_workers
from labourlake.ml import fairness, metrics
from labourlake.variables import PERIOD

MODEL_KEY = ["model"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1, per quarter and overall."""
    return metrics.compute_confusion_matrix(
        read_scored_workers(spark, data_dir), MODEL_KEY, PERIOD
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve, overall and within each sex and race."""
    keys = [*MODEL_KEY, "attribute", "code"]
    scores_by_group = fairness.by_group(
        read_scored_workers(spark, data_dir), MODEL_KEY, overall=True
    )
    return metrics.evaluate(scores_by_group, keys).select(
        *keys, "positives", "negatives", "auc"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves and flag the threshold with the best F1."""
    return metrics.sweep_thresholds(read_scored_workers(spark, data_dir), MODEL_KEY)


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's recall and false-positive rate by sex and by race, and the gaps between groups."""
    return fairness.error_gaps(read_scored_workers(spark, data_dir), MODEL_KEY)


def intersectional_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population misclassified by each model for every combination of sex and race."""
    return fairness.misjudged_population(
        read_scored_workers(spark, data_dir), MODEL_KEY
    )


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probability calibration across sex and race groups."""
    return fairness.calibration(read_scored_workers(spark, data_dir), MODEL_KEY)
