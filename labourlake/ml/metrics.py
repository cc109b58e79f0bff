"""Classification metrics for informality models. Scored rows have a `score` in [0, 1] and an `informal` label."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    rint,
    row_number,
    sequence,
    struct,
    when,
)

from labourlake.functions.weights import ratio
from labourlake.variables import TARGET

THRESHOLD = 0.5
CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]

# Numerator and denominator of each metric. Informal is the positive class.
_METRIC_FORMULAS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "fpr": ("fp", "fp + tn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
SUMMARY_METRICS = ["accuracy", "precision", "recall", "f1"]

# Probabilities are clipped to this minimum so that log loss stays finite for fully confident wrong predictions.
MIN_PROBABILITY = 1e-15


def predicts_informal() -> Column:
    """Return whether a row's score exceeds the threshold for predicting an informal job."""
    return col("score") > THRESHOLD


def confusion_counts(target: str = TARGET) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts `tp`, `fp`, `fn` and `tn`."""
    predicted = predicts_informal()
    actual = col(target) == 1
    cases = [
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    ]
    return [count_if(case).alias(name) for name, case in zip(CONFUSION_COLUMNS, cases)]


def _class_counts() -> list[Column]:
    return [
        count_if(col(TARGET) == 1).alias("positives"),
        count_if(col(TARGET) == 0).alias("negatives"),
    ]


def compute_metrics(*names: str) -> dict[str, Column]:
    """Compute the named metrics from confusion matrix counts. A metric is null if its denominator is 0."""
    return {name: ratio(*map(expr, _METRIC_FORMULAS[name])) for name in names}


def log_loss(target: str = TARGET) -> Column:
    """Return the per-row log loss, using the natural logarithm."""
    true_class_prob = when(col(target) == 1, col("score")).otherwise(1 - col("score"))
    return -log(greatest(true_class_prob, lit(MIN_PROBABILITY)))


def join_scores_to_workers(scores: DataFrame, workers: DataFrame) -> DataFrame:
    """Filter scores to [0, 1], deduplicate them and inner join them to workers on `respondent_id`."""
    # Repartition by the join key so that deduplication and the join share one shuffle.
    valid_scores = scores.filter(col("score").between(0, 1)).repartition(
        "respondent_id"
    )
    return valid_scores.distinct().join(workers, "respondent_id")


def compute_confusion_matrix(
    scored: DataFrame, by: Sequence[str], breakdown: Sequence[str]
) -> DataFrame:
    """Compute confusion matrix counts and summary metrics per group and `breakdown`.

    Each group also gets a total row, with nulls in the `breakdown` columns.
    """
    return (
        scored.groupingSets([[*by, *breakdown], list(by)], *by, *breakdown)
        .agg(*confusion_counts())
        .withColumns(compute_metrics(*SUMMARY_METRICS))
    )


def _aggregate_score_ranges(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum `positives` and `negatives` over ranges of consecutive scores.

    `score_counts` has one row per group and `score`. A range consists of the rows of a sorted batch
    that share a group and a predicted class. Each output row also has the range's minimum `score`,
    its workers' `score_total` and the number of concordant pairs within it, `ordered_pairs`.
    """
    keys = [*by, "predicted"]
    score_counts = score_counts.select(
        *by, predicts_informal().alias("predicted"), "score", "positives", "negatives"
    )
    output_schema = (
        score_counts.schema.toNullable()
        .add("score_total", "double")
        .add("ordered_pairs", "double")
    )
    aggregates = [
        ("score", "min"),
        ("positives", "sum"),
        ("negatives", "sum"),
        ("total", "sum"),
    ]
    output_columns = [*keys, *map("_".join, aggregates)]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The sort is stable, so scores stay in ascending order within each range.
            rows = pa.table(batch.sort_by([(name, "ascending") for name in keys]))
            positives = rows["positives"].to_numpy()
            negatives = rows["negatives"].to_numpy()
            negatives_below = negatives.cumsum(dtype=float) - negatives
            ranges = (
                rows.append_column(
                    "total", pc.multiply(rows["score"], positives + negatives)
                )
                .append_column("below", [negatives_below])
                .append_column("pairs", [positives * (negatives_below + negatives / 2)])
                .group_by(keys, use_threads=False)
                .aggregate([*aggregates, ("below", "min"), ("pairs", "sum")])
            )
            cross_range_pairs = pc.multiply(
                ranges["positives_sum"], ranges["below_min"]
            )
            pairs = pc.subtract(ranges["pairs_sum"], cross_range_pairs)
            yield from pa.table(
                [*ranges.select(output_columns).columns, pairs], output_schema.names
            ).to_batches()

    # Sorting by score alone is much faster in Spark than sorting by the string group keys and then by score.
    return (
        score_counts.repartitionByRange("score")
        .sortWithinPartitions("score")
        .mapInArrow(aggregate_batches, output_schema)
    )


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, confusion matrix counts, summary metrics, `mean_score` and exact `auc` per group.

    ROC AUC is the fraction of (informal, formal) pairs that the scores rank correctly, with ties
    counting as half. It is derived from the number of formal workers below each distinct score, so
    no pairs are materialised and no scores are binned. The scores are sorted once, and the per-group
    window only processes score range aggregates, which have thousands of times fewer rows.
    """
    score_counts = scored.groupBy(*by, "score").agg(*_class_counts())
    positives = col("positives")
    negatives = col("negatives")
    predicted = col("predicted")
    cases = [
        (predicted, positives),
        (predicted, negatives),
        (~predicted, positives),
        (~predicted, negatives),
    ]
    running_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    concordant_pairs = F.sum(
        col("ordered_pairs") + positives.cast("double") * col("negatives_before")
    )
    return (
        _aggregate_score_ranges(score_counts, by)
        .withColumn(
            "negatives_before", F.sum(negatives).over(running_window) - negatives
        )
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            *[
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, (condition, count) in zip(CONFUSION_COLUMNS, cases)
            ],
            ratio(F.sum("score_total"), F.sum(positives + negatives)).alias(
                "mean_score"
            ),
            ratio(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
        .withColumns(compute_metrics(*SUMMARY_METRICS))
    )


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and ROC and precision-recall metrics per group, in 1% threshold steps.

    `best` flags each group's threshold with the highest F1.
    """
    nearest_pct = rint(col("score") * 100).cast("int")
    # The lowest threshold that the score does not exceed. At or above it, the row is predicted formal.
    min_formal_threshold = nearest_pct + (col("score") > nearest_pct / 100).cast("int")
    histograms = (
        scored.groupBy(*by, min_formal_threshold.alias("point"))
        .agg(*_class_counts())
        .groupBy(*by)
        .agg(
            map_from_entries(
                collect_list(struct("point", struct("positives", "negatives")))
            ).alias("at")
        )
    )
    # Each group is now a map of at most 101 entries, which is expanded to 101 rows below.
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy("threshold_pct")
    f1_window = group_window.orderBy(desc_nulls_last("f1"), "threshold_pct")

    def sum_counts(class_name: str, window: WindowSpec) -> Column:
        return F.sum(
            expr(f"coalesce(try_element_at(at, threshold_pct).{class_name}, 0)")
        ).over(window)

    return (
        histograms.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .select(
            *by,
            "threshold_pct",
            (
                sum_counts("positives", group_window)
                - sum_counts("positives", running_window)
            ).alias("tp"),
            (
                sum_counts("negatives", group_window)
                - sum_counts("negatives", running_window)
            ).alias("fp"),
            sum_counts("positives", running_window).alias("fn"),
            sum_counts("negatives", running_window).alias("tn"),
        )
        .withColumns(compute_metrics("precision", "recall", "fpr", "f1"))
        .withColumn("best", col("f1").isNotNull() & (row_number().over(f1_window) == 1))
    )
