"""Exact running totals and quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    spark_partition_id,
    when,
)

from labourlake.operators.grouping import null_safe_join
from labourlake.sources.small import broadcast_if_small
from labourlake.sources.storage import materialize


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    running_col: str,
    *extra_cols: str,
) -> DataFrame:
    """Add `<running_col>_before`, the exclusive cumulative sum within each group, ordered by `order_col`.

    Also add the group total `<name>_total` for `running_col` and each of `extra_cols`.

    `df` must have one row per group and value of `order_col`, so frequent values cause no skew.
    The rows are range-partitioned evenly. Each partition computes its own cumulative sum, offset by
    the totals of the preceding partitions. The offsets take one row per group and partition.
    """
    sum_cols = [running_col, *extra_cols]
    dtypes = dict(df.dtypes)

    def sum_over(name: str, window: WindowSpec) -> Column:
        # Without the cast, nested sums would increase decimal precision until Spark reduces the scale.
        return F.sum(name).over(window).cast(dtypes[name])

    # Spark resamples the range boundaries in every job, so materialize the result to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "range_no", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*keys, "range_no").agg(
        *[F.sum(name).cast(dtypes[name]).alias(name) for name in sum_cols]
    )

    group_window = Window.partitionBy(*keys)
    offsets = subtotals.select(
        *keys,
        "range_no",
        (
            sum_over(running_col, group_window.orderBy("range_no")) - col(running_col)
        ).alias("range_start"),
        *[sum_over(name, group_window).alias(f"{name}_total") for name in sum_cols],
    )
    running_window = (
        Window.partitionBy(*keys, "range_no")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = (
        col("range_start") + sum_over(running_col, running_window) - col(running_col)
    )
    return (
        null_safe_join(partitioned, broadcast_if_small(offsets), [*keys, "range_no"])
        .withColumn(f"{running_col}_before", exclusive_sum.cast(dtypes[running_col]))
        .drop("range_no", "range_start")
    )


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `rows` per group and distinct `value`, adding `n`, `n_before` and `n_total`, which exclude nulls."""
    value_counts = df.groupBy(*keys, "value").agg(
        count("*").alias("rows"), count("value").alias("n")
    )
    return add_running_totals(value_counts, keys, "value", "n")


def interpolated_quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated value at position probability * (n - 1)."""
    position = (col("n_total") - 1) * probability
    cumulative_count = col("n_before") + col("n")
    lower = F.min(when(cumulative_count > floor(position), col("value")))
    upper = F.min(when(cumulative_count > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def weighted_quantile(percent: int, value_col: str = "value") -> Column:
    """Aggregate running totals to the smallest value whose cumulative `weight` reaches `percent`% of the total."""
    meets_threshold = expr(
        f"(weight_before + weight) * 100 >= weight_total * {percent:d}"
    )
    return F.min(when(meets_threshold, col(value_col)))
