"""Estimate the sampling error of a rate from each record's replicate weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, posexplode, sqrt, when

from labourlake.functions.weights import informal_weight, ratio, total_weight
from labourlake.variables import PERIOD, TARGET

# Standard errors below this threshold are floating-point noise and are reported as zero.
MIN_STANDARD_ERROR = 1e-9


def compute_replicate_standard_errors(
    workers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each period's informality rate and its standard error, overall and by `group_cols`.

    The `weights` array holds the sampling weight followed by the replicate weights. Each replicate with a
    positive total weight yields a rate, and the standard error is their spread around the full-sample rate.
    """
    keys = [*PERIOD, "scope", *group_cols]
    replicate_keys = [*PERIOD, "replicate"]
    totals = (
        workers.select(
            *PERIOD,
            *group_cols,
            TARGET,
            posexplode("weights").alias("replicate", "weight")
        )
        .groupBy(*replicate_keys, *group_cols)
        .agg(
            count("*").alias("workers"),
            informal_weight().alias("part"),
            total_weight().alias("total"),
        )
    )
    rates = totals.groupingSets(
        [[*replicate_keys, *group_cols], replicate_keys], *replicate_keys, *group_cols
    ).agg(
        when(grouping_id() == 0, "group").otherwise("all").alias("scope"),
        F.sum("workers").alias("workers"),
        ratio(F.sum("part"), F.sum("total")).alias("own_rate"),
    )
    # Each window partition holds only one row per element of `weights`.
    full_sample_rate = F.max(when(col("replicate") == 0, col("own_rate"))).over(
        Window.partitionBy(*keys)
    )
    std_error = sqrt(
        ratio(F.sum((col("own_rate") - col("rate")) ** 2), count("own_rate") - 1)
    )
    return (
        rates.withColumn("rate", full_sample_rate)
        .filter("replicate > 0")
        .groupBy(*keys, "workers", "rate")
        .agg(
            count("own_rate").cast("int").alias("replicates"),
            when(std_error < MIN_STANDARD_ERROR, 0.0)
            .otherwise(std_error)
            .alias("std_error"),
        )
    )
