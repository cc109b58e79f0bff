"""Weighted informality rates and related metrics. Null and unlisted codes form their own groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    grouping_id,
    inline,
    log,
    row_number,
    sqrt,
    struct,
    when,
)

from labourlake.functions.periods import quarter_index
from labourlake.functions.weights import (
    informal_weight,
    population,
    informality_rate_aggregates,
    ratio,
    total_weight,
)
from labourlake.operators.grouping import OVERALL, unpivot_codes
from labourlake.sources.small import create_local_df
from labourlake.variables import PERIOD, TARGET

# Cells with fewer workers than these thresholds are suppressed or flagged as unstable, respectively.
MIN_PUBLISHED_WORKERS = 5
MIN_STABLE_WORKERS = 30


def rate_by(workers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `workers`, `population` and `rate` for each combination of `by`."""
    return workers.groupBy(*by).agg(*informality_rate_aggregates())


def _aggregate_cells(workers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact totals per combination of `by`, which can be rolled up into coarser rates."""
    return workers.groupBy(*by).agg(
        count("*").alias("workers"),
        total_weight().alias("weight"),
        informal_weight().alias("informal_weight"),
    )


def _pooled_rate_measures() -> list[Column]:
    """Return the equivalent of `informality_rate_aggregates` for the output of `_aggregate_cells`."""
    return [
        F.sum("workers").alias("workers"),
        population(),
        ratio(F.sum("informal_weight"), total_weight()).alias("rate"),
    ]


def rate_by_each_dimension(workers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the rate overall and by each of `dimensions` separately, in a single scan."""
    cells = _aggregate_cells(
        unpivot_codes(workers, [OVERALL, *dimensions], ["weight", TARGET], "dimension"),
        ["dimension", "code"],
    )
    # A zero-count placeholder ensures the overall row exists even when `workers` is empty.
    placeholder = create_local_df(
        workers.sparkSession,
        {"dimension": "string", "workers": "bigint"},
        [(OVERALL, 0)],
    )
    return (
        cells.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("dimension", "code")
        .agg(*_pooled_rate_measures())
    )


def rate_crosstab(workers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the rate for every subset of `dimensions`. `level` is a bitmask of the rolled-up dimensions."""
    cube = _aggregate_cells(workers, dimensions).cube(*dimensions)
    return cube.agg(
        grouping_id().cast("int").alias("level"), *_pooled_rate_measures()
    ).select("level", *dimensions, "workers", "population", "rate")


def rate_trend(workers: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Compute the rate per series and period, with its QoQ and YoY changes (null if the earlier period is missing)."""
    window = Window.partitionBy(*series_cols).orderBy(quarter_index())

    def change(quarters: int) -> Column:
        return col("rate") - F.max("rate").over(
            window.rangeBetween(-quarters, -quarters)
        )

    return rate_by(workers, [*series_cols, *PERIOD]).withColumns(
        {"quarter_change": change(1), "year_change": change(4)}
    )


def suppress_small_cells(workers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute rates that are safe to publish. Each cell has a `flag`, and 'suppressed' cells have null metrics."""
    is_publishable = col("workers") >= MIN_PUBLISHED_WORKERS
    flag = (
        when(~is_publishable, "suppressed")
        .when(col("workers") < MIN_STABLE_WORKERS, "unstable")
        .otherwise("ok")
    )
    masked_metrics = [
        when(is_publishable, col(name)).alias(name)
        for name in ("workers", "population", "rate")
    ]
    return rate_by(workers, by).select(*by, flag.alias("flag"), *masked_metrics)


def top_segments(
    workers: DataFrame, group_col: str, segment_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` segments by weighted informal population for each value of `group_col`."""
    group_window = Window.partitionBy(group_col)
    rank_window = group_window.orderBy(
        desc("informal_weight"), *map(asc_nulls_last, segment_cols)
    )
    return (
        _aggregate_cells(workers, [group_col, *segment_cols])
        .filter("informal_weight > 0")
        .select(
            group_col,
            row_number().over(rank_window).alias("rank"),
            *segment_cols,
            "workers",
            col("informal_weight").cast("double").alias("informal_population"),
            ratio("informal_weight", "weight").alias("rate"),
            ratio("informal_weight", F.sum("informal_weight").over(group_window)).alias(
                f"{group_col}_share"
            ),
        )
        .filter(col("rank") <= k)
    )


def standardised_rates(
    workers: DataFrame, group_cols: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compare each group's rate with the rate expected from its mix of `strata` (indirect standardisation)."""
    stratum_window = Window.partitionBy(*strata)
    stratum_rate = ratio(
        F.sum("informal_weight").over(stratum_window),
        F.sum("weight").over(stratum_window),
    )
    return (
        _aggregate_cells(workers.filter("weight > 0"), [*strata, *group_cols])
        .withColumn("expected_weight", stratum_rate * col("weight"))
        .groupBy(*group_cols)
        .agg(
            *_pooled_rate_measures(),
            ratio(F.sum("expected_weight"), total_weight()).alias("expected_rate"),
        )
        .withColumn("excess", col("rate") - col("expected_rate"))
    )


def association_with_target(workers: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the weighted mutual information and Cramer's V between each variable and informality."""
    weighted = workers.filter("weight > 0").withColumn(
        "weight", col("weight").cast("double")
    )
    levels = _aggregate_cells(
        unpivot_codes(weighted, variables, ["weight", TARGET]), ["variable", "code"]
    )
    window = Window.partitionBy("variable")
    grand_total = F.sum("weight").over(window)
    informal = col("informal_weight")
    class_probabilities = [
        struct(
            ratio(class_weight, grand_total).alias("observed"),
            (
                ratio("weight", grand_total)
                * ratio(F.sum(class_weight).over(window), grand_total)
            ).alias("expected"),
        )
        for class_weight in (informal, col("weight") - informal)
    ]
    observed = col("observed")
    expected = col("expected")
    mutual_info_term = when(
        observed > 0, observed * log(ratio(observed, expected))
    ).otherwise(0.0)
    chi_squared_term = when(
        expected > 0, ratio((observed - expected) ** 2, expected)
    ).otherwise(0.0)
    all_variables = create_local_df(
        workers.sparkSession, {"variable": "string"}, zip(variables)
    )
    return (
        levels.select("variable", array(*class_probabilities).alias("classes"))
        .select("variable", inline("classes"))
        .unionByName(all_variables, allowMissingColumns=True)
        .groupBy("variable")
        .agg(
            expr("count(observed) DIV 2").alias("levels"),
            F.sum(mutual_info_term).alias("mutual_information"),
            sqrt(F.sum(chi_squared_term)).alias("cramers_v"),
        )
    )
