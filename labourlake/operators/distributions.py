"""Descriptive statistics, unweighted and weighted.

Exact quantiles are computed from running totals over the distinct values, so a group's values are
never collected into a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    extract,
    floor,
    grouping,
    hour,
    lit,
    log,
    min_by,
    minute,
    nanvl,
    sqrt,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from labourlake.functions.weights import (
    WEIGHT_SUM_TYPE,
    informal_weight,
    population,
    ratio,
    total_weight,
)
from labourlake.operators.grouping import OVERALL, unpivot_codes, unpivot_measures
from labourlake.operators.quantiles import (
    weighted_quantile,
    interpolated_quantile,
    add_running_totals,
)
from labourlake.sources.small import create_local_df
from labourlake.variables import TARGET

QUARTILES = (25, 50, 75)
# The relative rank error of approx_percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# Ratio of each income bucket's upper bound to its lower bound.
BUCKET_GROWTH = 1.01


def _sum_squared_deviations(weight_col: str) -> Column:
    """Return the aggregate sum(weight * (value - mean)^2). Requires group totals of `weight_col` and `moment`."""
    deviation = col("value") - ratio("moment_total", f"{weight_col}_total")
    # Return exactly 0 when all values are equal, regardless of floating-point error in the mean.
    return when(
        F.min("value") < F.max("value"), F.sum(col(weight_col) * deviation**2)
    ).otherwise(0.0)


def describe_numeric(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and interpolated quartiles of each non-empty measure."""
    value_counts = (
        unpivot_measures(df, measures, [], "double")
        .groupBy("variable", "value")
        .agg(count("*").alias("n"), F.sum("value").alias("moment"))
    )
    return (
        add_running_totals(value_counts, ["variable"], "value", "n", "moment")
        .groupBy("variable")
        .agg(
            F.sum("n").alias("n"),
            ratio(F.sum("moment"), F.sum("n")).alias("mean"),
            sqrt(ratio(_sum_squared_deviations("n"), F.sum("n") - 1)).alias("stddev"),
            F.min("value").alias("minimum"),
            *[
                interpolated_quantile(percent / 100).alias(f"p{percent}")
                for percent in QUARTILES
            ],
            F.max("value").alias("maximum"),
        )
    )


def describe_categorical(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the count, distinct count and mode (lowest code on ties) of each non-empty coded variable."""
    counts = (
        unpivot_codes(df, variables, [])
        .filter("code IS NOT NULL")
        .groupBy("variable", "code")
        .count()
    )
    return counts.groupBy("variable").agg(
        F.sum("count").alias("n"),
        count("*").alias("distinct_codes"),
        min_by("code", struct(-col("count"), "code")).alias("top_code"),
        F.max("count").alias("top_count"),
    )


def describe(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return one row of unweighted statistics per variable, including variables with no values."""
    variable_kinds = [(name, "numeric") for name in numeric] + [
        (name, "categorical") for name in categorical
    ]
    # Use an all-null placeholder column when either list is empty. It yields no rows but preserves the schema.
    df = df.withColumn("_nulls", lit(None).cast("string"))
    stats = describe_numeric(df, numeric or ["_nulls"]).unionByName(
        describe_categorical(df, categorical or ["_nulls"]), allowMissingColumns=True
    )
    default_count = when(col("kind") == "categorical", 0)
    return (
        create_local_df(
            df.sparkSession, {"variable": "string", "kind": "string"}, variable_kinds
        )
        .join(stats, "variable", "left")
        .withColumns(
            {
                "n": coalesce("n", lit(0)),
                "distinct_codes": coalesce("distinct_codes", default_count),
            }
        )
    )


def _ntz_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds. Spark's timestamp difference would apply the session's DST."""
    hours = unix_date(timestamp.cast("date")) * 24.0 + hour(timestamp)
    return (hours * 60 + minute(timestamp)) * 60 + extract(
        lit("SECOND"), timestamp
    ).cast("double")


def describe_columns(df: DataFrame) -> DataFrame:
    """Run `describe` on a DataFrame with any schema, classifying its columns by data type.

    Numbers (with NaN treated as null), dates and timestamps are numeric. Dates and timestamps are
    converted to epoch seconds, assuming UTC if they have no time zone. Strings and booleans are
    categorical, with their values as codes. Other columns are skipped.
    """
    # Use positional aliases so the original column names cannot cause parsing errors or collisions.
    fields = {f"column_{index}": field for index, field in enumerate(df.schema)}
    numeric, categorical = {}, {}
    for alias, field in fields.items():
        if isinstance(field.dataType, NumericType | TimestampType):
            numeric[alias] = nanvl(col(alias).cast("double"), lit(None))
        elif isinstance(field.dataType, TimestampNTZType | DateType):
            numeric[alias] = _ntz_to_epoch_seconds(col(alias).cast("timestamp_ntz"))
        elif isinstance(field.dataType, StringType | BooleanType):
            categorical[alias] = col(alias).cast("string")
    stats = describe(
        df.toDF(*fields).withColumns(numeric | categorical),
        list(numeric),
        list(categorical),
    )
    return stats.replace(
        {alias: field.name for alias, field in fields.items()}, subset=["variable"]
    )


def describe_approx(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min, max and mean, and approximate quartiles, per group and non-empty measure."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in QUARTILES)
    profiles = [
        expr(
            f"struct(count({name}) n, min({name}) minimum, max({name}) maximum, avg({name}) mean,"
            f" approx_percentile({name}, array({quantiles_sql}), {SKETCH_ACCURACY}) quartiles)"
        ).alias(name)
        for name in measures
    ]
    quartiles = [
        col("quartiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(QUARTILES)
    ]
    return (
        df.selectExpr(*by, *[f"CAST({name} AS DOUBLE) {name}" for name in measures])
        .groupBy(*by)
        .agg(*profiles)
        .unpivot(list(by), list(measures), "variable", "profile")
        .select(*by, "variable", "profile.*")
        .filter("n > 0")
        .select(*by, "variable", "n", "minimum", "maximum", "mean", *quartiles)
    )


def describe_weighted(
    workers: DataFrame, measures: Sequence[str], by: str
) -> DataFrame:
    """Compute the weighted mean, stddev and exact quartiles of each measure, per value of `by` and overall."""
    keys = ["variable", "scope", by]
    value_totals = (
        unpivot_measures(
            workers.filter("weight > 0"), measures, [by, "weight"], "bigint"
        )
        .groupBy("variable", by, "value")
        .agg(count("*").alias("workers"), F.sum("weight").alias("weight"))
        .groupingSets(
            [["variable", "value", by], ["variable", "value"]], "variable", "value", by
        )
        .agg(
            when(grouping(by) == 1, OVERALL).otherwise(by).alias("scope"),
            F.sum("workers").alias("workers"),
            F.sum("weight").cast(WEIGHT_SUM_TYPE).alias("weight"),
        )
        .withColumn("moment", col("weight").cast("double") * col("value"))
    )
    return (
        add_running_totals(value_totals, keys, "value", "weight", "moment")
        .groupBy(*keys)
        .agg(
            F.sum("workers").alias("workers"),
            population(),
            ratio(F.sum("moment"), total_weight()).alias("mean"),
            sqrt(ratio(_sum_squared_deviations("weight"), total_weight())).alias(
                "stddev"
            ),
            *[weighted_quantile(percent).alias(f"p{percent}") for percent in QUARTILES],
        )
    )


def approx_weighted_quantiles(
    workers: DataFrame, measure: str, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate the weighted quantiles of a positive measure with at most 0.5% relative error.

    Values are binned into logarithmic buckets, and the bucket containing each quantile is found exactly.
    The full bigint range spans fewer than 4,400 buckets, which bounds the window partition size.
    """
    bucket = floor(log(measure) / math.log(BUCKET_GROWTH)).alias("bucket")
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy("bucket")

    def sum_weight(window: WindowSpec) -> Column:
        return F.sum("weight").over(window).cast(WEIGHT_SUM_TYPE)

    return (
        workers.filter(f"{measure} > 0 AND weight > 0")
        .groupBy(*by, bucket)
        .agg(
            count("*").alias("workers"),
            F.sum("weight").alias("weight"),
            (F.min(measure) / 2 + F.max(measure) / 2).alias("value"),
        )
        .withColumns(
            {
                "weight_total": sum_weight(group_window),
                "weight_before": sum_weight(running_window) - col("weight"),
            }
        )
        .groupBy(*by)
        .agg(
            F.sum("workers").alias("workers"),
            population(),
            *[
                weighted_quantile(percent).alias(f"p{percent}")
                for percent in percentiles
            ],
        )
    )


def rate_by_decile(workers: DataFrame, income_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the informality rate per group and weighted income decile. Equal incomes share a decile."""
    income_totals = (
        workers.filter(f"{income_col} IS NOT NULL AND weight > 0")
        .groupBy(*by, income_col)
        .agg(
            count("*").alias("workers"),
            total_weight().alias("weight"),
            informal_weight().alias("part"),
        )
    )
    decile = expr("CAST(1 + (10 * weight_before) DIV weight_total AS INT)").alias(
        "decile"
    )
    return (
        add_running_totals(income_totals, by, income_col, "weight")
        .groupBy(*by, decile)
        .agg(
            F.min(income_col).alias("min_income"),
            F.max(income_col).alias("max_income"),
            ratio(
                F.sum(col("weight").cast("double") * col(income_col)), total_weight()
            ).alias("mean_income"),
            F.sum("workers").alias("workers"),
            population(),
            ratio(F.sum("part"), total_weight()).alias("rate"),
        )
    )


def compute_histograms(workers: DataFrame, bin_widths: Mapping[str, int]) -> DataFrame:
    """Compute a weighted histogram of each measure, separately for formal and informal workers."""
    bin_starts = [
        f"{name} - pmod({name}, {width:d}L) AS {name}"
        for name, width in bin_widths.items()
    ]
    binned = unpivot_measures(
        workers.selectExpr("weight", TARGET, *bin_starts),
        list(bin_widths),
        ["weight", TARGET],
        "bigint",
    )
    return (
        binned.groupBy("variable", TARGET, col("value").alias("bin_start"))
        .agg(count("*").alias("workers"), population(), total_weight().alias("weight"))
        .withColumn(
            "share",
            ratio(
                "weight", F.sum("weight").over(Window.partitionBy("variable", TARGET))
            ),
        )
        .drop("weight")
    )


def compute_income_gaps(
    workers: DataFrame, income_cols: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compare the weighted mean incomes of formal and informal workers, overall and by each of `dimensions`."""
    weighted = workers.filter("weight > 0").withColumn(
        "weight", col("weight").cast("double")
    )
    incomes = unpivot_measures(
        weighted, income_cols, [*dimensions, "weight", TARGET], "double"
    )
    class_conditions = {"formal": col(TARGET) == 0, "informal": col(TARGET) == 1}

    def weighted_mean(condition: Column) -> Column:
        weight = when(condition, col("weight"))
        return ratio(F.sum(weight * col("value")), F.sum(weight))

    return (
        unpivot_codes(
            incomes,
            [OVERALL, *dimensions],
            ["variable", "value", "weight", TARGET],
            "dimension",
        )
        .groupBy(col("variable").alias("income"), "dimension", "code")
        .agg(
            *[
                count_if(condition).alias(f"{name}_workers")
                for name, condition in class_conditions.items()
            ],
            *[
                weighted_mean(condition).alias(f"{name}_mean")
                for name, condition in class_conditions.items()
            ],
        )
        .withColumn("gap", col("formal_mean") - col("informal_mean"))
        .withColumn("ratio", ratio("informal_mean", "formal_mean"))
    )
