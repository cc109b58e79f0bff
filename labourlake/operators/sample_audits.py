"""Sample audits: disclosure risk, code drift, sampling weights and group balance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    when,
)

from labourlake.functions.periods import quarter_index
from labourlake.functions.weights import population, ratio, total_weight
from labourlake.operators.grouping import unpivot_codes
from labourlake.variables import CODED_VARIABLES, PERIOD, PROXY_TARGET, TARGET

# 2^14 registers give a standard error of 0.8% in 16 kB per sketch.
HLL_LG_CONFIG_K = 14
# Outside the 32-bit integer range, so it cannot collide with a real code.
NULL_SENTINEL = 1 << 40


def find_small_cells(
    respondents: DataFrame, attributes: Sequence[str], k: int
) -> DataFrame:
    """Return the combinations of `attributes` shared by fewer than `k` respondents (k-anonymity violations)."""
    return (
        respondents.groupBy(*attributes)
        .agg(count("*").alias("people"), population())
        .filter(col("people") < k)
    )


def estimate_distinct_profiles(
    workers: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the number of distinct value combinations in each column set, by period and overall.

    The overall estimate merges the per-period HyperLogLog sketches, so `workers` is scanned only once.
    """

    def hll_sketch(columns: Sequence[str]) -> Column:
        # Spark's hash functions skip nulls, so (null, 1) and (1, null) would collide without a sentinel.
        hash_args = ", ".join(f"coalesce({name}, {NULL_SENTINEL})" for name in columns)
        return hll_sketch_agg(expr(f"xxhash64({hash_args})"), HLL_LG_CONFIG_K)

    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        workers.groupBy(*PERIOD)
        .agg(
            count("*").alias("workers"),
            *[hll_sketch(columns).alias(name) for name, columns in column_sets.items()],
        )
        .unpivot([*PERIOD, "workers"], list(column_sets), "column_set", "sketch")
        .groupingSets([["column_set", *PERIOD], ["column_set"]], "column_set", *PERIOD)
        .agg(
            F.sum("workers").alias("workers"),
            least(estimate, F.sum("workers")).alias("profiles"),
        )
        .withColumn("distinct_share", ratio("profiles", "workers"))
    )


def measure_drift(
    respondents: DataFrame, variables: Sequence[str] = CODED_VARIABLES
) -> DataFrame:
    """Compute the total variation distance between each variable's code distributions in consecutive quarters."""
    period_size = F.sum("count").over(Window.partitionBy("variable", *PERIOD))
    shares = (
        unpivot_codes(respondents, variables, PERIOD)
        .groupBy("variable", "code", *PERIOD)
        .count()
        .withColumns({"number": quarter_index(), "share": col("count") / period_size})
    )
    # Emit each share twice: as the current value for its own quarter and as the baseline for the next.
    stack_expr = (
        "stack(2, number, year, quarter, share, 0D, number + 1, NULL, NULL, 0D, share)"
    )
    current_share = col("now")
    previous_share = col("before")
    has_code = col("code").isNotNull()
    return (
        shares.selectExpr(
            "variable", "code", f"{stack_expr} AS (number, year, quarter, now, before)"
        )
        .groupBy("variable", "number", "code")
        .agg(*[F.max(name).alias(name) for name in (*PERIOD, "now", "before")])
        .groupBy("variable", "number")
        .agg(
            *[F.max(name).alias(name) for name in PERIOD],
            least(F.sum(F.abs(current_share - previous_share)) / 2, lit(1.0)).alias(
                "distance"
            ),
            count_if(has_code & (previous_share == 0)).alias("new_codes"),
            count_if(has_code & (current_share == 0)).alias("lost_codes"),
            F.max(when(has_code, 0.0).otherwise(current_share)).alias("null_share"),
            (least(F.max(current_share), F.max(previous_share)) > 0).alias("has_both"),
        )
        .filter("has_both")
        .drop("number", "has_both")
    )


def audit_weights(respondents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report each group's invalid weight count, total and range of valid weights, and Kish's effective sample size."""
    valid_weight = when(col("weight") > 0, col("weight").cast("double"))
    effective_size = ratio(
        total_weight().cast("double") ** 2, F.sum(valid_weight * valid_weight)
    )
    valid_count = count(valid_weight)
    return respondents.groupBy(*by).agg(
        count("*").alias("people"),
        (count("*") - valid_count).alias("unusable"),
        population(),
        F.min(valid_weight).alias("min_weight"),
        F.max(valid_weight).alias("max_weight"),
        # Cap at the valid count: with equal weights, floating-point error could push the result just above it.
        when(valid_count > 0, least(effective_size, valid_count)).alias(
            "effective_size"
        ),
    )


def compare_with_proxy(workers: DataFrame) -> DataFrame:
    """Cross-tabulate the informality label against the social-security proxy for each job category."""
    crosstab = workers.groupBy(
        "job_category", TARGET, col(PROXY_TARGET).alias("proxy")
    ).agg(count("*").alias("workers"), population(), total_weight().alias("weight"))
    # The unpartitioned window is safe: at most 60 rows (10 categories x 2 classes x 3 proxy values).
    share = ratio("weight", F.sum("weight").over(Window.partitionBy()))
    return crosstab.withColumns(
        {"share": share, "agrees": col("proxy") == col(TARGET)}
    ).drop("weight")


def measure_balance(workers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compare each group's share of the sample with its share of the population."""
    dimension_window = Window.partitionBy("dimension")
    return (
        unpivot_codes(workers, dimensions, ["weight"], "dimension")
        .groupBy("dimension", "code")
        .agg(count("*").alias("workers"), population(), total_weight().alias("weight"))
        .withColumn(
            "sample_share", ratio("workers", F.sum("workers").over(dimension_window))
        )
        .withColumn(
            "weighted_share", ratio("weight", F.sum("weight").over(dimension_window))
        )
        .withColumn("representation", ratio("sample_share", "weighted_share"))
        .drop("weight")
    )
