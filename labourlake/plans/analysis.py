"""Exploratory analysis of informal employment. Workers are read from a lake's `source` or a Gold table directory.

The sample is not self-weighting, so rates and distributions use the sampling weight unless noted
otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from labourlake.functions.weights import informality_rate_aggregates
from labourlake.inputs import RESPONDENTS, read_layouts, read_workers
from labourlake.operators import distributions, rates
from labourlake.operators.curation import extract_workers
from labourlake.operators.decoding import Layouts
from labourlake.operators.sampling_errors import compute_replicate_standard_errors
from labourlake.sources.lake import Lake
from labourlake.variables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    INCOMES,
    MEASURES,
    NUMERIC_FEATURES,
    PERIOD,
    PROTECTED,
    REPLICATE_WEIGHTS,
    TARGET,
)

REPORT_DIMENSIONS = (
    "sex",
    "race",
    "region",
    "education",
    "sector",
    "occupation",
    "firm_size",
    "tenure",
    "household_role",
)
INCOME_PERCENTILES = (10, 50, 90, 99)
BIN_WIDTHS = {"age": 5, "weekly_hours": 5, "income_usual": 500}


def describe_gold(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Summarise every Gold variable with exact, unweighted statistics. Counts are zero if the table is missing."""
    return distributions.describe(
        read_workers(spark, data_dir, source), MEASURES, [*CATEGORICAL_FEATURES, TARGET]
    )


def describe_table(
    spark: SparkSession, data_dir: str, table: str = "respondents"
) -> DataFrame:
    """Compute exact summary statistics for every column of a lake table, as stored."""
    return distributions.describe_columns(Lake(spark, data_dir).read(table))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures of every feed's respondents in one pass, unweighted, with approximate quartiles."""
    return distributions.describe_approx(
        Lake(spark, data_dir).respondents.read(), MEASURES, ["feed_id"]
    )


def weighted_describe(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Compute each measure's weighted mean, standard deviation and exact quartiles, per state and overall."""
    workers = read_workers(spark, data_dir, source)
    return distributions.describe_weighted(
        workers, [*NUMERIC_FEATURES, *INCOMES], "state"
    )


def weighted_histograms(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Compute weighted histograms of age, hours and income for formal and informal workers."""
    return distributions.compute_histograms(
        read_workers(spark, data_dir, source), BIN_WIDTHS
    )


def income_gap(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("sex", "race", "region"),
    source: str = RESPONDENTS,
) -> DataFrame:
    """Compare the mean incomes of formal and informal workers, overall and by group."""
    return distributions.compute_income_gaps(
        read_workers(spark, data_dir, source), INCOMES, dimensions
    )


def informality_by_income_decile(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Compute the informality rate by income decile for each quarter."""
    return distributions.rate_by_decile(
        read_workers(spark, data_dir, source), "income_usual", PERIOD
    )


def approx_weighted_income_quantiles(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Estimate income percentiles of formal and informal workers for every state and quarter."""
    workers = read_workers(spark, data_dir, source)
    group_cols = [*PERIOD, "state", TARGET]
    return distributions.approx_weighted_quantiles(
        workers, "income_usual", group_cols, INCOME_PERCENTILES
    )


def informality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = REPORT_DIMENSIONS,
    source: str = RESPONDENTS,
) -> DataFrame:
    """Write the informality rate overall and by each of `dimensions`, with the codebook's labels."""
    labels = (
        Lake(spark, data_dir).codebook.read().withColumnRenamed("variable", "dimension")
    )
    report = (
        rates.rate_by_each_dimension(read_workers(spark, data_dir, source), dimensions)
        .join(labels, ["dimension", "code"], "left")
        .select("dimension", "code", "label", "workers", "population", "rate")
    )
    return Lake.for_output(spark, output_dir).publish("informality_report", report)


def informality_by_sex_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the informality rate by sex and race directly from Bronze records."""
    lake = Lake(spark, data_dir)
    workers = extract_workers(
        lake.bronze.read(), read_layouts(lake), [*PROTECTED, "weight"]
    )
    return workers.groupBy(*PROTECTED).agg(
        *informality_rate_aggregates(), avg(TARGET).alias("unweighted_rate")
    )


def rate_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of each quarter's rate, overall and by sex and race, from Bronze records."""
    lake = Lake(spark, data_dir)
    layouts = Layouts.from_table(lake.layouts.read(), REPLICATE_WEIGHTS)
    weights = layouts.weights(["weight", *REPLICATE_WEIGHTS]).alias("weights")
    return compute_replicate_standard_errors(
        extract_workers(lake.bronze.read(), layouts, PROTECTED, weights), PROTECTED
    )


def informality_crosstab(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("household_role", "sex", "race"),
    source: str = RESPONDENTS,
) -> DataFrame:
    """Cross-tabulate the informality rate by `dimensions`, including all subtotals."""
    return rates.rate_crosstab(read_workers(spark, data_dir, source), dimensions)


def informality_trend(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Compute each state's quarterly informality rate, with quarter-over-quarter and year-over-year changes."""
    return rates.rate_trend(read_workers(spark, data_dir, source), ["state"])


def publishable_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RESPONDENTS,
) -> DataFrame:
    """Write rates by quarter, state, sex and race for release.

    Small cells are suppressed, and totals are omitted so that suppressed values cannot be derived.
    """
    release = rates.suppress_small_cells(
        read_workers(spark, data_dir, source), [*PERIOD, "state", *PROTECTED]
    )
    return Lake.for_output(spark, output_dir).publish("publishable_rates", release)


def top_informal_segments(
    spark: SparkSession, data_dir: str, k: int = 5, source: str = RESPONDENTS
) -> DataFrame:
    """Find each state's top `k` combinations of sector, occupation and firm size by number of informal workers."""
    return rates.top_segments(
        read_workers(spark, data_dir, source),
        "state",
        ["sector", "occupation", "firm_size"],
        k,
    )


def feature_association(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Measure the strength of each feature's association with informality, without fitting a model."""
    return rates.association_with_target(
        read_workers(spark, data_dir, source), FEATURES
    )


def adjusted_group_gaps(
    spark: SparkSession,
    data_dir: str,
    strata: Sequence[str] = ("education", "sector", "region"),
    source: str = RESPONDENTS,
) -> DataFrame:
    """Compare the observed informality rate by sex and race with the rate expected from each group's `strata` mix."""
    return rates.standardised_rates(
        read_workers(spark, data_dir, source), PROTECTED, strata
    )
