"""Read-only data quality checks on the raw files and the sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labourlake.inputs import RESPONDENTS, read_codebook, read_layouts, read_workers
from labourlake.operators import line_audits, sample_audits
from labourlake.operators.codebook import (
    compute_code_frequencies,
    find_orphan_codes,
    get_valid_codes,
)
from labourlake.operators.curation import standardise
from labourlake.operators.decoding import FIELD_TYPES, parse_fields
from labourlake.sources.lake import Lake
from labourlake.variables import FEATURES, LINE_KEY, PERIOD

# Quasi-identifiers: attributes that a third party could know about a respondent.
IDENTIFYING_ATTRIBUTES = (*PERIOD, "state", "urban_rural", "sex", "race", "age")
DEMOGRAPHIC_PROFILE = ["state", "sex", "race", "age"]
PROFILES = {
    "demographic": DEMOGRAPHIC_PROFILE,
    "household": [
        *DEMOGRAPHIC_PROFILE,
        "urban_rural",
        "household_role",
        "household_size",
    ],
    "features": FEATURES,
}


def decode_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every distinct Bronze line for inspection, without validating its length or codes."""
    lake = Lake(spark, data_dir)
    columns = list(FIELD_TYPES)
    fields = read_layouts(lake).cut_distinct(lake.bronze.read(), columns)
    return parse_fields(fields, columns).selectExpr(*LINE_KEY, *columns)


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each Bronze file's line count and checksum to find corrupt, incomplete and missing files."""
    lake = Lake(spark, data_dir)
    return line_audits.check_against_manifests(
        lake.bronze.read(), lake.manifests.read()
    )


def record_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records that have the wrong length, an unparseable field or a mismatched period."""
    lake = Lake(spark, data_dir)
    return line_audits.check_records(lake.bronze.read(), read_layouts(lake))


def detect_column_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files whose records have the correct length but match the codebook better when shifted by 1-2 bytes."""
    lake = Lake(spark, data_dir)
    valid_codes = get_valid_codes(lake.codebook.read())
    return line_audits.find_column_shifts(
        lake.bronze.read(), read_layouts(lake), valid_codes
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that decode to null, by period, variable and cause."""
    lake = Lake(spark, data_dir)
    return line_audits.count_null_causes(lake.bronze.read(), read_layouts(lake))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each period's duplicates, distinguishing replayed loads from duplicate records in the source."""
    return line_audits.count_duplicates_by_period(Lake(spark, data_dir).bronze.read())


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the respondents table that are missing from the codebook."""
    lake = Lake(spark, data_dir)
    return find_orphan_codes(lake.respondents.read(), read_codebook(lake))


def codebook_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labelled frequencies for every coded variable as published, including unused valid codes."""
    lake = Lake(spark, data_dir)
    return compute_code_frequencies(lake.respondents.read(), read_codebook(lake))


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect methodology or coding changes by comparing each variable's distribution with the previous quarter's."""
    return sample_audits.measure_drift(Lake(spark, data_dir).respondents.read())


def weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sampling weights of each state and quarter."""
    return sample_audits.audit_weights(
        Lake(spark, data_dir).respondents.read(), [*PERIOD, "state"]
    )


def small_cells(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = IDENTIFYING_ATTRIBUTES,
    k: int = 5,
) -> DataFrame:
    """Flag attribute combinations with fewer than `k` respondents, which pose a re-identification risk."""
    return sample_audits.find_small_cells(
        standardise(Lake(spark, data_dir).respondents.read()), attributes, k
    )


def approx_distinct_profiles(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Screen Gold for re-identification risk: the closer `distinct_share` is to 1, the more profiles are unique."""
    return sample_audits.estimate_distinct_profiles(
        read_workers(spark, data_dir, source), PROFILES
    )


def proxy_agreement(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> DataFrame:
    """Validate the informality rule against a simpler proxy target: not contributing to social security."""
    return sample_audits.compare_with_proxy(read_workers(spark, data_dir, source))


def group_balance(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("sex", "race", "region"),
    source: str = RESPONDENTS,
) -> DataFrame:
    """Measure which groups of workers the sample over- or under-represents."""
    return sample_audits.measure_balance(
        read_workers(spark, data_dir, source), dimensions
    )
