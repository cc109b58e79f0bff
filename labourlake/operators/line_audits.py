"""Bronze audits: completeness, uniqueness and layout conformance of raw lines.

Each audit projects a line to its hash or fields before deduplicating, so only the checksum
shuffles all raw bytes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from labourlake.functions.labour import EXCLUSION_REASONS, exclusion_reason
from labourlake.functions.weights import ratio
from labourlake.operators.curation import record_id
from labourlake.operators.decoding import (
    FIELD_STATES,
    FIELD_TYPES,
    RECORD_PERIOD_FIELDS,
    Layouts,
    field_state,
    parse_field,
    is_unreadable,
    parse_fields,
    matches_any_code,
)
from labourlake.operators.grouping import unpivot_codes
from labourlake.operators.manifests import get_manifest_expectations
from labourlake.sources.text_files import compute_text_checksums
from labourlake.variables import (
    CODED_VARIABLES,
    FILE_KEY,
    LINE_KEY,
    PERIOD,
    PERSON_VARIABLES,
    RECORD_KEY,
)

SHIFTS = (-2, -1, 0, 1, 2)


def count_lines(lines: DataFrame) -> DataFrame:
    """Count distinct lines per file, reading only the key columns."""
    return lines.groupBy(*FILE_KEY).agg(count_distinct("line_no").alias("line_count"))


def get_first_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` distinct lines of each file by line number."""

    def limit_per_file(df: DataFrame) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so a large file shuffles only a few rows.
        position = row_number().over(Window.partitionBy(*FILE_KEY).orderBy("line_no"))
        return (
            df.distinct()
            .withColumn("position", position)
            .filter(col("position") <= limit)
            .drop("position")
        )

    # Find the highest line number needed from the key columns, so the scan can skip most raw bytes.
    (max_line_no,) = (
        limit_per_file(lines.select(*LINE_KEY)).agg(F.max("line_no")).first()
    )
    return limit_per_file(lines.filter(col("line_no") <= max_line_no))


def _count_record_occurrences(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the Bronze `rows` and distinct `lines` of each distinct record."""
    return records.groupBy(*RECORD_KEY, *extra_keys).agg(
        F.count("*").alias("rows"), count_distinct("line_no").alias("lines")
    )


def count_duplicates_by_file(lines: DataFrame) -> DataFrame:
    """Count, per file, the `repeated_rows` from replayed loads and the `duplicate_records` in the source."""
    return (
        _count_record_occurrences(lines.select(*LINE_KEY, record_id()))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(col("rows") - col("lines")).alias("repeated_rows"),
            F.sum(col("lines") - 1).alias("duplicate_records"),
        )
    )


def count_duplicates_by_period(lines: DataFrame) -> DataFrame:
    """Sum `count_duplicates_by_file` across feeds, adding the duplicate rate and the number of affected files."""
    duplicate_count = col("repeated_rows") + col("duplicate_records")
    return (
        count_duplicates_by_file(lines)
        .groupBy(*PERIOD)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("total_rows", "repeated_rows", "duplicate_records")
            ],
            ratio(F.sum(duplicate_count), F.sum("total_rows")).alias("duplicate_rate"),
            count_if(duplicate_count > 0).alias("affected_files"),
        )
    )


def reconcile_row_counts(
    lines: DataFrame, manifests: DataFrame, layouts: Layouts
) -> DataFrame:
    """Reconcile each file by counting every Bronze row under the first rule that drops it, or under `gold_rows`.

    `unexplained` is the manifest line count minus the number of distinct lines in Bronze.
    """
    outcome = when(
        col("excess_bytes") == 0, coalesce(exclusion_reason(), lit("gold_rows"))
    )
    filter_fields = ["employment", "job_category"]
    decoded = parse_fields(
        layouts.cut(layouts.attach(lines), filter_fields), filter_fields
    )
    records = _count_record_occurrences(
        decoded.select(*LINE_KEY, record_id(), outcome.alias("fate")), "fate"
    )
    in_silver = col("fate").isNotNull()
    counts = {
        "bronze_rows": F.sum("rows"),
        "repeated_rows": F.sum(col("rows") - col("lines")),
        "bad_length": F.sum(when(~in_silver, col("lines"))),
        "duplicate_records": F.sum(when(in_silver, col("lines") - 1)),
        "silver_rows": count_if(in_silver),
        **{
            name: count_if(col("fate") == name)
            for name in (*EXCLUSION_REASONS, "gold_rows")
        },
    }
    return (
        records.groupBy(*FILE_KEY)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .join(get_manifest_expectations(manifests), FILE_KEY, "full")
        .select(*FILE_KEY, "manifest_lines", *counts)
        .fillna(0, list(counts))
        .withColumn(
            "unexplained", expr("manifest_lines - (bronze_rows - repeated_rows)")
        )
    )


def check_against_manifests(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each file's Bronze line count and checksum with its manifest and report the result as `verdict`."""
    expected = get_manifest_expectations(manifests).withColumn(
        "has_manifest", lit(True)
    )
    # The source file may not have had a trailing newline.
    checksum = "IF(unterminated_sha256 = manifest_sha256, unterminated_sha256, sha256) actual_sha256"
    compared = expected.join(compute_text_checksums(lines), FILE_KEY, "full")
    compared = compared.selectExpr(
        *expected.columns, "line_count actual_lines", checksum
    )
    verdict = (
        when(col("actual_lines").isNull(), "missing_file")
        .when(col("has_manifest").isNull(), "no_manifest")
        .when(
            col("manifest_lines").isNull() | col("manifest_sha256").isNull(),
            "bad_manifest",
        )
        .when(col("manifest_lines") != col("actual_lines"), "count_differs")
        .when(col("manifest_sha256") != col("actual_sha256"), "checksum_differs")
        .otherwise("ok")
    )
    return compared.withColumn("verdict", verdict).drop("has_manifest")


def check_records(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Count, per file, the lines with the wrong length, an unparseable field or a mismatched period."""
    excess_bytes = col("excess_bytes")
    period_mismatches = [
        ~parse_field(field).eqNullSafe(col(name))
        for field, name in RECORD_PERIOD_FIELDS.items()
    ]
    checks = {
        "short_lines": excess_bytes < 0,
        "long_lines": excess_bytes > 0,
        "unreadable_lines": (excess_bytes == 0)
        & reduce(or_, map(is_unreadable, FIELD_TYPES)),
        "wrong_period_lines": (excess_bytes == 0) & reduce(or_, period_mismatches),
    }
    has_layout = col("record_length").isNotNull()
    return (
        layouts.cut_distinct(lines, list(FIELD_TYPES))
        .withColumns(checks)
        .groupBy(*FILE_KEY, "record_length")
        .agg(
            F.count("*").alias("line_count"),
            *[when(has_layout, count_if(name)).alias(name) for name in checks],
        )
        .select(
            *FILE_KEY,
            "line_count",
            "record_length",
            *checks,
            greatest(*checks).eqNullSafe(0).alias("conforms"),
        )
    )


def find_column_shifts(
    lines: DataFrame,
    layouts: Layouts,
    valid_codes: Mapping[str, Sequence[int]],
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Find, per file, the shift of all field positions that maximises the number of valid codes.

    `shifts` must include 0. Ties go to the shift nearest 0, then to the negative one.
    """
    matches = [
        matches_any_code(name, valid_codes.get(name, [])) for name in CODED_VARIABLES
    ]
    candidates = layouts.full_length(lines).withColumn(
        "shift", explode(lit(list(shifts)))
    )
    match_counts = (
        layouts.cut(candidates, CODED_VARIABLES, "shift")
        .select(*LINE_KEY, "shift", reduce(add, matches).alias("hits"))
        .distinct()
        .groupBy(*FILE_KEY, "shift")
        .agg(F.count("*").alias("line_count"), F.sum("hits").alias("hits"))
    )
    return (
        match_counts.groupBy(*FILE_KEY, "line_count")
        .agg(
            F.max(when(col("shift") == 0, col("hits"))).alias("hits_unshifted"),
            min_by("shift", struct(-col("hits"), F.abs("shift"), "shift")).alias(
                "best_shift"
            ),
            F.max("hits").alias("hits_best"),
        )
        .withColumn("shifted", col("best_shift") != 0)
    )


def count_null_causes(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Count the distinct lines in each of FIELD_STATES, per period and person variable."""
    fields = layouts.cut_distinct(lines, PERSON_VARIABLES)
    states = fields.withColumns({name: field_state(name) for name in PERSON_VARIABLES})
    counts = [
        count_if(col("code") == index).alias(state)
        for index, state in enumerate(FIELD_STATES)
    ]
    return (
        unpivot_codes(states, PERSON_VARIABLES, PERIOD)
        .groupBy(*PERIOD, "variable")
        .agg(F.count("*").alias("line_count"), *counts)
    )
