"""Transformations from Bronze lines to Silver respondents, and from respondents to Gold workers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, min_by, sha2, struct, when

from labourlake.functions.labour import (
    informal,
    informal_proxy,
    is_worker,
    region,
    nullify_special_codes,
)
from labourlake.operators.codebook import add_labels
from labourlake.operators.decoding import Layouts, parse_fields
from labourlake.sources import schemas
from labourlake.variables import (
    FILE_KEY,
    LABELLED_VARIABLES,
    LINE_KEY,
    PERSON_VARIABLES,
    PROXY_TARGET,
    RECORD_KEY,
    SPECIAL_CODES,
    TARGET,
)


def record_id() -> Column:
    """Return a record's ID within its file. Records have no natural key, so the ID is a hash of the raw bytes."""
    return sha2("raw", 256).alias("record_id")


def standardise(respondents: DataFrame) -> DataFrame:
    """Replace "not declared" codes with null and add the region."""
    return respondents.withColumns({**nullify_special_codes(), "region": region()})


def validate_lines(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Validate and deduplicate Bronze lines, returning one row per distinct record or rejected line.

    A rejected line has a `reason`, 'no_layout' or 'bad_length', and keeps its `raw` bytes. A valid
    record has its parsed variables, their unparsed strings in `fields`, and its lowest line number.
    `bronze_rows` counts the source rows of each output row. Hashing and field extraction happen
    before the shuffle, so only a small part of each record is shuffled.
    """
    excess_bytes = col("excess_bytes")
    reason = when(excess_bytes.isNull(), "no_layout").when(
        excess_bytes != 0, "bad_length"
    )
    is_rejected = col("reason").isNotNull()
    rejected_raw = when(is_rejected, col("raw")).alias("raw")
    content = struct(
        "line_no", "source_file", rejected_raw, array(*PERSON_VARIABLES).alias("fields")
    )
    field_exprs = [
        f"get(content.fields, {index}) AS {name}"
        for index, name in enumerate(PERSON_VARIABLES)
    ]
    deduplicated = (
        layouts.cut(
            layouts.attach(lines).withColumn("reason", reason), PERSON_VARIABLES
        )
        .select(record_id(), *LINE_KEY, "reason", content.alias("content"))
        .groupBy("record_id", *FILE_KEY, "reason", when(is_rejected, col("line_no")))
        .agg(
            min_by("content", "line_no").alias("content"),
            count("*").alias("bronze_rows"),
        )
        .selectExpr(*RECORD_KEY, "reason", "bronze_rows", "content.*", *field_exprs)
    )
    return parse_fields(deduplicated, PERSON_VARIABLES)


def to_respondents(validated: DataFrame) -> DataFrame:
    """Return the standardised valid records from `validate_lines`, including non-workers."""
    return standardise(validated.filter("reason IS NULL"))


def to_silver(validated: DataFrame, codebook: DataFrame) -> DataFrame:
    """Build Silver rows by adding codebook labels to the output of `to_respondents`."""
    return add_labels(
        to_respondents(validated), codebook, LABELLED_VARIABLES
    ).selectExpr(*schemas.SILVER)


def to_quarantine(validated: DataFrame) -> DataFrame:
    """Return the lines rejected by `validate_lines`."""
    return validated.filter("reason IS NOT NULL").select(*schemas.QUARANTINE)


def to_gold(respondents: DataFrame, *passthrough: str) -> DataFrame:
    """Filter typed respondents or Silver rows to workers, with feature, target, lineage and `passthrough` columns."""
    missing_ids = {"respondent_id", "record_id"} - set(respondents.columns)
    new_columns = {name: lit(None).cast(schemas.GOLD[name]) for name in missing_ids}
    new_columns |= {TARGET: informal(), PROXY_TARGET: informal_proxy()}
    return (
        standardise(respondents.filter(is_worker()))
        .withColumns(new_columns)
        .selectExpr(*schemas.GOLD, *passthrough)
    )


def extract_workers(
    lines: DataFrame, layouts: Layouts, variables: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return each file's distinct workers with `variables`, the target and `extra_columns`.

    Only the required fields are decoded.
    """
    required_fields = list(
        dict.fromkeys([*variables, "employment", "job_category", "registered"])
    )
    special_codes = {
        name: codes for name, codes in SPECIAL_CODES.items() if name in variables
    }
    return (
        parse_fields(
            layouts.cut(layouts.full_length(lines), required_fields), required_fields
        )
        .filter(is_worker())
        .withColumns(
            {
                **nullify_special_codes(special_codes),
                TARGET: informal(),
                "record_id": record_id(),
            }
        )
        .select(*RECORD_KEY, *variables, TARGET, *extra_columns)
        .distinct()
    )
