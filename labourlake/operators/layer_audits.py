"""Silver and Gold audits: data quality rule counts, duplicate counts and record lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from labourlake.functions.labour import EMPLOYED, is_worker
from labourlake.functions.weights import ratio
from labourlake.operators.curation import record_id
from labourlake.operators.decoding import FIELD_STATES, field_state
from labourlake.operators.grouping import unpivot_codes
from labourlake.sources.archives import ExtractedArchives
from labourlake.variables import (
    FEATURES,
    FILE_KEY,
    LINE_KEY,
    PERIOD,
    PERSON_KEY,
    PERSON_VARIABLES,
    RECORD_KEY,
)

LAYERS = ["bronze", "silver", "gold"]


def _unpivot_rule_counts(counts: DataFrame) -> DataFrame:
    """Unpivot per-rule count columns to rows of period, rule, n and a null variable, keeping positive counts."""
    return (
        counts.unpivot(PERIOD, None, "rule", "n")
        .filter("n > 0")
        .withColumn("variable", lit(None).cast("string"))
    )


def count_by_validation_rule(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Count, per period and rule, the `lines` dropped by `validate_lines` and each variable's nulls in the rest."""
    line_counts = (
        lines.select(*LINE_KEY)
        .distinct()
        .groupBy(*PERIOD)
        .agg(count("*").alias("lines"))
    )
    counts = validated.groupBy(*PERIOD).agg(
        F.sum("bronze_rows").alias("rows_in"),
        count_if(col("reason").isNull()).alias("rows_out"),
        count("reason").alias("bad_length"),
    )
    duplicate_exprs = [
        "rows_in - lines AS repeated_rows",
        "lines - bad_length - rows_out AS duplicate_records",
    ]
    rule_counts = counts.join(line_counts, PERIOD).selectExpr(
        *counts.columns, *duplicate_exprs
    )

    raw_fields = {
        name: col("fields")[index] for index, name in enumerate(PERSON_VARIABLES)
    }
    states = validated.filter("reason IS NULL").withColumns(raw_fields)
    states = states.withColumns({name: field_state(name) for name in raw_fields})
    null_counts = (
        unpivot_codes(states, PERSON_VARIABLES, PERIOD)
        .filter(col("code") != FIELD_STATES.index("valid"))
        .groupBy(*PERIOD, lit(FIELD_STATES)[col("code")].alias("rule"), "variable")
        .agg(count("*").alias("n"))
    )
    return _unpivot_rule_counts(rule_counts).unionByName(null_counts)


def count_by_curation_rule(people: DataFrame) -> DataFrame:
    """Count, per period, the `people` retained as workers and those excluded, by the first rule they fail."""
    is_employed = col("employment") == EMPLOYED
    rules = {
        "rows_in": lit(True),
        "rows_out": is_worker(),
        "null_employment": col("employment").isNull(),
        "not_employed": ~is_employed,
        "null_category": is_employed & col("job_category").isNull(),
        "bad_category": is_employed & ~is_worker(),
    }
    return _unpivot_rule_counts(
        people.groupBy(*PERIOD).agg(
            *[count_if(rule).alias(name) for name, rule in rules.items()]
        )
    )


def count_duplicates_by_layer(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count total and duplicate rows per layer for each period present in Bronze.

    `lookalikes` are distinct records in a file that share a weight and features. They are not duplicates.
    """
    totals = [
        F.sum("rows").alias("total_rows"),
        F.sum(col("rows") - col("records")).alias("duplicate_rows"),
    ]

    def count_person_duplicates(people: DataFrame) -> DataFrame:
        grouped = people.groupBy(*FILE_KEY, "weight", *FEATURES)
        person_key = struct(*[name for name in PERSON_KEY if name in people.columns])
        counts = grouped.agg(
            count("*").alias("rows"), count_distinct(person_key).alias("records")
        )
        return counts.groupBy(*PERIOD).agg(
            *totals, F.sum(col("records") - 1).alias("lookalikes")
        )

    records = bronze.groupBy(*FILE_KEY, record_id()).agg(
        count("*").alias("rows"), lit(1).alias("records")
    )
    bronze_counts = records.groupBy(*PERIOD).agg(*totals, lit(None).alias("lookalikes"))
    layer_counts = [
        bronze_counts,
        count_person_duplicates(silver),
        count_person_duplicates(gold),
    ]
    all_counts = reduce(
        DataFrame.union,
        [df.withColumn("layer", lit(name)) for name, df in zip(LAYERS, layer_counts)],
    )
    layer_periods = (
        bronze.select(*PERIOD).distinct().withColumn("layer", explode(lit(LAYERS)))
    )
    return (
        layer_periods.join(all_counts, ["layer", *PERIOD], "left")
        .fillna(0)
        .select(
            "layer",
            *PERIOD,
            "total_rows",
            "duplicate_rows",
            ratio("duplicate_rows", "total_rows").alias("duplicate_rate"),
            (col("duplicate_rows") == 0).alias("meets_goal"),
            when(col("layer") != "bronze", col("lookalikes")).alias("lookalikes"),
        )
    )


def trace_records(
    records: DataFrame, sources: DataFrame, extracted: ExtractedArchives
) -> DataFrame:
    """Look up each record in the archive at its file's `source_url` and report the result as `verdict`.

    Archive lines are reduced to their hashes during extraction.
    """
    valid_urls = extracted.findings.filter("error IS NULL").select("url")
    referenced_urls = valid_urls.join(
        sources.selectExpr("source_url url"), "url", "left_semi"
    )
    lines_by_record = extracted.lines(referenced_urls, ["url"]).groupBy(
        col("url").alias("source_url"), record_id()
    )
    verdict = (
        when(col("source_url").isNull(), "no_source")
        .when(col("url").isNull(), "no_archive")
        .when(col("archive_line_no").isNull(), "not_found")
        .when(col("archive_line_no") != col("line_no"), "moved")
        .otherwise("confirmed")
    )
    return (
        records.join(
            sources.join(valid_urls, col("source_url") == col("url"), "left"),
            FILE_KEY,
            "left",
        )
        .join(
            lines_by_record.agg(F.min("line_no").alias("archive_line_no")),
            ["source_url", "record_id"],
            "left",
        )
        .select(
            *RECORD_KEY,
            "line_no",
            "source_file",
            "source_url",
            "archive_line_no",
            verdict.alias("verdict"),
        )
    )
