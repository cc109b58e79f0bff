"""Measure the impact of republished files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from labourlake.functions.weights import informal_weight, ratio, total_weight
from labourlake.operators.curation import record_id, extract_workers
from labourlake.operators.decoding import Layouts
from labourlake.variables import FILE_KEY, PERIOD, RECORD_KEY


def diff_lines(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Count the distinct lines `kept`, `removed` and `added` per file. Only hashes are shuffled."""
    old_hashes = old_lines.select(*FILE_KEY, record_id(), lit(False).alias("is_new"))
    new_hashes = new_lines.select(*FILE_KEY, record_id(), lit(True).alias("is_new"))
    return (
        old_hashes.union(new_hashes)
        .groupBy(*RECORD_KEY)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy(*FILE_KEY)
        .agg(
            count_if(col("in_old") & col("in_new")).alias("kept"),
            count_if(~col("in_new")).alias("removed"),
            count_if(~col("in_old")).alias("added"),
        )
    )


def compute_rate_impact(
    old_lines: DataFrame, new_lines: DataFrame, replaced: DataFrame, layouts: Layouts
) -> DataFrame:
    """Compute each period's informality rate before and after `new_lines` overwrite the `replaced` files."""

    def aggregate_by_file(lines: DataFrame) -> DataFrame:
        return (
            extract_workers(lines, layouts, ["weight"])
            .groupBy(*FILE_KEY)
            .agg(
                count("*").alias("workers"),
                total_weight().alias("total"),
                informal_weight().alias("part"),
            )
        )

    old_totals = (
        aggregate_by_file(old_lines)
        .join(replaced.select(*FILE_KEY, lit(False).alias("after")), FILE_KEY, "left")
        .withColumns({"before": lit(True), "after": col("after").isNull()})
    )
    new_totals = aggregate_by_file(new_lines).withColumns(
        {"before": lit(False), "after": lit(True)}
    )

    def sum_if(column: str, flag_column: str) -> Column:
        return coalesce(F.sum(when(col(flag_column), col(column))), lit(0))

    flags = ["before", "after"]
    return (
        old_totals.unionByName(new_totals)
        .groupBy(*PERIOD)
        .agg(
            *[sum_if("workers", flag).alias(f"workers_{flag}") for flag in flags],
            *[
                ratio(sum_if("part", flag), sum_if("total", flag)).alias(f"rate_{flag}")
                for flag in flags
            ],
        )
        .withColumn("rate_change", col("rate_after") - col("rate_before"))
    )
