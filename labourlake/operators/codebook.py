"""Lookups and checks against the codebook, which lists each coded variable's valid codes and labels.

Pass the codebook through `broadcast_if_small` once so that the joins in this module avoid a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
)

from labourlake.functions.periods import period, period_label
from labourlake.functions.weights import ratio, total_weight
from labourlake.operators.grouping import unpivot_codes
from labourlake.sources.small import collect_small
from labourlake.variables import CODED_VARIABLES, FILE_KEY

CODEBOOK_KEY = ["variable", "code"]


def get_valid_codes(codebook: DataFrame) -> dict[str, list[int]]:
    """Return the sorted valid codes for each variable."""
    codes = defaultdict(list)
    for variable, code in sorted(
        collect_small(codebook.select(*CODEBOOK_KEY), "codes")
    ):
        codes[variable].append(code)
    return dict(codes)


def add_labels(
    respondents: DataFrame, codebook: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Add `<variable>_label` for each of `variables`. The label is null if the code is null or not in the codebook."""
    for name in variables:
        labels = codebook.filter(col("variable") == name).selectExpr(
            f"code {name}", f"label {name}_label"
        )
        respondents = respondents.join(labels, name, "left")
    return respondents


def find_orphan_codes(
    respondents: DataFrame,
    codebook: DataFrame,
    variables: Sequence[str] = CODED_VARIABLES,
) -> DataFrame:
    """Find non-null codes missing from the codebook, with their respondent count, feed count and period range."""
    # Use the variable's index in the join key: every value is looked up, and Spark joins on two
    # integers several times faster than on a string.
    names = lit(list(variables))
    valid_codes = codebook.select(
        (array_position(names, col("variable")) - 1).cast("int").alias("number"), "code"
    )
    return (
        respondents.select(
            *FILE_KEY, posexplode(array(*variables)).alias("number", "code")
        )
        .filter("code IS NOT NULL")
        .join(valid_codes, ["number", "code"], "left_anti")
        .groupBy(get(names, "number").alias("variable"), "code")
        .agg(
            count("*").alias("people"),
            count_distinct("feed_id").alias("feeds"),
            period_label(F.min(period())).alias("first_period"),
            period_label(F.max(period())).alias("last_period"),
        )
    )


def compute_code_frequencies(
    respondents: DataFrame,
    codebook: DataFrame,
    variables: Sequence[str] = CODED_VARIABLES,
) -> DataFrame:
    """Compute the respondent count, population and population share of every code in the data or the codebook."""
    observed_codes = (
        unpivot_codes(respondents, variables, ["weight"])
        .groupBy(*CODEBOOK_KEY)
        .agg(count("*").alias("people"), total_weight().alias("weight"))
    )
    valid_codes = codebook.filter(col("variable").isin(*variables)).withColumn(
        "people", lit(0)
    )
    return (
        observed_codes.unionByName(valid_codes, allowMissingColumns=True)
        .groupBy(*CODEBOOK_KEY)
        .agg(
            F.max("label").alias("label"),
            F.sum("people").alias("people"),
            total_weight().alias("weight"),
        )
        .select(
            *CODEBOOK_KEY,
            "label",
            "people",
            col("weight").cast("double").alias("population"),
            ratio("weight", F.sum("weight").over(Window.partitionBy("variable"))).alias(
                "share"
            ),
        )
    )
