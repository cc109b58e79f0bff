"""Helpers for aggregating by several variables in one scan, treating null as a separate group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

OVERALL = "all"


def unpivot_codes(
    df: DataFrame,
    variables: Sequence[str],
    id_cols: Sequence[str],
    variable_col: str = "variable",
) -> DataFrame:
    """Unpivot `variables` to long format with the columns `id_cols`, `variable_col` and `code`.

    The variable OVERALL has a null code in every row, so grouping by it gives the grand total.
    """
    codes = [
        lit(None).cast("int").alias(OVERALL) if v == OVERALL else v for v in variables
    ]
    return df.unpivot(list(id_cols), codes, variable_col, "code")


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot `measures` to `id_cols`, `variable` and `value` (cast to `dtype`), dropping null values."""
    values = [expr(f"CAST({name} AS {dtype})").alias(name) for name in measures]
    return df.unpivot(list(id_cols), values, "variable", "value").filter(
        "value IS NOT NULL"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"right_{key}" for key in join_keys}
    conditions = [expr(f"{key} <=> {alias}") for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def rank_variables(by: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return a 1-based `rank` in descending order of `by`, breaking ties by name. Expects one row per variable."""
    window = Window.partitionBy(*partition_cols).orderBy(desc(by), "variable")
    return row_number().over(window).alias("rank")
