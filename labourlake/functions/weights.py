"""Aggregates weighted by the sampling weight, the number of people each row represents.

Weights are summed as decimals so that published figures do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

from labourlake.variables import TARGET, WEIGHT_TYPE

# Data type of summed weights. Re-aggregated sums are cast back to it to avoid precision loss in later arithmetic.
WEIGHT_SUM_TYPE = "decimal(25,8)"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null where the denominator is zero."""
    operands = [
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return try_divide(*[operand.cast("double") for operand in operands])


def clean_weight() -> Column:
    """Return the sampling weight with null and negative values replaced by 0."""
    return expr(f"greatest(weight, CAST(0 AS {WEIGHT_TYPE}))")


def total_weight(condition: Column | None = None) -> Column:
    """Return the exact sum of a group's weights, optionally filtered by `condition`; 0 if no rows match."""
    weight = clean_weight() if condition is None else when(condition, clean_weight())
    return coalesce(F.sum(weight), lit(0))


def informal_weight() -> Column:
    """Return the exact sum of weights for a group's informal workers."""
    return total_weight(col(TARGET) == 1)


def population() -> Column:
    """Return a group's weighted population estimate."""
    return total_weight().cast("double").alias("population")


def informality_rate_aggregates() -> list[Column]:
    """Return the aggregates `workers`, `population` and `rate` (the weighted share of informal workers)."""
    return [
        count("*").alias("workers"),
        population(),
        ratio(informal_weight(), total_weight()).alias("rate"),
    ]
