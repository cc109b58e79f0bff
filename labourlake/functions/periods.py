"""Helpers for (year, quarter) periods and UTC date arithmetic."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    struct,
    trunc,
    unix_micros,
    unix_seconds,
)

Period = tuple[int, int]

SECONDS_PER_DAY = 86_400


def build_periods(years: Iterable[int], quarters: Iterable[int]) -> list[Period]:
    """Return all distinct (year, quarter) combinations in chronological order."""
    return sorted(set(product(years, quarters)))


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a filter predicate for `periods` that supports partition and row group pruning."""
    quarters_by_year = defaultdict(list)
    for year, quarter in periods:
        quarters_by_year[year].append(f"{quarter:d}")
    predicates = [
        f"(year = {year:d} AND quarter IN ({', '.join(quarters)}))"
        for year, quarters in quarters_by_year.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def period() -> Column:
    """Return a row's period as a struct that sorts by year, then quarter."""
    return struct("year", "quarter")


def period_label(value: Column) -> Column:
    """Format a `period()` struct as a label such as 2024Q2."""
    return concat(
        value["year"].cast("string"), lit("Q"), value["quarter"].cast("string")
    )


def quarter_index() -> Column:
    """Return a sequential index in which consecutive quarters differ by 1, even across year boundaries."""
    return col("year").cast("bigint") * 4 + col("quarter")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_day(timestamp_col), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time elapsed between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
