"""The publisher's file names, such as MICRO_022024.zip or its revision MICRO_022024_20260324.zip."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)

PREFIX_CONFIG_KEY = "spark.labourlake.filePrefix"
DEFAULT_PREFIX = "MICRO"

# File name pattern of a feed's data dictionary.
DICTIONARY_PATTERN = r'Dicionario_e_input[^"]*\.zip'


def get_file_prefix() -> str:
    """Return the source file name prefix configured in the active Spark session."""
    return SparkSession.active().conf.get(PREFIX_CONFIG_KEY, DEFAULT_PREFIX)


def archive_pattern() -> str:
    """Return the archive name regex. Groups 1 to 3 capture the quarter, year and optional revision number."""
    return re.escape(get_file_prefix()) + r"_0([1-4])([0-9]{4})(?:_([0-9]+))?\.zip"


def _extract_archive_group(name: str, group: int) -> Column:
    return nullif(regexp_extract(name, rf"\A{archive_pattern()}\z", group), lit(""))


def parse_archive_period(name: str) -> dict[str, Column]:
    """Extract `year` and `quarter` from a file name column; null unless the whole name matches the pattern."""
    return {
        "year": _extract_archive_group(name, 2).cast("int"),
        "quarter": _extract_archive_group(name, 1).cast("int"),
    }


def revision_sort_key(name: str) -> Column:
    """Return a sort key that orders revision numbers of any length numerically. Unrevised archives sort first."""
    digits = regexp_replace(_extract_archive_group(name, 3), "^0+", "")
    return struct(
        coalesce(length(digits), lit(-1)).alias("size"), digits.alias("digits")
    )
