"""Archive discovery from the publisher's index pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    lpad,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
)

from labourlake.functions.file_names import (
    DICTIONARY_PATTERN,
    archive_pattern,
    parse_archive_period,
    revision_sort_key,
)
from labourlake.functions.periods import Period
from labourlake.variables import FILE_KEY

DICTIONARY_FOLDER = "docs"


def extract_archive_links(pages: DataFrame) -> DataFrame:
    """Extract archive links and their `position` on the page, keeping those whose year matches the page's folder."""
    file_names = regexp_extract_all("html", lit(f'href="({archive_pattern()})"'), 1)
    return (
        pages.select(
            "feed_id",
            "folder",
            "url",
            posexplode(file_names).alias("position", "source_file"),
        )
        .withColumns(parse_archive_period("source_file"))
        .filter(col("folder") == lpad("year", 4, "0"))
        .select(
            *FILE_KEY,
            "position",
            "source_file",
            concat("url", "source_file").alias("url"),
        )
    )


def _selected_link_agg(pick: str) -> Column:
    """Return an aggregate that selects a file's 'first' link, or the first link to its 'latest' revision."""
    link = struct("position", "url", "source_file")
    if pick == "first":
        return F.min(link)
    if pick == "latest":
        return max_by(
            link, struct(revision_sort_key("source_file"), -col("position"), "url")
        )
    raise ValueError(f"Pick the 'first' or the 'latest' link, not {pick!r}.")


def select_links(pages: DataFrame, pick: str = "first") -> DataFrame:
    """Select the `source_file` and `url` to load for each listed file."""
    links = (
        extract_archive_links(pages)
        .groupBy(*FILE_KEY)
        .agg(_selected_link_agg(pick).alias("link"))
    )
    return links.select(*FILE_KEY, "link.source_file", "link.url")


def extract_dictionary_links(pages: DataFrame) -> DataFrame:
    """Extract each feed's `dictionary_url` from its documentation page, or null if no data dictionary is linked."""
    file_name = nullif(
        regexp_extract("html", f'href="({DICTIONARY_PATTERN})"', 1), lit("")
    )
    return (
        pages.filter(col("folder") == DICTIONARY_FOLDER)
        .groupBy("feed_id")
        .agg(F.min(concat("url", file_name)).alias("dictionary_url"))
    )


def resolve_links(pages: DataFrame) -> DataFrame:
    """Return each listed file's first link, number of distinct file names, latest revision and dictionary URL."""
    files = (
        extract_archive_links(pages)
        .groupBy(*FILE_KEY)
        .agg(
            _selected_link_agg("first").alias("first"),
            count_distinct("source_file").alias("candidates"),
            _selected_link_agg("latest")["source_file"].alias("latest_file"),
        )
    )
    return files.join(extract_dictionary_links(pages), "feed_id", "left").select(
        *FILE_KEY,
        "first.source_file",
        "first.url",
        "candidates",
        "latest_file",
        "dictionary_url",
    )


def build_file_requests(feeds: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the Cartesian product of the distinct feeds in `feeds` and `periods`."""
    periods_sql = ", ".join(f"({year:d}, {quarter:d})" for year, quarter in periods)
    explode_expr = (
        f"inline(CAST(array({periods_sql}) AS ARRAY<STRUCT<year: INT, quarter: INT>>))"
    )
    return feeds.select("feed_id").distinct().selectExpr("feed_id", explode_expr)


def find_missing_files(
    pages: DataFrame, archives: DataFrame, lines: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return the requested files that are not `listed`, not `downloaded` or not `loaded`."""
    downloads = archives.select("url", col("content").isNotNull().alias("downloaded"))
    listed = (
        select_links(pages)
        .join(downloads, "url", "left")
        .withColumn("listed", lit(True))
    )
    loaded = lines.select(*FILE_KEY).distinct().withColumn("loaded", lit(True))
    feeds = (
        pages.select("feed_id")
        .union(archives.select("feed_id"))
        .union(lines.select("feed_id"))
    )
    return (
        build_file_requests(feeds, periods)
        .join(listed, FILE_KEY, "left")
        .join(loaded, FILE_KEY, "left")
        .select(*FILE_KEY, "listed", "downloaded", "loaded")
        .fillna(False)
        .filter("NOT (listed AND downloaded AND loaded)")
    )
