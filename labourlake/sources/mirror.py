"""Read a downloaded mirror of the publisher's site, laid out as `<feed>/<folder>/<file>`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, make_valid_utf8, split_part

INDEX_PAGE = "index.html"
MAX_COPIED_BYTES = 256 << 20


def _read_feed_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read the feed files matching `pattern`, parsing `feed_id`, `folder` and `file_name` from each path."""

    def get_path_segment(index_from_end: int) -> Column:
        return split_part("path", lit("/"), lit(-index_from_end))

    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path_columns = {
        "feed_id": get_path_segment(3).try_cast("bigint"),
        "folder": get_path_segment(2),
        "file_name": get_path_segment(1),
    }
    return files_df.withColumns(path_columns).dropna(subset="feed_id")


def read_mirrored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read each folder's index page as a row of the listing pages table."""
    url = left("path", length("path") - len(INDEX_PAGE))
    html = make_valid_utf8(col("content").cast("string"))
    return _read_feed_files(spark, root, INDEX_PAGE).select(
        url.alias("url"), "feed_id", "folder", html.alias("html")
    )


def read_mirrored_archives(
    spark: SparkSession, root: str, max_copied_bytes: int = MAX_COPIED_BYTES
) -> DataFrame:
    """Read each zip file as a row of the archives table, using its modification time as `fetched_at`.

    Files of up to `max_copied_bytes` are stored inline in `content`. Larger files, of any size, are
    referenced by `location` and streamed from there later.
    """
    archives_df = _read_feed_files(spark, root, "*.zip")
    metadata_exprs = ["path url", "feed_id", "file_name", "modificationTime fetched_at"]
    encoded_path = "replace(replace(replace(url_encode(path), '+', '%20'), '%2F', '/'), '%3A', ':')"
    inline_df = archives_df.filter(col("length") <= max_copied_bytes).selectExpr(
        *metadata_exprs, "content"
    )
    external_df = archives_df.filter(col("length") > max_copied_bytes).selectExpr(
        *metadata_exprs,
        f"regexp_replace(replace({encoded_path}, '%40', '@'), '^s3a:', 's3:') location",
    )
    return inline_df.unionByName(external_df, allowMissingColumns=True)
