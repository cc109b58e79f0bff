"""Manifests: JSON metadata recording the source, line count and checksum of each file's last load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    struct,
    to_json,
    translate,
    when,
)

from labourlake.variables import FILE_KEY

# The keys of a manifest. `linhas` is the line count.
MANIFEST_KEYS = ["source_url", "source_file", "linhas", "sha256", "load_timestamp"]
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# ISO 8601 timestamp. Capture groups: date and time to the minute, optional seconds, and UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def _get_typed_value(key: str, dtype: str) -> Column:
    """Return the manifest value for `key` if its type is exactly `dtype`, else null ("5" is not an integer)."""
    return expr(
        f"IF(schema_of_variant(note.{key}) = '{dtype}', try_cast(note.{key} AS {dtype}), NULL)"
    )


def _parse_timestamp(text: Column) -> Column:
    date_time, seconds, offset = (
        regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    seconds = when(seconds == "", ":00").otherwise(translate(seconds, ",", "."))
    return when(offset != "", concat(date_time, seconds, offset).try_cast("timestamp"))


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each `body` into typed columns. All are null unless it was `parsed` as exactly one JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in an
    # array followed by a sentinel, and accept it only if the sentinel is parsed as the second element.
    sentinel = md5("body")
    wrapped_json = concat(
        lit("["), "body", lit(',{"closing_mark":"'), sentinel, lit('"}]')
    )
    fields = ", ".join(f"{key}: variant" for key in MANIFEST_KEYS)
    parsed_array = from_json(
        wrapped_json,
        f"array<struct<{fields}, closing_mark: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        manifests.withColumn("notes", parsed_array)
        .withColumn(
            "note", when(get("notes", 1)["closing_mark"] == sentinel, get("notes", 0))
        )
        .withColumn("load_timestamp", _get_typed_value("load_timestamp", "STRING"))
        .select(
            *FILE_KEY,
            col("note").isNotNull().alias("parsed"),
            _get_typed_value("source_url", "STRING").alias("source_url"),
            _get_typed_value("source_file", "STRING").alias("source_file"),
            _get_typed_value("linhas", "BIGINT").alias("line_count"),
            _get_typed_value("sha256", "STRING").alias("sha256"),
            _parse_timestamp(col("load_timestamp")).alias("load_timestamp"),
        )
    )


def get_manifest_expectations(manifests: DataFrame) -> DataFrame:
    """Return each file's expected `manifest_lines` and `manifest_sha256`, null where they cannot be parsed."""
    return parse_manifests(manifests).selectExpr(
        *FILE_KEY, "line_count manifest_lines", "sha256 manifest_sha256"
    )


def manifest_columns() -> list[Column]:
    """Return one column per manifest key for an inspected release."""
    values = [
        col("url"),
        col("source_file"),
        col("line_count"),
        col("sha256"),
        col("loaded_at"),
    ]
    return [value.alias(key) for key, value in zip(MANIFEST_KEYS, values, strict=True)]


def build_manifests(releases: DataFrame) -> DataFrame:
    """Build the rows of the manifests table that record the load of `releases`."""
    return releases.select(
        *FILE_KEY,
        to_json(struct(*manifest_columns()), JSON_WRITE_OPTIONS).alias("body"),
    )
