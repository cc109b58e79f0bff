"""Helpers for small tables. All collects and broadcasts go through this module, which enforces size limits."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = Mapping[str, str]

MAX_SMALL_ROWS = 100_000
LIMIT_CONFIG_PREFIX = "spark.labourlake.max"


def to_ddl(schema: Schema) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation, which needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_small(
    df: DataFrame, label: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect a small DataFrame that is needed to build a query plan, such as a layout or a model.

    Raise ValueError if it has more than `max_rows` rows. The session can override this limit with
    `spark.labourlake.max.<label>`, where spaces in `label` become underscores.
    """
    config_key = f"{LIMIT_CONFIG_PREFIX}.{label.replace(' ', '_')}"
    max_rows = int(df.sparkSession.conf.get(config_key, str(max_rows)))
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {label}, but there are more. Raise {config_key} to allow them."
        )
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Return a broadcast copy of `df` if it has at most `max_rows` rows, otherwise `df` itself for a shuffle join."""
    max_rows = int(
        df.sparkSession.conf.get(f"{LIMIT_CONFIG_PREFIX}.broadcast_rows", str(max_rows))
    )
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a wide `df` to `keys_df` without shuffling it. Return all rows if the keys cannot be broadcast."""
    distinct_keys_df = keys_df.distinct()
    lookup_df = broadcast_if_small(distinct_keys_df)
    return (
        df
        if lookup_df is distinct_keys_df
        else df.join(lookup_df, keys_df.columns, "left_semi")
    )
