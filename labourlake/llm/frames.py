"""DataFrame utilities shared by the operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from labourlake.sources.small import Schema, to_ddl

# Groups are split into window partitions of at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 16


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key: the one with the greatest `prefer` values.

    Duplicates are detected from the key column alone, so full rows are not shuffled when all keys are unique.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return rows
    preferred_row = max_by(struct("*"), struct(*prefer)).alias("chosen")
    deduplicated = (
        rows.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(preferred_row)
        .select("chosen.*")
    )
    return rows.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per document, dropping null ids and replacing null text with ""."""
    deduplicated = deduplicate_by_key(documents.select("doc_id", "text"))
    return deduplicated.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def attach(rows: DataFrame, results: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left-join `results`, which must have at most one row per key, onto `rows`, replacing same-named columns.

    Uses a shuffle hash join with the narrow `results` as the build side to avoid sorting the texts.
    """
    result_columns = [name for name in results.columns if name != key]
    return rows.drop(*result_columns).join(results.hint("shuffle_hash"), key, "left")


def bounded_sample(rows: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Sample deterministically by a hash of `key`, returning about `max_rows` rows and never more."""
    row_count = rows.count()
    if row_count <= max_rows:
        return rows
    key_hash = xxhash64(*key)
    return (
        rows.filter(pmod(key_hash, lit(row_count)) < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def create_literal_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as a table of model parameters, embedded in the query plan as a literal."""
    records = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = from_json(lit(records), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_preceding_extreme(
    rows: DataFrame,
    name: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Add column `name`: `agg_fn` (F.min or F.max) of `value` over a group's preceding rows; null for its first row.

    `order_col` must hold integers that are unique within a group. Groups are split into blocks by that column,
    and only one aggregate per block is combined across blocks, so groups can be any size. `rows` is scanned twice.
    """
    with_block = rows.withColumn("block", shiftright(order_col, BLOCK_BITS))
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        with_block.groupBy(*keys, "block")
        .agg(agg_fn(value).alias("carried"))
        .withColumn("carried", agg_fn(col("carried")).over(preceding_blocks))
        .filter("carried IS NOT NULL")
    )
    combine_fn = {F.min: least, F.max: greatest}[agg_fn]
    joined = with_block.join(prefix_aggregates, [*keys, "block"], "left")
    return joined.withColumn(
        name, combine_fn(agg_fn(value).over(preceding_rows), "carried")
    ).drop("block", "carried")
