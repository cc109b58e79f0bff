"""Distributed suffix array and longest common prefix (LCP) construction over integer sequences.

The input has one row per symbol: `doc_id`, `position`, `symbol`, the `length` of its sequence and
the number of symbols `remaining` from it to the end of that sequence. A sequence occupies
consecutive positions, and a document may contain several sequences.

Identical suffixes share one suffix array entry. To limit skew, repeated values are aggregated before
sorting and joined back with plain equi-joins, so adaptive query execution can split the hot keys.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zip_with,
)

from labourlake.llm.frames import with_preceding_extreme
from labourlake.llm.scratch import ScratchTables

END_SENTINEL = -1


def with_sparse_rank(df: DataFrame, rank_col: str, *order_cols: str) -> DataFrame:
    """Add an increasing, non-consecutive rank using a single range-partitioned sort.

    Rows must be unique on `order_cols`. A retried task sorts the same range, so it assigns the same ranks.
    """
    return df.orderBy(*order_cols).withColumn(rank_col, monotonically_increasing_id())


def with_sort_keys(symbols: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add a `key` column: a short array that sorts in the same order as the suffix starting at each symbol.

    Uses prefix doubling. Once `rank` orders the prefixes of length `span`, pairing it with the rank
    `span` positions ahead orders prefixes twice as long. Each iteration appends that second rank to
    the key, so its elements cover 1, 1, 2, 4, 8... symbols. A sequence is excluded from further
    iterations as soon as the span covers it.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    active = symbols.withColumns({"rank": col("symbol"), "key": array("symbol")})
    finished = []
    span = 1
    while True:
        has_next = col("remaining") > span
        next_rank = when(has_next, lead("rank", span).over(doc_window)).otherwise(
            END_SENTINEL
        )
        extended_key = when(has_next, array_append("key", col("following"))).otherwise(
            col("key")
        )
        paired = scratch.save(
            active.withColumn("following", next_rank).withColumn("key", extended_key)
        )
        span *= 2
        finished.append(paired.filter(col("length") <= span))
        if span >= max_length:
            return reduce(DataFrame.union, finished).drop("rank", "following")
        unfinished = paired.filter(col("length") > span)
        ranks = with_sparse_rank(
            unfinished.select("rank", "following").distinct(),
            "doubled",
            "rank",
            "following",
        )
        active = unfinished.join(ranks, ["rank", "following"]).selectExpr(
            *symbols.columns, "doubled AS rank", "key"
        )


def with_common_prefixes(
    suffixes: DataFrame, symbols: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add an `lcp` column: the length of the prefix each suffix shares with the previous one in sort order.

    `suffixes` has one row of `with_sort_keys` per distinct key, numbered by `rank`. The keys of adjacent
    suffixes bound the LCP to within a factor of two, and the symbols between the bounds are compared.
    Overlapping matches between the same two documents at the same offset share an end position, so
    only the last pair is compared. This keeps the cost of a long repeat linear rather than quadratic.
    """
    suffix = struct("rank", "doc_id", "position", "remaining", "key")
    key_lcp = (
        array_position(
            zip_with("key", "before.key", lambda a, b: a.eqNullSafe(b)), False
        )
        - 1
    )
    offset = col("position") - col("before.position")
    alignment_window = Window.partitionBy(
        "doc_id", col("before.doc_id"), offset
    ).orderBy(desc("position"))
    overlaps_next = lag("position").over(alignment_window) <= col("position") + col(
        "certain"
    )
    adjacent_pairs = scratch.save(
        with_preceding_extreme(suffixes, "before", F.max, suffix, ["symbol"], "rank")
        .filter("before IS NOT NULL")
        .withColumn("certain", F.pow(lit(2), key_lcp - 1).cast("int"))
        .withColumn(
            "possible", least(2 * col("certain") - 1, "remaining", "before.remaining")
        )
        .withColumn("before", struct("before.doc_id", "before.position"))
        .select("rank", "doc_id", "position", "before", "certain", "possible")
        .withColumn("is_last", ~coalesce(overlaps_next, lit(False)))
    )

    symbol_lookup = symbols.select("doc_id", "position", "symbol")
    mismatches = (
        adjacent_pairs.filter("is_last AND possible > certain")
        .withColumn("step", explode(sequence("certain", col("possible") - 1)))
        .selectExpr(
            "rank",
            "step",
            "doc_id",
            "position + step AS position",
            "before.doc_id AS other_id",
            "before.position + step AS other_position",
        )
        .join(symbol_lookup, ["doc_id", "position"])
        .join(
            symbol_lookup.toDF("other_id", "other_position", "other_symbol"),
            ["other_id", "other_position"],
        )
        .filter("symbol != other_symbol")
        .groupBy("rank")
        .agg(F.min("step").alias("mismatch"))
    )

    match_end = when(col("is_last"), col("position") + coalesce("mismatch", "possible"))
    shared_end = last(match_end, ignorenulls=True).over(alignment_window)
    lcps = adjacent_pairs.join(mismatches, "rank", "left").select(
        "rank", (shared_end - col("position")).alias("lcp")
    )
    return suffixes.join(lcps, "rank", "left").fillna({"lcp": 0})
