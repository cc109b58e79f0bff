"""Deduplicate runs of lines using a suffix array over line IDs. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labourlake.llm.frames import (
    attach,
    let,
    deduplicate_by_key,
    get_document_texts,
    with_preceding_extreme,
)
from labourlake.llm.scratch import ScratchTables, materialize
from labourlake.llm.suffix_array import (
    with_sparse_rank,
    with_common_prefixes,
    with_sort_keys,
)
from labourlake.llm.text import count_words_with_letters, lines

# Minimum run length to deduplicate. Shorter runs, such as a single "Yes.", repeat by chance.
MIN_CHARS = 50
# A line that meets both the word count and document frequency thresholds is boilerplate rather than
# a chance repeat, so it is deduplicated regardless of length.
PHRASE_WORDS = 4
PHRASE_DOCUMENTS = 20

INTERVAL_KEY = ["interval", "depth"]


def _build_line_sequences(
    texts_df: DataFrame, min_chars: int, scratch: ScratchTables
) -> DataFrame:
    """Encode the corpus as sequences of line IDs.

    Unique lines cannot be part of a repeated run, so they only delimit sequences. Boilerplate lines
    count as `min_chars` characters long.

    `opening` is the number of lines needed to reach `min_chars` from the current position, or null
    if the sequence ends first. `deepest` is the maximum run length, in lines, at which dropping the
    first line would make the run too short. Every longer run is covered by runs between these two
    depths, and the total number of such runs is at most twice the number of lines.
    """
    # Use two independent hashes, because a single 64-bit hash would collide at a trillion lines.
    fingerprint = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    n_chars = length("line") + 1
    is_phrase = (n_chars < min_chars) & (
        count_words_with_letters("line") >= PHRASE_WORDS
    )
    lines_df = scratch.save(
        texts_df.select("doc_id", posexplode(lines("text")).alias("position", "line"))
        .withColumns({**fingerprint, "chars": n_chars, "is_phrase": is_phrase})
        .drop("line")
    )
    repeated_lines_df = (
        lines_df.groupBy(*fingerprint).count().filter("count > 1").drop("count")
    )
    is_boilerplate = (count_distinct("doc_id") >= PHRASE_DOCUMENTS).alias("is_stock")
    boilerplate_df = (
        lines_df.filter("is_phrase")
        .groupBy(*fingerprint)
        .agg(is_boilerplate)
        .filter("is_stock")
    )
    line_ids_df = with_sparse_rank(
        repeated_lines_df.join(boilerplate_df, list(fingerprint), "left"),
        "symbol",
        *fingerprint
    )

    document_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    offset_window = sequence_window.orderBy("offset")
    lookahead_window = offset_window.rangeBetween(0, min_chars - 1)
    return (
        lines_df.join(line_ids_df, list(fingerprint))
        .withColumn("chars", when(col("is_stock"), min_chars).otherwise(col("chars")))
        .withColumn("sequence", col("position") - row_number().over(document_window))
        .withColumn("offset", F.sum("chars").over(document_window) - col("chars"))
        .withColumn(
            "opening",
            when(
                F.sum("chars").over(lookahead_window) >= min_chars,
                count("*").over(lookahead_window),
            ),
        )
        .select(
            "doc_id",
            "position",
            "symbol",
            count("*").over(sequence_window).cast("int").alias("length"),
            (F.max("position").over(sequence_window) - col("position") + 1).alias(
                "remaining"
            ),
            "opening",
            lead("opening").over(offset_window).alias("deepest"),
        )
        .withColumn("deepest", greatest("opening", coalesce("deepest", "remaining")))
    )


def _find_first_occurrences(
    suffix_array_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """For each suffix `key` and depth, return the first occurrence of that prefix and the match length in lines.

    Suffixes that share their first `depth` lines form a longest common prefix (LCP) interval in the
    suffix array. The match length of two suffixes is the minimum `lcp` between them, computed as a
    running minimum in both directions from the first occurrence.
    """
    depths_df = suffix_array_df.withColumn(
        "depth", explode(sequence("opening", "deepest"))
    ).drop("opening", "deepest")
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    intervals_df = scratch.save(
        with_preceding_extreme(
            depths_df, "interval", F.max, interval_start, ["symbol", "depth"], "rank"
        ).withColumn("interval", coalesce(interval_start, "interval"))
    )
    first_occurrence = F.min(struct("doc_id", "position", "rank")).alias("source")
    sources_df = scratch.save(intervals_df.groupBy(*INTERVAL_KEY).agg(first_occurrence))
    relative_rank_cols = {
        "is_after": expr("rank > source.rank"),
        "distance": expr("abs(rank - source.rank)"),
    }
    # Materialize so the window below does not inherit the join's partitioning, which puts an entire
    # interval in one partition.
    relative_ranks_df = scratch.save(
        intervals_df.join(sources_df, INTERVAL_KEY).withColumns(relative_rank_cols)
    )
    match_length = least("between", when(col("is_after"), col("lcp")), "remaining")
    return with_preceding_extreme(
        relative_ranks_df,
        "between",
        F.min,
        col("lcp"),
        [*INTERVAL_KEY, "is_after"],
        "distance",
    ).select(
        "key",
        match_length.alias("n_lines"),
        col("source.doc_id").alias("source_id"),
        col("source.position").alias("source_line"),
    )


def _find_duplicate_occurrences(
    texts_df: DataFrame, min_chars: int, scratch: ScratchTables
) -> DataFrame:
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1.")
    symbols_df = scratch.save(_build_line_sequences(texts_df, min_chars, scratch))
    suffixes_df = with_sort_keys(symbols_df, scratch).filter("opening IS NOT NULL")
    first_occurrence = F.min(
        struct("doc_id", "position", "symbol", "remaining", "opening", "deepest")
    ).alias("earliest")
    suffix_array_df = scratch.save(
        with_sparse_rank(
            suffixes_df.groupBy("key")
            .agg(first_occurrence)
            .select("key", "earliest.*"),
            "rank",
            "key",
        )
    )
    suffix_array_df = scratch.save(
        with_common_prefixes(suffix_array_df, symbols_df, scratch)
    )

    run_end = col("first_line") + col("n_lines")
    sort_cols = ["first_line", desc("n_lines"), "source_id", "source_line"]
    preceding_runs_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        suffixes_df.selectExpr("key", "doc_id", "position AS first_line")
        .join(_find_first_occurrences(suffix_array_df, scratch), "key")
        .filter("doc_id != source_id OR first_line != source_line")
        .withColumn("covered", F.max(run_end).over(preceding_runs_window))
        .filter(run_end > coalesce("covered", lit(0)))
        .drop("key", "covered")
    )


def find_repeated_runs(
    documents_df: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return repeated runs of lines, excluding their first occurrences.

    Output columns: doc_id, first_line, n_lines, source_id, source_line.

    Lines are zero-indexed, matched exactly, and ordered by document ID and line number. The result
    covers exactly the lines in any span of at least `min_chars` characters (including newlines)
    that occurred earlier, in the same document or another. Each run extends for as long as it
    matches its source. Runs may overlap but are never nested; if several cover the same lines, the
    one with the earliest source is returned. See the package docstring for how malformed rows are
    handled.

    A line is exempt from `min_chars` if it has at least PHRASE_WORDS words containing a letter and
    appears in at least PHRASE_DOCUMENTS documents.
    """
    with ScratchTables(documents_df.sparkSession) as scratch:
        return materialize(
            _find_duplicate_occurrences(
                get_document_texts(documents_df), min_chars, scratch
            )
        )


def _lines_outside_runs(runs: Column, all_lines: Column) -> Column:
    """Return the lines not covered by any run. Run starts and ends must both be in ascending order."""
    gap_starts = array_prepend(
        transform(runs, lambda run: run.first_line + run.n_lines), 0
    )
    gap_ends = array_append(runs.first_line, size(all_lines))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(all_lines, start + 1, greatest(end - start, lit(0))),
    )
    return flatten(gaps)


def remove_repeated_runs(
    documents_df: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the lines reported by `find_repeated_runs`, keeping only first occurrences.

    Preserves all input columns and adds `removed_runs` and `n_removed_lines`. Text with no repeated
    runs, including null text, is unchanged. Text made up entirely of repeated runs becomes empty.
    See the package docstring for how other malformed rows are handled.
    """
    documents_df = deduplicate_by_key(documents_df)
    sorted_runs = sort_array(
        collect_list(struct("first_line", "n_lines", "source_id", "source_line"))
    )
    with ScratchTables(documents_df.sparkSession) as scratch:
        duplicates_df = _find_duplicate_occurrences(
            documents_df.select("doc_id", "text"), min_chars, scratch
        )
        document_runs_df = materialize(
            duplicates_df.groupBy("doc_id").agg(sorted_runs.alias("removed_runs"))
        )

    runs = col("removed_runs")
    deduplicated_text = let(
        lines("text"),
        lambda all_lines: array_join(_lines_outside_runs(runs, all_lines), "\n"),
    )
    n_removed = let(
        lines("text"),
        lambda all_lines: size(all_lines) - size(_lines_outside_runs(runs, all_lines)),
    )
    return attach(documents_df, document_runs_df).withColumns(
        {
            "text": when(runs.isNull(), col("text")).otherwise(deduplicated_text),
            "removed_runs": coalesce(runs, array()),
            "n_removed_lines": when(runs.isNull(), 0)
            .otherwise(n_removed)
            .cast("bigint"),
        }
    )
