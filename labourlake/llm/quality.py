"""Quality rules for within-document repetition and per-host boilerplate. Uses only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from labourlake.llm.frames import attach, let, deduplicate_by_key
from labourlake.llm.scratch import ScratchTables, materialize
from labourlake.llm.text import count_words_with_letters, lines, null_to_empty, words

SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for flagging low-quality text, boilerplate lines and documents with too little text left."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # Remove a line that appears in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    # Short lines repeat by chance, so they must also appear in more than this fraction of the host's documents.
    max_line_share: float = 0.002
    # A document with lines removed must retain this many characters, and this fraction of its original length.
    min_chars_left: int = 30
    min_share_left: float = 0.25
    # A line is short if its normalised form has fewer characters than this (about four words).
    long_line_chars: int = 20
    # A short line with at least this many words is a phrase. A phrase that appears in more than
    # `max_phrase_documents` documents is removed regardless of `max_line_share`.
    phrase_words: int = 4
    max_phrase_documents: int = 20


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram of REPEAT_WINDOW words that occurs more than once in the text.

    A hash check short-circuits texts with no repeats; only the rest have their n-grams sorted and compared.
    """
    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)

    def count_distinct_ngrams(hashes: Column) -> Column:
        ngram_hashes = transform(
            starts,
            lambda pos: xxhash64(*[hashes[pos + i] for i in range(REPEAT_WINDOW)]),
        )
        return size(array_distinct(ngram_hashes))

    def build_ngram(pos: Column) -> Column:
        return struct(
            array_join(F.slice(all_words, pos + 1, REPEAT_WINDOW), " ").alias("text"),
            pos.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        repeated = F.filter(
            ngrams,
            lambda x, i: x.text.isin(get(ngrams, i - 1).text, get(ngrams, i + 1).text),
        )
        positions = transform(
            repeated, lambda x: sequence(x.at, x.at + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    n_ngrams = size(all_words) - REPEAT_WINDOW + 1
    return (
        when(n_ngrams < 2, 0)
        .when(
            let(
                transform(all_words, lambda word: xxhash64(word)), count_distinct_ngrams
            )
            == n_ngrams,
            0,
        )
        .otherwise(let(sort_array(transform(starts, build_ngram)), count_covered_words))
    )


def text_measures(text: Column | str) -> Column:
    """Return a struct of the MEASURES, all 0 for null text.

    The fields count words, characters in words, SYMBOLS, non-blank lines that duplicate an
    earlier line, and words in repeated n-grams (including first occurrences).
    """
    text = null_to_empty(text)
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(r"\S"))

    def compute_measures(all_words: Column) -> Column:
        values = [
            size(all_words),
            length(array_join(all_words, "")),
            octet_length(text) - octet_length(regexp_replace(text, SYMBOLS, "")),
            let(non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(all_words),
        ]
        return struct(
            *[value.cast("bigint").alias(name) for name, value in zip(MEASURES, values)]
        )

    return let(words(text), compute_measures)


def _normalise_line(line: Column) -> Column:
    """Lowercase a line and strip whitespace, punctuation and digits, which vary between copies of boilerplate.

    A line without letters, such as a row of numbers, would have nothing left to compare, so only loses its whitespace.
    """
    letters = regexp_replace(replace(lower(line), lit(" ")), r"[\x00-@\[-`{-\x7F]+", "")
    return when(line.rlike(r"\p{L}"), letters).otherwise(
        regexp_replace(line, r"\s+", "")
    )


def _find_boilerplate(
    documents: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line numbers and their total character count for each document that has any."""
    host_hash = xxhash64(host_col).alias("host")
    line_hash = xxhash64("compared").alias("line")
    max_doc_frequency = (
        when(length("compared") >= limits.long_line_chars, limits.max_line_documents)
        .when(
            count_words_with_letters("col") >= limits.phrase_words,
            limits.max_phrase_documents,
        )
        .alias("ceiling")
    )
    with ScratchTables(documents.sparkSession) as scratch:
        hashed_lines = scratch.save(
            documents.select("doc_id", host_hash, posexplode(lines("text")))
            .filter(col("col").rlike(r"\S"))
            .withColumn("compared", _normalise_line(col("col")))
            .select(
                "doc_id",
                "host",
                "pos",
                line_hash,
                max_doc_frequency,
                length("col").alias("chars"),
            )
        )
        host_doc_counts = scratch.save(
            documents.groupBy(host_hash).agg(count("*").alias("host_documents"))
        )
        frequent_lines = scratch.save(
            hashed_lines.groupBy("host", "line")
            .agg(
                count_distinct("doc_id").alias("documents"),
                F.min("ceiling").alias("ceiling"),
            )
            .filter(col("documents") > limits.max_line_documents)
            .join(host_doc_counts, "host")
            .filter(
                col("documents")
                > least("ceiling", limits.max_line_share * col("host_documents"))
            )
        )
        line_numbers = sort_array(collect_list("pos")).alias("removed_lines")
        boilerplate = hashed_lines.join(frequent_lines, ["host", "line"], "left_semi")
        return materialize(
            boilerplate.groupBy("doc_id").agg(
                line_numbers, F.sum(col("chars") + 1).alias("removed_chars")
            )
        )


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines and add quality measures and flags to each document.

    All input columns are preserved. Adds the MEASURES and `given_chars`, computed on the original text;
    `base_failed`, if the text is too short or too repetitive; `removed_lines` (zero-based) and
    `removed_chars`; `depleted`, if removal leaves too little text; and `kept`, if neither flag is set.

    A line counts once per document, and blank lines are retained. Documents with a null `host_col` are
    grouped as one host. Null text stays null and fails. See the package docstring for how other invalid
    and duplicate rows are handled.
    """
    documents = deduplicate_by_key(documents, prefer=("text", host_col))
    boilerplate = _find_boilerplate(documents, host_col, limits)

    # Compute the measures before the join, so that a query selecting only the flags does not shuffle the text.
    with_measures = documents.withColumn("n_words", text_measures("text")).withColumns(
        {name: col("n_words")[name] for name in MEASURES}
        | {"given_chars": length(null_to_empty("text"))}
    )
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    min_remaining_chars = greatest(
        lit(limits.min_chars_left), limits.min_share_left * col("given_chars")
    )

    def drop_boilerplate(all_lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(all_lines) - 1), "removed_lines"
        )
        return array_join(transform(line_numbers, lambda i: all_lines[i]), "\n")

    output_cols = {
        "text": when(col("removed_lines").isNull(), col("text")).otherwise(
            let(lines("text"), drop_boilerplate)
        ),
        "removed_lines": coalesce("removed_lines", array()),
        "removed_chars": coalesce("removed_chars", lit(0)),
        "base_failed": (col("n_words") < limits.min_words) | too_repetitive,
        "depleted": coalesce(
            col("given_chars") - col("removed_chars") < min_remaining_chars, lit(False)
        ),
    }
    with_flags = attach(with_measures, boilerplate).withColumns(output_cols)
    return with_flags.withColumn("kept", expr("NOT (base_failed OR depleted)"))
