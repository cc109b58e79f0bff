"""Score documents with a hidden Markov language model trained on the corpus.

Each text is tokenized into words, with A-Z lowercased, followed by one end token. The most frequent
words and the end token have dedicated symbols. Any other word is emitted as its suffix class, and
its probability within that class comes from its exact count with add-one smoothing. The model
therefore assigns a probability to whole texts, and every corpus word has its own probability.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    right,
    substring,
)

from labourlake.llm.batches import (
    lengths_to_offsets,
    split_words,
    sum_over_partitions,
    sum_segments,
    rebatch_by_text_size,
)
from labourlake.llm.frames import bounded_sample, get_document_texts
from labourlake.llm.hmm import HiddenMarkovModel
from labourlake.llm.scratch import ScratchTables, materialize

SYMBOL_DTYPE = np.dtype("<u2")
SUFFIX_CHARS = 2
N_CLASSES = 512
END = N_CLASSES
MAX_LOOKUP_WORD_BYTES = 64
# Use large slices because much of the work is done once per distinct word in each slice.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    n_states: int = 16
    # Vocabulary size: the number of words with dedicated symbols.
    n_words: int = 8_000
    # Number of Baum-Welch passes over the full training set.
    passes: int = 3
    # Longer texts are split into chunks of this many tokens for training, but never for scoring.
    piece_tokens: int = 512
    # Iteration count and maximum number of sampled chunks for the warm-up before the full passes.
    warm_up_rounds: int = 30
    warm_up_pieces: int = 1_000
    # Maximum number of word counts to broadcast; the rest are joined. Does not affect results.
    max_lookup_words: int = 400_000
    seed: int = 42


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent training words and their counts, plus totals for the full training set."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    class_sizes: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def symbol_shares(self) -> np.ndarray:
        weights = np.concatenate(
            [self.class_sizes, [self.n_texts + 1], self.counts[: self.n_own] + 1]
        )
        return weights / weights.sum()


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
    class_ids = [
        zlib.crc32(suffix.encode()) % N_CLASSES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(class_ids, np.int64)[suffixes.indices.to_numpy()]


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            distinct_words, word_ids, _ = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "n": np.bincount(word_ids, minlength=len(distinct_words)),
                }
            )

    return (
        texts_df.select("text")
        .mapInArrow(count_partition, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _build_lexicon(
    counts_df: DataFrame, n_texts: int, settings: ModelSettings
) -> _Lexicon:
    """Build the lexicon, collecting only bounded data: per-class totals and the words above a frequency cutoff."""
    word_class = crc32(right("word", lit(SUFFIX_CHARS))) % N_CLASSES
    class_totals = counts_df.groupBy(word_class).agg(F.sum("n"), count("*")).collect()
    short_words_df = counts_df.filter(
        octet_length("word") <= MAX_LOOKUP_WORD_BYTES
    ).withColumn("level", floor(8 * log2("n")))
    histogram = sorted(short_words_df.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n for _, n in histogram])
    n_levels = max(
        np.searchsorted(cumulative_counts, settings.max_lookup_words),
        np.searchsorted(cumulative_counts, settings.n_words) + 1,
    )
    frequent_words_df = short_words_df.filter(
        col("level").isin([level for level, _ in histogram[:n_levels]])
    ).drop("level")
    top_words = (
        frequent_words_df.orderBy(desc("n"), "word")
        .limit(max(settings.max_lookup_words, settings.n_words))
        .toArrow()
    )

    words = top_words["word"].combine_chunks()
    top_counts = top_words["n"].to_numpy()
    vocab_size = min(settings.n_words, len(words))
    # Each class reserves one count for an unseen word.
    class_sizes = 1 - np.bincount(
        _assign_word_classes(words[:vocab_size]), top_counts[:vocab_size] + 1, N_CLASSES
    )
    for class_id, n_tokens, n_distinct in class_totals:
        class_sizes[class_id] += n_tokens + n_distinct
    n_tokens, n_distinct = (
        sum(row[column] for row in class_totals) for column in (1, 2)
    )
    return _Lexicon(
        words,
        top_counts,
        vocab_size,
        class_sizes,
        n_texts,
        n_tokens + n_texts,
        n_distinct + (n_texts > 0),
    )


def _encode(texts_df: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as symbols, with sums over its in-lexicon tokens and a list of its out-of-lexicon words.

    `log_counts` sums log10(count + 1), and `log_picks` sums the log10 probability of each word given its class.
    """
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(lexicon)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_lexicon.value
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            distinct_words, word_ids, lengths = split_words(batch["text"])
            ranks = (
                pc.index_in(distinct_words, lookup.words)
                .fill_null(len(lookup.words))
                .to_numpy()
            )
            class_ids = _assign_word_classes(distinct_words)
            in_vocab = ranks < lookup.n_own
            is_rare = (ranks == len(lookup.words))[word_ids]
            log_counts = np.log10(np.append(lookup.counts, 0)[ranks] + 1)
            in_class_log_probs = np.where(
                in_vocab, 0, log_counts - np.log10(lookup.class_sizes)[class_ids]
            )
            symbols = np.where(in_vocab, END + 1 + ranks, class_ids).astype(
                SYMBOL_DTYPE
            )[word_ids]
            symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], END)
            n_rare = sum_segments(is_rare, lengths).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": lengths + 1,
                    "n_known": lengths - n_rare + (lookup.n_texts > 0),
                    "log_counts": sum_segments(log_counts[word_ids], lengths)
                    + math.log10(lookup.n_texts + 1),
                    "log_picks": sum_segments(in_class_log_probs[word_ids], lengths),
                    "symbols": [
                        sequence.tobytes()
                        for sequence in np.split(
                            symbols, lengths_to_offsets(lengths + 1)[1:-1]
                        )
                    ],
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare),
                        distinct_words.take(word_ids[is_rare]),
                    ),
                }
            )

    aggregates_ddl = (
        "n_tokens bigint, n_known bigint, log_counts double, log_picks double"
    )
    schema = f"doc_id bigint, held_out boolean, {aggregates_ddl}, symbols binary, rare_words array<string>"
    return texts_df.mapInArrow(encode_partition, schema)


def _unpack_sequences(
    packed: pa.Array | pa.ChunkedArray, piece_tokens: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat symbol array and the length of each text, or of each chunk if `piece_tokens` is set."""
    symbols = np.frombuffer(b"".join(packed.to_pylist()), SYMBOL_DTYPE)
    lengths = pc.binary_length(packed).to_numpy() // SYMBOL_DTYPE.itemsize
    if piece_tokens is None:
        return symbols, lengths
    n_chunks = -(-lengths // piece_tokens)
    chunk_lengths = np.full(n_chunks.sum(), piece_tokens)
    chunk_lengths[np.cumsum(n_chunks) - 1] = lengths - (n_chunks - 1) * piece_tokens
    return symbols, chunk_lengths


def compute_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel, piece_tokens: int
) -> np.ndarray:
    """Compute Baum-Welch expected counts for `symbols`, summing within each partition and then across partitions."""
    broadcast_model = sequences_df.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch], counts: np.ndarray
    ) -> None:
        for batch in batches:
            broadcast_model.value.add_expected_counts(
                *_unpack_sequences(batch["symbols"], piece_tokens), counts
            )

    return sum_over_partitions(
        sequences_df.select("symbols"),
        accumulate_counts,
        model.n_parameters,
        np.float64,
    )


def _train(
    sequences_df: DataFrame, symbol_probs: np.ndarray, settings: ModelSettings
) -> HiddenMarkovModel:
    model = HiddenMarkovModel.initial(symbol_probs, settings.n_states, settings.seed)
    chunk_bytes = settings.piece_tokens * SYMBOL_DTYPE.itemsize
    chunk_index = pmod(
        F.hash("doc_id"), ceil(col("n_tokens") / settings.piece_tokens)
    ).cast("int")
    sampled_chunk = substring(
        "symbols", 1 + chunk_index * chunk_bytes, chunk_bytes
    ).alias("symbols")
    sample_df = bounded_sample(
        sequences_df.select("doc_id", sampled_chunk),
        ["doc_id"],
        settings.warm_up_pieces,
    )
    symbols, lengths = _unpack_sequences(
        sample_df.toArrow().sort_by("doc_id")["symbols"]
    )
    for _ in range(settings.warm_up_rounds):
        counts = np.zeros(model.n_parameters)
        model.add_expected_counts(symbols, lengths, counts)
        model = model.reestimated(counts, symbol_probs)
    for _ in range(settings.passes):
        model = model.reestimated(
            compute_expected_counts(sequences_df, model, settings.piece_tokens),
            symbol_probs,
        )
    return model


def _with_likelihoods(encoded_df: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_likelihoods = broadcast_model.value.log10_likelihoods(
                *_unpack_sequences(batch["symbols"])
            )
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(log_likelihoods)
            )

    return encoded_df.mapInArrow(
        score_partition,
        f"{encoded_df.drop('symbols').schema.toDDL()}, log_symbols double",
    )


def score_documents(
    documents_df: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on documents where `held_out` (an expression over doc_id) is not true, then score all documents.

    The output columns are doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under a unigram model with add-one smoothing), score (log10
    probability under the HMM) and perplexity (the HMM's per-token perplexity).

    A null or empty text consists of only the end token. With no training texts, no token is known, the base
    score is 0 and all symbols are equally likely. See the package documentation for other edge cases.
    """
    if END + settings.n_words > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(
            f"At most {np.iinfo(SYMBOL_DTYPE).max - END} words can be symbols of their own."
        )
    normalized_columns = {
        "held_out": coalesce(held_out, lit(False)),
        "text": make_valid_utf8("text"),
    }
    texts_df = get_document_texts(documents_df).withColumns(normalized_columns)
    with ScratchTables(documents_df.sparkSession) as scratch:
        counts_df = scratch.save(_count_words(texts_df.filter("NOT held_out")))
        lexicon = _build_lexicon(
            counts_df, texts_df.filter("NOT held_out").count(), settings
        )
        encoded_df = scratch.save(_encode(texts_df, lexicon))
        model = _train(
            encoded_df.filter("NOT held_out"), lexicon.symbol_shares(), settings
        )
        rare_word_stats_df = (
            encoded_df.select("doc_id", explode("rare_words").alias("word"))
            .join(counts_df.hint("shuffle_hash"), "word")
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_total = math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        return materialize(
            _with_likelihoods(encoded_df.drop("rare_words"), model)
            .join(rare_word_stats_df, "doc_id", "left")
            .fillna(0, ["n_rare", "log_rare"])
            .select(
                "doc_id",
                "held_out",
                "n_tokens",
                expr("n_known + n_rare AS n_known"),
                lit(lexicon.n_tokens).cast("bigint").alias("train_tokens"),
                (expr("log_counts + log_rare") - col("n_tokens") * log_total).alias(
                    "base_score"
                ),
                expr("log_symbols + log_picks + log_rare AS score"),
            )
            .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )
