"""Sets of hashed word shingles, sorted in a corpus-wide order with rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labourlake.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    split_words,
    sum_over_partitions,
    rebatch_by_text_size,
)

# The 64-bit golden ratio constant, which mixes a shingle's word hashes across all bits of its hash.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTER_BITS = 20
LEVELS_PER_DOUBLING = 4
# A shingle is frequent if its count is this many standard deviations above the hash collision baseline.
NOISE_DEVIATIONS = 6


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def _compute_rolling_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int, base: np.number
) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `width` values per text. A shorter text is one window."""
    positions = np.arange(len(values)) + np.repeat(
        np.arange(len(lengths)) * (width - 1), lengths
    )
    padded = np.zeros(len(values) + len(lengths) * (width - 1), values.dtype)
    padded[positions] = values
    hashes = np.zeros(len(padded) - width + 1, values.dtype)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= base
    stops = np.repeat(
        lengths_to_offsets(lengths)[:-1] + _window_counts(lengths, width), lengths
    )
    return hashes[positions[np.arange(len(values)) < stops]]


def _window_counts(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(lengths - width + 1, np.minimum(lengths, 1))


def _quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.round(LEVELS_PER_DOUBLING * np.log2(counts + 1)).astype(np.int16)


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by estimated frequency, then by hash.

    Two fixed-size tables of hashed counters estimate corpus-wide word and shingle frequencies. Shingles
    above the noise floor, such as boilerplate, sort last; the rest sort by the product of their word counts.
    Prefix filtering is exact under any order, so a poor estimate costs time but never misses a matching pair.
    """

    width: int
    word_levels: np.ndarray
    excess_levels: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, width: int) -> Self:
        """Build the ordering by counting all words and shingles in `texts`."""
        size = 1 << COUNTER_BITS

        def update_counts(
            batches: Iterator[pa.RecordBatch], counts: np.ndarray
        ) -> None:
            for batch in rebatch_by_text_size(batches):
                distinct_words, word_indices, lengths = split_words(batch["text"])
                hashes = hash_strings(distinct_words)[word_indices]
                np.add.at(counts[:size], _counter_index(hashes), 1)
                shingles = _compute_rolling_hashes(hashes, lengths, width, MULTIPLIER)
                np.add.at(counts[size:], _counter_index(shingles), 1)

        word_counts, shingle_counts = sum_over_partitions(
            texts.select("text"), update_counts, 2 * size
        ).reshape(2, size)
        median, p84 = np.quantile(shingle_counts, [0.5, 0.84])
        noise_floor = median + NOISE_DEVIATIONS * (p84 - median + 1)
        return cls(
            width,
            _quantise_counts(word_counts),
            _quantise_counts(np.maximum(shingle_counts - noise_floor, 0)),
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes, sorted by estimated frequency and then by hash."""
        distinct_words, word_indices, lengths = split_words(texts)
        word_hashes = hash_strings(distinct_words)
        shingles = _compute_rolling_hashes(
            word_hashes[word_indices], lengths, self.width, MULTIPLIER
        )
        log_freqs = (
            self.word_levels[_counter_index(word_hashes)] - self.word_levels.max()
        )[word_indices]
        excess = self.excess_levels[_counter_index(shingles)]
        levels = np.where(
            excess > 0,
            excess,
            _compute_rolling_hashes(log_freqs, lengths, self.width, np.int16(1)),
        )
        for start, stop in pairwise(
            lengths_to_offsets(_window_counts(lengths, self.width)).tolist()
        ):
            distinct_shingles, first_indices = np.unique(
                shingles[start:stop], return_index=True
            )
            yield distinct_shingles[
                np.argsort(levels[start:stop][first_indices], kind="stable")
            ].view(np.int64)
