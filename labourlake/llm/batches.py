"""Vectorised helpers for operators that process Arrow batches on the executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from labourlake.llm.scratch import frugally

# Approximate bytes of text per batch. Bounds the size of a task's temporary arrays.
SLICE_BYTES = 1 << 20
# Number of vector elements packed into each row when shuffling partial sums.
CELLS_PER_ROW = 1 << 13


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given lengths. Empty segments sum to zero."""
    sums = np.zeros(len(lengths))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=np.float64
    )
    return sums


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, stop) ranges that exceed `target_size` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's `text` column holds roughly `target_bytes` bytes."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def encode_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap non-null texts in `before` and `after`, and return their concatenated UTF-8 bytes and offsets."""
    wrapped = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise non-null texts on ASCII whitespace, lowercasing only A-Z.

    Returns the vocabulary, each token's vocabulary index, and the token count of each text.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def _pack_partial_sums(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([chunk.tobytes() for chunk in sums.values()], pa.binary())
    return pa.record_batch({"start": pa.array(list(sums), pa.int64()), "cells": cells})


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    size: int,
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate `df` into a vector of `size` counts; `accumulate(batches, counts)` adds a partition's counts in place.

    Each partition's vector is split into chunks that are shuffled and summed incrementally, so the
    driver collects only the final vector, regardless of the number of partitions.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype)
        accumulate(batches, counts)
        chunks = {
            start: counts[start : start + CELLS_PER_ROW]
            for start in range(0, size, CELLS_PER_ROW)
        }
        yield _pack_partial_sums(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    cells.as_buffer(), dtype
                )
        yield _pack_partial_sums(sums)

    schema = "start bigint, cells binary"
    total = np.zeros(size, dtype)
    with frugally(df.sparkSession):
        merged_chunks = (
            df.mapInArrow(count_partition, schema)
            .repartition("start")
            .mapInArrow(merge_sums, schema)
            .collect()
        )
    for start, cells in merged_chunks:
        total[start : start + CELLS_PER_ROW] = np.frombuffer(cells, dtype)
    return total
