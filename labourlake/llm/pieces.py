"""SentencePiece tokenization: unigram Viterbi encoding, and decoding.

The `sentencepiece` package is only used to read the vocabulary file. Text is not normalised, and
out-of-vocabulary characters fall back to their UTF-8 bytes, so encoding is lossless. A literal
whitespace marker is also encoded as bytes, to distinguish it from a space.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)

from labourlake.llm.batches import (
    split_ranges_by_size,
    lengths_to_offsets,
    rebatch_by_text_size,
    encode_utf8,
)
from labourlake.llm.trie import NOT_FOUND, DoubleArrayTrie

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# An unknown character's score penalty relative to the rarest piece, and its decoded text without byte fallback.
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " ⁇ "

# Batch sizes for the Viterbi search and for decoding.
LATTICE_CHARS = 1 << 16
DECODE_BATCH_IDS = 1 << 18


def _zipf_scores(ranks: np.ndarray) -> np.ndarray:
    weights = 1 / (1 + np.argsort(np.argsort(-ranks, kind="stable")))
    return np.log(weights / weights.sum()).astype(np.float32)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary. The last entry of `scores` is a -inf sentinel, indexed by NOT_FOUND."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    prefix: str
    splits_at_spaces: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a model from a Spark-readable URI or a local file. Defaults to DEFAULT_MODEL in TOKENIZER_DIR."""
        if path and "://" in path:
            return cls.parse(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, model_proto: bytes) -> Self:
        """Build the vocabulary from a serialised model.

        A unigram model's log scores are used unchanged. A BPE model only ranks its pieces, so
        the ranks are converted to log probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ") for i in ids
        ]
        byte_ids = {int(pieces[i][1:-1], 16): i for i in ids if processor.is_byte(i)}
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]

        raw_scores = np.array([processor.get_score(i) for i in normal_ids])
        scores = np.full(len(ids) + 1, -np.inf)
        scores[normal_ids] = (
            _zipf_scores(raw_scores)
            if np.array_equal(raw_scores, raw_scores.round())
            else raw_scores
        )
        scores[processor.unk_id()] = scores[normal_ids].min() - UNKNOWN_PENALTY

        surfaces = {i: pieces[i].encode() for i in normal_ids} | {
            i: bytes([byte]) for byte, i in byte_ids.items()
        }
        surfaces[processor.unk_id()] = UNKNOWN_SURFACE.encode()
        return cls(
            trie=DoubleArrayTrie.build({pieces[i]: i for i in normal_ids}),
            scores=scores,
            surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.binary()),
            byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
            unknown_id=processor.unk_id(),
            prefix=(
                " " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
            ),
            splits_at_spaces=not any(re.search("[^ ] ", pieces[i]) for i in normal_ids),
        )

    def _viterbi(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words of the given lengths, returning the best pieces' end positions and ids."""
        positions = np.arange(len(code_points))
        matches = list(
            self.trie.matches(
                code_points,
                np.repeat(lengths_to_offsets(lengths)[1:], lengths) - positions,
            )
        )
        max_piece_length = len(matches)
        # Row i holds the pieces that end at character i, longest first so that the longest wins ties.
        lattice = np.full((len(positions), max_piece_length), NOT_FOUND, np.int32)
        lattice[:, -1] = self.unknown_id
        max_ends = positions.copy()
        for end_offset, (starts, ids) in enumerate(matches):
            lattice[starts + end_offset, -1 - end_offset] = ids
            max_ends[starts] = starts + end_offset

        # Split at boundaries that no piece crosses. The segments are independent, so vectorise across them.
        last_positions = np.flatnonzero(np.maximum.accumulate(max_ends) == positions)
        cursors = np.concatenate([[0], last_positions[:-1] + 1])
        limits = last_positions
        best_scores = np.zeros(len(positions))
        piece_lengths = np.zeros(len(positions), np.int64)
        step = 1
        while len(cursors):
            width = min(step, max_piece_length)
            path_scores = best_scores[cursors[:, None] - np.arange(width, 0, -1)]
            if step <= max_piece_length:
                path_scores[:, 0] = 0
            path_scores += self.scores[lattice[cursors, -width:]]
            best_scores[cursors], piece_lengths[cursors] = path_scores.max(
                1
            ), width - path_scores.argmax(1)
            cursors, limits = cursors[cursors < limits] + 1, limits[cursors < limits]
            step += 1

        is_end = np.zeros(len(positions), bool)
        while len(last_positions):
            is_end[last_positions] = True
            last_positions = last_positions - piece_lengths[last_positions]
            last_positions = last_positions[~is_end[last_positions]]
        ends = np.flatnonzero(is_end)
        return ends, lattice[ends, -piece_lengths[ends]]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            encode_utf8(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        ends, ids = self._viterbi(code_points, lengths)
        if len(self.byte_ids):
            unknown_chars = code_points[ends[ids == self.unknown_id]]
            repeats = np.ones(len(ids), np.int64)
            repeats[ids == self.unknown_id] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, side="right"
            )
            ends = np.repeat(ends, repeats)
            ids = np.repeat(ids, repeats)
            fallback_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self.unknown_id] = self.byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, lengths_to_offsets(lengths)), ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word in the batch is segmented only once."""
        has_text = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        token_counts = np.zeros(len(texts), np.int64)
        ids = pa.array([], pa.int32())
        if has_text.any():
            data, offsets = encode_utf8(texts.filter(has_text), before=self.prefix)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = self.splits_at_spaces and (data[1:] == ord(" ")) & (
                data[:-1] != ord(" ")
            )
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = pa.LargeStringArray.from_buffers(
                len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
            )
            words = words.dictionary_encode()
            ranges = split_ranges_by_size(
                pc.binary_length(words.dictionary).to_numpy(), LATTICE_CHARS
            )
            encoded = pa.concat_arrays(
                [
                    self._encode_words(words.dictionary[start:stop])
                    for start, stop in ranges
                ]
            )
            encoded = encoded.take(words.indices)
            token_counts[has_text] = np.diff(
                encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
            )
            ids = encoded.values
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        texts = [
            data.decode(errors="replace").removeprefix(self.prefix) for data in joined
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in rebatch_by_text_size(
            pa.record_batch({"text": texts}) for texts in batches
        )
    )


class Tokenizer:
    """Column functions backed by a broadcast vocabulary. None of them triggers a shuffle."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        self.vocabulary = Vocabulary.load(spark, model_path)
        self._shared = spark.sparkContext.broadcast(self.vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as its most likely sequence of token ids.

        Returns null for null and an empty array for empty text. Invalid UTF-8 is replaced.
        """
        broadcast_vocab = self._shared

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(broadcast_vocab.value.encode, _iter_text_slices(batches))

        return encode_pieces(make_valid_utf8(text))

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and `round_trip`, which is true if the ids decode back to the text.

        Doing both in a single UDF uses one Python worker per task instead of two.
        """
        broadcast_vocab = self._shared

        @arrow_udf("struct<token_ids: array<int>, round_trip: boolean>")
        def encode_and_decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _iter_text_slices(batches):
                ids = broadcast_vocab.value.encode(texts)
                is_lossless = pc.equal(
                    broadcast_vocab.value.decode(ids), texts
                ).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, is_lossless], ["token_ids", "round_trip"]
                )

        return encode_and_decode_pieces(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Returns null for null.

        Control ids are skipped, null or out-of-range ids decode as the unknown piece, and invalid
        UTF-8 byte sequences become U+FFFD.
        """
        broadcast_vocab = self._shared

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for start, stop in split_ranges_by_size(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                    DECODE_BATCH_IDS,
                ):
                    yield broadcast_vocab.value.decode(id_lists[start:stop])

        return decode_pieces(ids)


def tokenize(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` to every row, without filtering or deduplicating by id.

    Null text gets null ids and empty text an empty array; both have 0 tokens and pass the round-trip check.
    """
    result = col("token_ids")
    n_tokens = coalesce(array_size(result.token_ids), lit(0)).cast("bigint")
    encoded = documents.withColumn("token_ids", tokenizer.encode_and_decode("text"))
    return encoded.withColumns(
        {
            "token_ids": result.token_ids,
            "n_tokens": n_tokens,
            "round_trip": result.round_trip,
        }
    )
