"""Tests for unigram encoding against exhaustive search and SentencePiece, and for lossless round trips."""

import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from labourlake.llm.jobs import encode_documents
from labourlake.llm.pieces import Tokenizer, Vocabulary, tokenize
from labourlake.llm.tables import read_documents
from labourlake.llm.trie import DoubleArrayTrie
from tests.llm.support import documents, make_edge_case_documents

NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Return a serialised unigram model with the given synthetic pieces, byte fallback and no normalisation."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)],
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    encoded_pieces = [
        encode_field(
            10,
            encode_field(10, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    return (
        b"".join(encoded_pieces)
        + encode_field(18, b"\x18\x01\x98\x02\x01")
        + encode_field(26, encode_field(10, b"identity") + b"\x18\x01\x20\x00")
    )


@given(
    st.sets(st.text("abé漢", min_size=1, max_size=4), min_size=1),
    st.text("abé漢x", min_size=1),
)
@settings(deadline=None, max_examples=40)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key: n for n, key in enumerate(sorted(keys))}
    matches = DoubleArrayTrie.build(entries).matches(
        np.array(list(map(ord, text))), np.arange(len(text), 0, -1)
    )
    expected = {
        (pos, n)
        for key, n in entries.items()
        for pos in range(len(text))
        if text.startswith(key, pos)
    }
    assert {
        pair for starts, values in matches for pair in zip(starts, values)
    } == expected


@pytest.mark.parametrize("bridging", [{}, {"b▁a": -2.125}])
def test_unigram_encoding_matches_sentencepiece(bridging):
    scores = {
        "▁": -2.5,
        "a": -1.25,
        "b": -2.0625,
        "ab": -3.03125,
        "▁a": -3.5,
        "bab": -4.75,
        "▁▁": -4.0,
        "cd": -6.5,
    }
    model = make_unigram_model(scores | bridging)
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(list("aabb  cdé"), rng.integers(0, 25))) for _ in range(400)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert Vocabulary.parse(model).encode(pa.array(texts)).to_pylist() == expected


def test_loads_model_from_path_or_uri(spark, tmp_path):
    model_file = tmp_path / "tiny.model"
    model_file.write_bytes(make_unigram_model({"▁a": -1.5}))
    for path in (str(model_file), model_file.as_uri()):
        assert Vocabulary.load(spark, path).encode(pa.array(["a a"])).to_pylist() == [
            [257, 257]
        ]


def test_selects_highest_scoring_segmentation(tokenizer):
    vocabulary = tokenizer.vocabulary
    normal_ids = [
        n
        for n in np.flatnonzero(np.isfinite(vocabulary.scores))
        if n != vocabulary.unknown_id
    ]
    scores = {
        vocabulary.surfaces[n].as_py().decode(): vocabulary.scores[n]
        for n in normal_ids
    }
    texts = [
        "Unbelievably internationalised   tokenizers",
        "Größenwahn à côté",
        "a" * 70,
        "x = [1, 2]  # done",
    ]
    for text, token_ids in zip(texts, vocabulary.encode(pa.array(texts)).to_pylist()):
        best_scores, text = [0.0], " " + text
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert vocabulary.scores[token_ids].sum() == pytest.approx(best_scores[-1])


@given(st.lists(st.none() | st.text() | st.text(" ▁\n\x00ab"), max_size=6))
@settings(deadline=None)
def test_encode_decode_round_trip_is_lossless(tokenizer, texts):
    vocabulary = tokenizer.vocabulary
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decodes_control_tokens_invalid_ids_and_incomplete_utf8(tokenizer):
    hello_ids = tokenizer.vocabulary.encode(pa.array(["Hello"]))[0].as_py()
    token_id_lists = pa.array(
        [
            [1, *hello_ids, 2],
            [-5, None, 10**6],
            [int(tokenizer.vocabulary.byte_ids[0xC3])],
        ],
        pa.list_(pa.int32()),
    )
    assert tokenizer.vocabulary.decode(token_id_lists).to_pylist() == [
        "Hello",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]


def test_sample_corpus_round_trips(spark, small_lake):
    valid_df = encode_documents(spark, small_lake).filter(
        "round_trip AND n_tokens = size(token_ids) AND n_tokens > 0"
    )
    assert valid_df.count() == read_documents(spark, small_lake).count()


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer):
    edge_case_df = make_edge_case_documents(spark, "token_ids", "n_tokens")
    rows = (
        tokenize(edge_case_df, tokenizer)
        .withColumn("decoded", tokenizer.decode(tokenizer.encode("text")))
        .collect()
    )
    assert all(row.round_trip for row in rows)
    assert [row.decoded for row in rows] == [row.text for row in edge_case_df.collect()]
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert tokenize(documents(spark, []), tokenizer).isEmpty()
