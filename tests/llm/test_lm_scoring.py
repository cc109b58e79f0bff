"""Tests for the hidden Markov model against brute-force path enumeration, and for corpus scores against SQL."""

import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, expr, lit

from labourlake.llm import jobs
from labourlake.llm.equivalent_sql import UNIGRAM_SCORES_SQL
from labourlake.llm.hmm import HiddenMarkovModel
from labourlake.llm.lm_scoring import (
    ModelSettings,
    compute_expected_counts,
    score_documents,
)
from labourlake.llm.tables import read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    make_edge_case_documents,
)
from tests.support.compare import assert_matches_sql, collect_rows

UNIGRAM_PROBS = np.array([0.4, 0.3, 0.2, 0.1])
MODEL = HiddenMarkovModel.initial(UNIGRAM_PROBS, n_states=3, seed=1)
SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3], [1, 0, 0], [0, 1]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)
SMALL_MODEL_PARAMS = {"n_states": 3, "n_words": 20, "passes": 1, "warm_up_rounds": 2}


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.start[path[0]]
        * math.prod(MODEL.transitions[step] for step in pairwise(path))
        * math.prod(MODEL.emissions[pair] for pair in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    assert MODEL.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(
        [math.log10(sum(compute_path_probabilities(seq).values())) for seq in SEQUENCES]
    )


def test_expected_counts_across_partitions_match_brute_force(spark):
    start = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, prob in path_probs.items():
            weight = prob / sum(path_probs.values())
            start[path[0]] += weight
            np.add.at(transitions, (list(path[:-1]), list(path[1:])), weight)
            np.add.at(emissions, (sequence, path), weight)
    sequences_df = create_local_df(
        spark,
        {"symbols": "binary"},
        [(np.array(seq, "<u2").tobytes(),) for seq in SEQUENCES],
    )
    actual = compute_expected_counts(sequences_df.repartition(3), MODEL, piece_tokens=5)
    assert actual == pytest.approx(
        np.vstack([start, transitions, emissions]).ravel(), rel=1e-5
    )


def test_training_increases_likelihood():
    symbols = np.tile([0, 1, 2, 3], 500)
    lengths = np.full(50, 40)
    model, likelihoods = MODEL, []
    for _ in range(25):
        likelihoods.append(model.log10_likelihoods(symbols, lengths).sum())
        counts = np.zeros(model.n_parameters)
        model.add_expected_counts(symbols, lengths, counts)
        model = model.reestimated(counts, UNIGRAM_PROBS)
    assert min(np.diff(likelihoods)) > -0.01 and likelihoods[-1] > likelihoods[0]


def test_sample_corpus_scores_match_sql_and_exceed_single_state_baseline(
    spark, medium_lake
):
    result_df = jobs.score_documents(spark, medium_lake)
    assert_matches_sql(
        result_df.drop("score", "perplexity"), UNIGRAM_SCORES_SQL, medium_lake
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    baseline_df = score_documents(
        read_documents(spark, medium_lake),
        is_held_out,
        ModelSettings(n_states=1, passes=1),
    )
    per_token_scores = [
        df.filter("held_out").selectExpr("sum(score) / sum(n_tokens)").first()[0]
        for df in (result_df, baseline_df)
    ]
    assert per_token_scores[0] > per_token_scores[1] + 0.2


def test_scores_do_not_depend_on_which_counts_are_broadcast(spark, small_lake):
    corpus_df = read_documents(spark, small_lake)
    is_held_out = col("doc_id") % 3 == 0
    low_limit_df, high_limit_df = (
        score_documents(
            corpus_df,
            is_held_out,
            ModelSettings(**SMALL_MODEL_PARAMS, max_lookup_words=n),
        )
        for n in (0, 10**6)
    )
    assert np.array(sorted(collect_rows(low_limit_df))) == pytest.approx(
        np.array(sorted(collect_rows(high_limit_df))), rel=1e-6
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark, "held_out", "score", "word")
    rows_by_id = collect_by_id(
        score_documents(
            edge_case_df,
            expr("doc_id IN (4, 5, NULL)"),
            ModelSettings(**SMALL_MODEL_PARAMS),
        )
    )
    assert {n: row.n_tokens for n, row in rows_by_id.items()} == {
        n: len(tokenize_lowercase(t)) + 1 for n, t in EDGE_CASE_TEXTS.items()
    }
    train_vocab = {
        word
        for n, text in EDGE_CASE_TEXTS.items()
        if n not in (4, 5)
        for word in tokenize_lowercase(text)
    }
    assert all(
        rows_by_id[n].n_known
        == 1 + sum(word in train_vocab for word in tokenize_lowercase(t))
        for n, t in EDGE_CASE_TEXTS.items()
    )
    assert all(-math.inf < row.score < 0 for row in rows_by_id.values())
    assert rows_by_id[4].score == pytest.approx(rows_by_id[-9].score)


def test_handles_empty_training_set(spark):
    row = score_documents(
        documents(spark, ["a b"]), lit(True), ModelSettings(**SMALL_MODEL_PARAMS)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert score_documents(
        documents(spark, []), lit(False), ModelSettings(**SMALL_MODEL_PARAMS)
    ).isEmpty()
