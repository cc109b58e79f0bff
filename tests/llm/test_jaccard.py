"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from labourlake.llm import jaccard
from labourlake.llm.components import connected_components
from labourlake.llm.jobs import link_similar_documents
from labourlake.llm.scratch import ScratchTables
from labourlake.llm.tables import read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.build import setting
from tests.support.compare import assert_rows_equal, get_physical_plan


def build_shingle_sets(texts: dict, shingle_size: int) -> dict[int, frozenset]:
    tokens_by_id = {
        doc_id: tokenize_lowercase(texts[doc_id]) for doc_id in sorted(texts)
    }
    return {
        doc_id: frozenset(
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: str
) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    similarities = (
        (a, b, Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for a, b, n in overlaps
        if n
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(threshold)
    ]


def compute_expected(texts: dict, shingle_size: int, threshold: str) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, shingle_size)
    component_ids, n_links = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
        n_links[a] += 1
        n_links[b] += 1
    set_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    return [
        (n, len(shingles), component_ids[n], n_links[n], set_ids.get(shingles, n))
        for n, shingles in shingle_sets.items()
    ]


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Generate near-duplicate clusters, many exact duplicates, and unrelated texts with a shared passage."""
    rng = random.Random(5)
    texts = []
    for seed, (length, count) in enumerate(
        [(12, 20), (22, 30), (60, 60), (150, 40), (2, 4), (1, 3)]
    ):
        variants = [make_random_text(seed, length).split()]
        for _ in range(count):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["the"], ["of", "the"], [make_random_text(pos, 1)]]
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [texts[30].upper()] * 40 + [
        f"{make_random_text(99, 60)} {make_random_text(100 + n, n % 9)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_reference_with_small_tiles(
    spark, families, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 5)
    monkeypatch.setattr(jaccard, "MATRIX_CELLS", 100)
    result_df = jaccard.cluster_similar_documents(documents(spark, families), 3, 0.9)
    assert_rows_equal(result_df, compute_expected(dict(enumerate(families)), 3, "0.9"))


def test_shingle_sets_are_not_shuffled_per_tile(spark, families, monkeypatch):
    shuffles, original_save = [], ScratchTables.save

    def save_spy(scratch, df):
        shuffles.extend(
            node
            for node in get_physical_plan(df).split("\n\n")
            if re.match(r"\s*\(\d+\) Exchange", node)
        )
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchTables, "save", save_spy)
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    monkeypatch.setattr(jaccard, "STRIPES", 2)
    result_df = jaccard.cluster_similar_documents(documents(spark, families), 2, 0.7)
    assert_rows_equal(result_df, compute_expected(dict(enumerate(families)), 2, "0.7"))
    assert shuffles and not any(
        re.search(r"\b(shingles|tile)#", shuffle) for shuffle in shuffles
    )
    assert not any(
        re.search(r"\bsets#", shuffle) and "other_sets#" in shuffle
        for shuffle in shuffles
    )


def test_finds_similar_pairs_between_distinct_shingle_sets(spark, families):
    shingle_sets = build_shingle_sets(dict(enumerate(families)), 5)
    distinct_sets = {
        min(n for n in shingle_sets if shingle_sets[n] == shingles): shingles
        for shingles in shingle_sets.values()
    }
    assert_rows_equal(
        jaccard.find_similar_pairs(documents(spark, families)),
        brute_force_similar_pairs(distinct_sets, "0.8"),
    )


def test_verifies_pairs_within_a_group_with_inclusive_threshold(spark):
    frequent_texts = [
        " ".join("abcdefghijklmnop") + f" other{n}" * 2 for n in range(3)
    ] * 9
    texts = [
        "r1 r2 a b c d e f g",
        "r1 r2 a b c d e f h",
        "r1 r2 i j k l m n o",
        *frequent_texts,
    ]
    result_df = jaccard.cluster_similar_documents(documents(spark, texts), 1, 0.8)
    assert_rows_equal(result_df, compute_expected(dict(enumerate(texts)), 1, "0.8"))
    assert [collect_by_id(result_df)[n].component_id for n in range(3)] == [0, 0, 2]


def test_sample_corpus_matches_reference(spark, small_lake):
    texts = dict(read_documents(spark, small_lake).select("doc_id", "text").collect())
    assert_rows_equal(
        link_similar_documents(spark, small_lake), compute_expected(texts, 3, "0.9")
    )


def test_handles_edge_case_rows(spark):
    rows_by_id = collect_by_id(
        jaccard.drop_near_duplicates(
            make_edge_case_documents(spark, "size", "set_id", "component_id")
        )
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        n: t for n, t in EDGE_CASE_TEXTS.items() if n != 4
    }
    assert rows_by_id[1].component_id == "extra"


def test_preserves_partitioning_of_non_duplicate_documents(spark):
    input_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id", "string(id % 399) AS text", "id DIV 100 AS origin"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        deduplicated_rows = (
            jaccard.drop_near_duplicates(input_df)
            .selectExpr("doc_id", "origin", "spark_partition_id()")
            .collect()
        )
    assert sorted(row.doc_id for row in deduplicated_rows) == list(range(399))
    assert len({row[1:] for row in deduplicated_rows}) == 4


def test_handles_empty_input(spark):
    result_df = jaccard.cluster_similar_documents(documents(spark, []))
    assert result_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
        "set_id",
    ]
    assert result_df.isEmpty()


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(200, 300)],
        (700, 700),
        (200, 500),
    ]
    with ScratchTables(spark) as scratch:
        component_ids = dict(
            connected_components(
                create_local_df(spark, {"a": "bigint", "b": "bigint"}, edges), scratch
            ).collect()
        )
    assert component_ids == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
