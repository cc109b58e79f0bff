"""Tests for the Bloom filter used to avoid shuffling rows that cannot match a join key."""

from pyspark.sql.functions import col

from labourlake.llm import sieve
from labourlake.llm.scratch import materialize


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-30_000, 30_000, 10)
    input_df = spark.range(-30_000, 30_000).select(col("id").cast("int"))
    candidates_df, unmatched_df = sieve.BloomFilter.of(
        keys_df, "id", materialize
    ).split(input_df, "id")
    assert candidates_df.filter("id % 10 = 0").count() == 6_000
    assert candidates_df.count() == 60_000 - unmatched_df.count() < 9_000


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    keys_df = spark.range(20_000)
    candidates_df, unmatched_df = sieve.BloomFilter.of(
        keys_df, "id", materialize
    ).split(keys_df, "id")
    assert candidates_df.count() == 20_000 and unmatched_df.isEmpty()
