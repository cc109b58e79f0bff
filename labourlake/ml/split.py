"""Deterministic splits based on a hash of the person key, independent of row order and storage layout."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, when, xxhash64

from labourlake.sources.small import MAX_SMALL_ROWS
from labourlake.variables import PERSON_KEY

SEED = 42
TEST_SHARE = Fraction(1, 5)

# Each histogram pass resolves this many more leading bits of the cutoff hash and collects at most 2^12 rows.
BITS_PER_PASS = 12


@dataclass(frozen=True)
class Split:
    """Workers with a `split` column of 'train' or 'test', and the row count of each set."""

    workers: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.workers.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.workers.filter("split = 'test'")


def ticket(salt: str, seed: int = SEED) -> Column:
    """Hash the person key to a pseudo-random bigint. Different salts give independent hashes."""
    return xxhash64(lit(salt), lit(seed), *PERSON_KEY)


def fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign each person a zero-based cross-validation fold. Folds are approximately equal in size."""
    return pmod(ticket("fold", seed), lit(num_folds))


def hold_out(
    workers: DataFrame,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
    max_sorted: int = MAX_SMALL_ROWS,
) -> Split:
    """Split n workers into train and test sets, holding out exactly ceil(test_share * n) with the lowest hashes.

    The worker rows are never shuffled. Histograms of the hashes' leading bits narrow down the cutoff
    until at most `max_sorted` candidates remain to be sorted. The split is then a simple filter.
    """
    has_id = col("respondent_id").isNotNull() | col("record_id").isNotNull()
    hashes = workers.select(when(has_id, ticket("split", seed)).alias("ticket"))
    total_rows = test_rows = cutoff_rank = None
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        leading_bits = shiftright("ticket", shift)
        counts = hashes.groupBy(leading_bits).count().collect()
        if missing_id_count := dict(counts).get(None):
            raise ValueError(
                f"{missing_id_count} workers have neither a respondent_id nor a record_id to be split by."
            )
        counts.sort()
        if total_rows is None:
            total_rows = sum(count for _, count in counts)
            test_rows = cutoff_rank = math.ceil(total_rows * test_share)
        if not cutoff_rank:
            return Split(workers.withColumn("split", lit("train")), total_rows, 0)
        for prefix, count in counts:
            if count >= cutoff_rank:
                hashes = hashes.filter(leading_bits == prefix)
                break
            cutoff_rank -= count
        if count <= max_sorted:
            break
    (cutoff_hash,) = hashes.orderBy("ticket").offset(cutoff_rank - 1).first()
    split_label = when(ticket("split", seed) <= cutoff_hash, "test").otherwise("train")
    return Split(
        workers.withColumn("split", split_label), total_rows - test_rows, test_rows
    )
