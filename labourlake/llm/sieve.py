"""A Bloom filter that prefilters rows by join key during the scan, so that only possible matches are shuffled."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

KEYS_PER_WORD = 8
WORDS_PER_PAGE = 256
# Caps the filter at 32 MB. Beyond that capacity, the false positive rate increases.
MAX_PAGES = 1 << 14


def _locate_key_bits(key: str, n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, its word index within that page, and the mask of its three bits in that word."""
    key_hash = f"xxhash64(CAST({key} AS BIGINT))"
    page = f"pmod(shiftright({key_hash}, 32), {n_pages})"
    word = f"CAST(pmod(shiftright({key_hash}, 18), {WORDS_PER_PAGE}) AS INT)"
    mask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS INT))"
        for shift in (0, 6, 12)
    )
    return expr(page), expr(word), expr(mask)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over integer keys, stored as a table of bounded size.

    It has no false negatives, and a false positive rate of a few percent.
    """

    pages: DataFrame
    n_pages: int

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, save: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Build a Bloom filter over the `key` column and persist it with `save`. `keys` is scanned twice."""
        n_pages = min(
            math.ceil((keys.count() + 1) / (KEYS_PER_WORD * WORDS_PER_PAGE)), MAX_PAGES
        )
        key_bits = keys.select(*_locate_key_bits(key, n_pages)).toDF(
            "page", "word", "bits"
        )
        sparse_pages = (
            key_bits.groupBy("page", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("page")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("bits"))
        )
        dense_expr = f"transform(sequence(0, {WORDS_PER_PAGE - 1}), word -> coalesce(try_element_at(bits, word), 0L))"
        return cls(
            save(sparse_pages.selectExpr("page", f"{dense_expr} AS words")), n_pages
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without a shuffle."""
        page, word, mask = _locate_key_bits(key, self.n_pages)
        might_contain = (self.pages["page"] == page) & (
            self.pages["words"][word].bitwiseAND(mask) == mask
        )
        pages = broadcast(self.pages)
        return df.join(pages, might_contain, "left_semi"), df.join(
            pages, might_contain, "left_anti"
        )
