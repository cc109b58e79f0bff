"""Small synthetic corpora and helpers for the LLM tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit

from labourlake.sources.small import create_local_df
from tests.support.compare import get_physical_plan

LONG_TEXT_WORD_COUNT = 60_000


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(
        spark, {"doc_id": "bigint", "text": "string"}, enumerate(texts)
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, a `count` column and an unorderable map column whose name needs quoting."""
    extra_columns = {name: lit("extra") for name in column_names}
    return df.withColumns(
        {**extra_columns, "count": lit(1), "a.b c": create_map(lit(1), lit(2))}
    )


EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\n\r\x0b\x0c",
    4: make_random_text(1, 30),
    5: "z " + make_random_text(2, 30),
    6: make_random_text(3, LONG_TEXT_WORD_COUNT),
    7: "x" * 50_000,
    8: "é ▁ 😀\x00 漢字 İ",
    -9: make_random_text(1, 30),
}


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Build documents from EDGE_CASE_TEXTS, plus a duplicate row, a duplicate id with different text and a null id."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (4, EDGE_CASE_TEXTS[4]),
        (5, "a smaller text"),
        (None, "no id"),
    ]
    return with_conflicting_columns(
        create_local_df(spark, {"doc_id": "bigint", "text": "string"}, rows),
        *conflicting_columns,
    )


def assert_no_python(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
