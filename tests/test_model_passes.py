"""Tests that model scoring and evaluation are correct and avoid unnecessary data movement."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from labourlake.ml.metrics import evaluate
from labourlake.ml.trees import map_batches
from labourlake.sources.small import create_local_df
from tests.support import by_hand
from tests.support.build import setting
from tests.support.compare import get_physical_plan

SCORES_SCHEMA = {"model": "string", "informal": "int", "score": "double"}


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write, keyed by output directory name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = get_physical_plan(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return plans


@pytest.fixture
def sent_types(spark, monkeypatch) -> list[list[str]]:
    """Capture the column types of each DataFrame sent to Python workers through mapInArrow."""
    dataframe_cls = type(spark.range(0))
    column_types = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy(df, *args):
        column_types.append([dtype for _, dtype in df.dtypes])
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy)
    return column_types


@pytest.mark.parametrize(
    ("by", "batch_rows"), [(["model"], 1), (["model"], 7), (["model"], 10_000), ([], 3)]
)
def test_auc_is_exact_across_range_partitions_without_materializing(
    spark, write_plans, by, batch_rows
):
    rng = np.random.default_rng(1)
    scores = rng.random(900).round(2).tolist()
    rows = [
        (model, int(rng.random() < score), score)
        for model, score in zip(["a", "b", None] * 300, scores)
    ]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows),
    ):
        metrics = evaluate(create_local_df(spark, SCORES_SCHEMA, rows), by).collect()
    assert len(metrics) == (3 if by else 1)
    for group in metrics:
        group_pdf = pd.DataFrame(
            [row for row in rows if not by or row[0] == group.model],
            columns=list(SCORES_SCHEMA),
        )
        predicted = group_pdf.score > 0.5
        actual = group_pdf.informal == 1
        confusion_masks = [
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        ]
        assert [group.tp, group.fp, group.fn, group.tn] == [
            mask.sum() for mask in confusion_masks
        ]
        assert group.auc == pytest.approx(
            by_hand.auc(group_pdf.informal, group_pdf.score), abs=1e-12
        )
        assert group.mean_score == pytest.approx(group_pdf.score.mean(), abs=1e-12)
    assert not write_plans


def test_null_score_ranks_lowest_and_is_excluded_from_confusion_matrix(spark):
    rows = [
        ("a", 0, None),
        ("a", 1, 0.25),
        ("a", 0, 0.75),
        ("a", None, 0.5),
        ("b", 1, 0.5),
    ]
    metrics = (
        evaluate(create_local_df(spark, SCORES_SCHEMA, rows), ["model"])
        .orderBy("model")
        .collect()
    )
    assert [row[:9] for row in metrics] == [
        ("a", 1, 2, 0, 1, 1, 0, 1 / 3, 0.5),
        ("b", 1, 0, 0, 0, 1, 0, 0.5, None),
    ]


def test_tree_features_are_serialized_as_single_array_column(spark, sent_types):
    df = create_local_df(
        spark, {"age": "int", "sex": "int"}, [(20, 1), (None, 2)]
    ).selectExpr("sex", "struct(*) inputs")
    result_df = map_batches(
        df,
        lambda batch: [np.isnan(batch["age"]), batch["sex"]],
        "gap boolean, own double",
        ["sex"],
    )
    assert result_df.collect() == [(1, False, 1.0), (2, True, 2.0)]
    assert sent_types == [["int", "array<double>"]]
