"""Sensitivity of a tree model's predictions to changes in a single feature."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from labourlake.functions.weights import ratio
from labourlake.ml.trees import (
    Batch,
    TreeModel,
    compute_class_shares,
    map_batches,
    with_inputs,
)
from labourlake.operators.grouping import rank_variables
from labourlake.sources.small import to_ddl, create_local_df
from labourlake.variables import FEATURES, TARGET

_EFFECT_SUMS_SCHEMA = {
    "attribute": "string",
    "code": "bigint",
    "workers": "bigint",
    "scores": "double",
    "to_informal": "bigint",
    "to_formal": "bigint",
}
_ACCURACY_SUMS_SCHEMA = {
    "variable": "string",
    "workers": "bigint",
    "correct": "bigint",
    "lost": "double",
}


def compute_attribute_effects(
    workers: DataFrame, model: TreeModel, codes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """For each attribute and code, compute the mean score and flipped predictions if every worker had that code."""
    scenarios = [(name, code) for name in codes for code in codes[name]]

    def aggregate_batch(batch: Batch) -> list[tuple]:
        base_prediction = model.output(batch) > 0
        sums = []
        for (name, code), margin in zip(scenarios, model.what_if(batch, codes)):
            flipped = ((margin > 0) != base_prediction) & (batch[name] != code)
            scores = np.exp(-np.logaddexp(0, -margin))
            sums.append(
                (
                    name,
                    code,
                    len(margin),
                    scores.sum(),
                    (flipped & ~base_prediction).sum(),
                    (flipped & base_prediction).sum(),
                )
            )
        return list(zip(*sums))

    zero_totals = create_local_df(
        workers.sparkSession,
        _EFFECT_SUMS_SCHEMA,
        [(*scenario, 0, 0.0, 0, 0) for scenario in scenarios],
    )
    return (
        map_batches(with_inputs(workers), aggregate_batch, to_ddl(_EFFECT_SUMS_SCHEMA))
        .union(zero_totals)
        .groupBy("attribute", col("code").cast("int").alias("code"))
        .agg(
            F.sum("workers").alias("workers"),
            ratio(F.sum("scores"), F.sum("workers")).alias("mean_score"),
            F.sum("to_informal").alias("to_informal"),
            F.sum("to_formal").alias("to_formal"),
        )
    )


def _compute_value_distributions(
    workers: DataFrame, model: TreeModel
) -> dict[str, dict[float, float]]:
    """Bin each feature at the model's split points and map each non-empty bin's lower edge to its share."""
    # NumPy sorts NaN last, so nulls get their own bin.
    bin_edges = {name: [*model.breakpoints(name), math.nan] for name in FEATURES}

    def assign_bins(batch: Batch) -> list[np.ndarray]:
        return [
            np.searchsorted(bin_edges[name], batch[name], side="right") - 1
            for name in FEATURES
        ]

    shares = compute_class_shares(
        with_inputs(workers), assign_bins, [len(bin_edges[name]) for name in FEATURES]
    )
    return {
        name: {
            value: share
            for value, share in zip(bin_edges[name], bin_shares)
            if share > 0
        }
        for name, bin_shares in zip(FEATURES, shares)
    }


def compute_permutation_importance(workers: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the drop in accuracy when each feature's values are randomly permuted across workers.

    The result is the exact expectation: each value is applied to every worker and weighted by its
    share. This requires no shuffle of the worker rows and has no sampling noise.
    """
    shares = _compute_value_distributions(workers, model)
    scenarios = [(name, share) for name in FEATURES for share in shares[name].values()]
    overrides = {name: list(shares[name]) for name in FEATURES}

    def aggregate_batch(batch: Batch) -> list[tuple]:
        is_informal = batch[TARGET] == 1
        num_correct = np.count_nonzero((model.output(batch) > 0) == is_informal)
        added_errors = dict.fromkeys(FEATURES, 0.0)
        for (name, share), margin in zip(scenarios, model.what_if(batch, overrides)):
            added_errors[name] += share * (
                num_correct - np.count_nonzero((margin > 0) == is_informal)
            )
        return list(
            zip(
                *[
                    (name, len(is_informal), num_correct, added_errors[name])
                    for name in FEATURES
                ]
            )
        )

    zero_totals = create_local_df(
        workers.sparkSession,
        _ACCURACY_SUMS_SCHEMA,
        [(name, 0, 0, 0.0) for name in FEATURES],
    )
    total_workers = F.sum("workers")
    return (
        map_batches(
            with_inputs(workers, TARGET), aggregate_batch, to_ddl(_ACCURACY_SUMS_SCHEMA)
        )
        .union(zero_totals)
        .groupBy("variable")
        .agg(
            total_workers.alias("workers"),
            ratio(F.sum("correct"), total_workers).alias("base_accuracy"),
            ratio(F.sum("correct") - F.sum("lost"), total_workers).alias(
                "scrambled_accuracy"
            ),
            ratio(F.sum("lost"), total_workers).alias("accuracy_drop"),
        )
        .select("*", rank_variables("accuracy_drop"))
    )
