"""Tree ensembles represented as lists of leaves: scoring, what-if analysis and exact Shapley values.

A SQL expression scales poorly to hundreds of leaves, and joining them to every worker would be a
cross join. Instead, the size-checked model is sent to the executors, which apply it to Arrow batches
with NumPy. Spark handles the aggregations across all workers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.types import StructType

from labourlake.sources.small import collect_small
from labourlake.variables import FEATURES

# A columnar batch of workers: maps each feature to an array of doubles, with NaN for null.
Batch = Mapping[str, np.ndarray]

MAX_LEAVES = 250_000
# A pattern is a bitmask with one bit for each feature that a leaf has a condition on.
PATTERN_BITS = len(FEATURES)
# Number of pattern pairs to process per chunk when computing Shapley values.
PAIRS_PER_STEP = 1 << 22

# Entry [a, b] is the fraction of feature permutations in which `a` given features all precede `b` others.
_SHAPLEY_WEIGHTS = np.array(
    [
        [1 / math.comb(a + b, a) for b in range(PATTERN_BITS + 1)]
        for a in range(PATTERN_BITS + 1)
    ]
)


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: the value must be within the inclusive bounds and in `codes`, if given."""

    low: float = -math.inf
    high: float = math.inf
    takes_null: bool = True
    codes: frozenset[int] | None = None

    def __and__(self, other: Condition) -> Condition:
        code_sets = [codes for codes in (self.codes, other.codes) if codes is not None]
        return Condition(
            max(self.low, other.low),
            min(self.high, other.high),
            self.takes_null and other.takes_null,
            frozenset.intersection(*code_sets) if code_sets else None,
        )

    def holds(self, values: np.ndarray) -> np.ndarray:
        mask = (values >= self.low) & (values <= self.high)
        if self.codes is not None:
            mask &= np.isin(values, list(self.codes))
        return mask | np.isnan(values) if self.takes_null else mask


@dataclass(frozen=True)
class Leaf:
    """A leaf value and the conditions, one per feature, that a row must satisfy to reach it."""

    value: float
    conditions: Mapping[str, Condition]

    def gives(self, patterns: np.ndarray) -> np.ndarray:
        """Return the leaf value for patterns with every bit set, else 0. Bit i represents condition i."""
        return self.value * (patterns == (1 << len(self.conditions)) - 1)


def add_condition(
    conditions: Mapping[str, Condition], name: str, condition: Condition
) -> dict[str, Condition]:
    """Return a copy of `conditions` that also requires `condition` on the feature `name`."""
    return {**conditions, name: conditions.get(name, Condition()) & condition}


def map_batches(
    workers: DataFrame,
    batch_fn: Callable[[Batch], Sequence],
    schema: str,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch of the numeric struct column `inputs`.

    `batch_fn` returns one array per column of `schema`. If `passthrough` columns are given, the arrays
    are appended after them and must have one value per input row. Otherwise they may have any length.
    """
    output_schema = StructType(
        [*workers.select(*passthrough).schema, *StructType.fromDDL(schema)]
    )
    output_columns = output_schema.names
    features = workers.schema["inputs"].dataType.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_values = batch["inputs"].flatten().to_numpy(zero_copy_only=False)
            arrays = dict(
                zip(features, flat_values.reshape(len(batch), len(features)).T.copy())
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *map(pa.array, batch_fn(arrays))], output_columns
            )

    # Spark recomputes the size of every Arrow column after each row, so pack the features into one array column.
    inputs = array(*[col("inputs")[name].cast("double") for name in features]).alias(
        "inputs"
    )
    return workers.select(*passthrough, inputs).mapInArrow(
        process_batches, output_schema
    )


def with_inputs(workers: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the `inputs` struct required by `map_batches`, holding the unmodified features and `extra_columns`."""
    return workers.withColumn(
        "inputs", expr(f"struct({', '.join([*FEATURES, *extra_columns])})")
    )


def compute_class_shares(
    workers: DataFrame,
    classify: Callable[[Batch], Iterable[np.ndarray]],
    num_classes: Sequence[int],
) -> list[np.ndarray]:
    """Compute the share of workers in each class, for several classifications in one pass.

    For each classification, `classify` returns the workers' class indices and `num_classes` gives the
    number of classes. At most one count per class is collected, regardless of the number of workers.
    """
    if not num_classes:
        return []

    def count_classes(batch: Batch) -> list[np.ndarray]:
        counts = np.concatenate(
            [
                np.bincount(class_ids, minlength=n)
                for class_ids, n in zip(classify(batch), num_classes)
            ]
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    class_counts = (
        map_batches(workers, count_classes, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(sum(num_classes))
    totals[class_counts["cell"].to_numpy()] = class_counts["n"].to_numpy()
    return [
        counts / max(counts.sum(), 1)
        for counts in np.split(totals, np.cumsum(num_classes)[:-1])
    ]


def _compute_shapley_values(
    num_features: int, patterns: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of a leaf's indicator function, indexed by [feature, pattern].

    `shares` is the background distribution of `patterns`. A hybrid of a worker's row and a background
    row reaches the leaf only if it takes each feature from a row that satisfies that feature's condition.
    """
    unmet = 1.0 - (patterns[:, None] >> np.arange(num_features) & 1)
    num_unmet = unmet.sum(1).astype(int)
    normalised_unmet = unmet / np.maximum(num_unmet, 1)[:, None]
    values = np.empty((len(patterns), num_features))
    chunk_size = max(PAIRS_PER_STEP // max(len(patterns), 1), 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(patterns), chunk_size)
    ):
        reachable = (patterns[chunk, None] | patterns) == (1 << num_features) - 1
        weights = reachable * _SHAPLEY_WEIGHTS[num_unmet[chunk]][:, num_unmet] * shares
        values[chunk] = (
            weights @ normalised_unmet
            - weights.sum(1, keepdims=True) * normalised_unmet[chunk]
        )
    return values.T


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose output, on `scale`, is the sum of the values of the leaves that a row reaches."""

    leaves: Sequence[Leaf]
    scale: str = "log_odds"

    @classmethod
    def from_leaves(cls, table: DataFrame) -> TreeModel:
        """Load a model from a table of leaves with range conditions. Unknown features are treated as null."""
        leaves = []
        for row in sorted(
            collect_small(table, "leaves", MAX_LEAVES), key=lambda row: row.leaf_id
        ):
            conditions, reachable = {}, True
            for condition in row.conditions:
                name, low, high, takes_null = condition or (None,) * 4
                if name in FEATURES:
                    bounds = (
                        -math.inf if low is None else low,
                        math.inf if high is None else high,
                    )
                    conditions = add_condition(
                        conditions, name, Condition(*bounds, bool(takes_null))
                    )
                elif not takes_null:
                    reachable = False
            if reachable:
                leaves.append(Leaf(row.leaf_value, conditions))
        return cls(leaves)

    def breakpoints(self, name: str) -> list[float]:
        """Return a feature's sorted split points, from -inf. Every condition is constant from one until the next."""
        conditions = [
            leaf.conditions[name] for leaf in self.leaves if name in leaf.conditions
        ]
        intervals = [(condition.low, condition.high) for condition in conditions]
        intervals += [
            (code, code) for condition in conditions for code in condition.codes or ()
        ]
        return sorted(
            {
                -math.inf,
                *(
                    edge
                    for low, high in intervals
                    for edge in (low, math.nextafter(high, math.inf))
                ),
            }
        )

    def output(self, batch: Batch) -> np.ndarray:
        """Return the sum of leaf values for each worker."""
        total = np.zeros(len(batch[FEATURES[0]]))
        for leaf, pattern in self._patterns(batch):
            total += leaf.gives(pattern)
        return total

    def what_if(
        self, batch: Batch, overrides: Mapping[str, Sequence[float]]
    ) -> Iterator[np.ndarray]:
        """For each feature and value in `overrides`, yield the model outputs with that feature set to that value."""
        num_rows = len(batch[FEATURES[0]])
        leaf_results = [
            (leaf, pattern, leaf.gives(pattern))
            for leaf, pattern in self._patterns(batch)
        ]
        for name, values in overrides.items():
            # Sum each worker's leaf outputs by condition on this feature, assuming that the condition holds.
            outputs_by_condition = defaultdict(partial(np.zeros, num_rows))
            for leaf, pattern, leaf_output in leaf_results:
                if name in leaf.conditions:
                    outputs_by_condition[leaf.conditions[name]] += leaf.gives(
                        pattern | (1 << list(leaf.conditions).index(name))
                    )
                else:
                    outputs_by_condition[Condition()] += leaf_output
            for value in np.array(values, dtype=float):
                yield sum(
                    (
                        output
                        for condition, output in outputs_by_condition.items()
                        if condition.holds(value)
                    ),
                    np.zeros(num_rows),
                )

    def contributions(
        self, workers: DataFrame, passthrough: Sequence[str]
    ) -> DataFrame:
        """Compute each worker's `output`, the shared `baseline` and the per-feature Shapley values in `phi`.

        The values are exact, with all of `workers` as the background dataset. A leaf's output depends
        only on which of its conditions a row satisfies, so one pass counts those patterns and a second
        looks up each worker's values by pattern. This avoids a self-join. `workers` must have an
        `inputs` column.
        """
        distributions = self._pattern_shares(workers)
        lookup_tables = [
            (
                patterns,
                leaf.value
                * _compute_shapley_values(len(leaf.conditions), patterns, shares),
            )
            for leaf, (patterns, shares) in zip(self.leaves, distributions)
        ]
        baseline = sum(
            leaf.gives(patterns) @ shares
            for leaf, (patterns, shares) in zip(self.leaves, distributions)
        )

        def compute_contributions(batch: Batch) -> list[np.ndarray]:
            output = np.zeros(len(batch[FEATURES[0]]))
            phi = {name: np.zeros_like(output) for name in FEATURES}
            pattern_to_index = np.zeros(1 << PATTERN_BITS, np.intp)
            for (leaf, pattern), (patterns, table) in zip(
                self._patterns(batch), lookup_tables
            ):
                output += leaf.gives(pattern)
                pattern_to_index[patterns] = np.arange(len(patterns))
                indices = pattern_to_index.take(pattern)
                for name, shapley_values in zip(leaf.conditions, table):
                    phi[name] += shapley_values.take(indices)
            return [output, *phi.values()]

        schema = ", ".join(
            ["output double", *[f"phi_{name} double" for name in FEATURES]]
        )
        return map_batches(workers, compute_contributions, schema, passthrough).select(
            *passthrough,
            "output",
            lit(float(baseline)).alias("baseline"),
            expr(
                f"struct({', '.join(f'phi_{name} AS {name}' for name in FEATURES)})"
            ).alias("phi"),
        )

    def _pattern_shares(
        self, workers: DataFrame
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each leaf's observed patterns and their shares. The result size is bounded by the model size."""
        if not self.leaves:
            return []

        def count_patterns(batch: Batch) -> list[np.ndarray]:
            counts = [np.bincount(pattern) for _, pattern in self._patterns(batch)]
            keys = [
                leaf_index << PATTERN_BITS | np.flatnonzero(leaf_counts)
                for leaf_index, leaf_counts in enumerate(counts)
            ]
            return [
                np.concatenate(keys),
                np.concatenate(
                    [leaf_counts[leaf_counts > 0] for leaf_counts in counts]
                ),
            ]

        totals = (
            map_batches(workers, count_patterns, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
            .sort_by("cell")
        )
        keys, counts = (column.to_numpy() for column in totals.columns)
        leaf_offsets = np.searchsorted(
            keys, np.arange(1, len(self.leaves)) << PATTERN_BITS
        )
        shares = counts / max(counts.sum() / len(self.leaves), 1)
        return list(
            zip(
                np.split(keys % (1 << PATTERN_BITS), leaf_offsets),
                np.split(shares, leaf_offsets),
            )
        )

    def _patterns(self, batch: Batch) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Yield each leaf with every worker's pattern, where bit i is set if the worker satisfies condition i."""
        num_rows, mask_cache = len(batch[FEATURES[0]]), {}
        for leaf in self.leaves:
            pattern = np.zeros(num_rows, np.uint16)
            for bit, (name, condition) in enumerate(leaf.conditions.items()):
                if (name, condition) not in mask_cache:
                    mask_cache[name, condition] = condition.holds(batch[name]).astype(
                        np.uint16
                    )
                pattern |= mask_cache[name, condition] << bit
            yield leaf, pattern
