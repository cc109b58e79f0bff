"""Batched fitting of all the logistic regression models in a cross-validation.

MLlib would re-encode and re-cache the data for every fold and hyperparameter value, then scan it
separately for each model. Here it is cached once, and each pass sums the losses and gradients of all
models. The objective, scaling, initialisation and stopping criteria match `fit_logistic`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labourlake.ml.classifiers import LOGISTIC_SETTINGS, TrainingSet
from labourlake.ml.encoding import Encoding
from labourlake.ml.lbfgs import Evaluation, minimise_all
from labourlake.ml.linear import probability
from labourlake.session import cached

# Approximate maximum number of elements in a block once it is unpacked into a dense matrix.
BLOCK_CELLS = 1 << 17
# Fixed-point scale for fractional parts. Block results are summed as integers so the total is order-independent.
_PARTS = 1 << 40
# The log-odds above which the loss is linear, and how many clipped factors can be multiplied per log without overflow.
_CERTAIN, _FACTORS_PER_LOG = 40, 16


def _count_shared_columns(encoding: Encoding) -> int:
    """Count the shared design matrix columns: one-hot slots, numeric features, null indicators and the intercept."""
    return len(encoding.slots) + 2 * len(encoding.means) + 1


@dataclass(frozen=True)
class _FitProblem:
    """One model's optimisation problem. Its parameters are one coefficient per standardised input, then the intercept."""

    held_out: int
    training: TrainingSet
    c: float
    # Per model input: the shared column index, the mean, and the inverse standard deviation (0 if constant).
    columns: list[int]
    centres: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(
        cls,
        held_out: int,
        training: TrainingSet,
        c: float,
        shared_encoding: Encoding,
        sum_squares: Sequence[float],
    ) -> _FitProblem:
        """Build the problem. `sum_squares` holds each numeric feature's sum of squared deviations in `training`."""
        encoding = training.encoding
        n_rows = training.size
        indices = {
            column: index
            for index, column in enumerate(
                [*shared_encoding.slots, *shared_encoding.means]
            )
        }
        counts = np.array(
            [encoding.counts[name][code] for name, code in encoding.slots], float
        )
        stddevs = np.sqrt(
            np.r_[counts * (n_rows - counts) / n_rows, sum_squares] / (n_rows - 1)
        )
        scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        centres = np.r_[counts / n_rows, list(encoding.means.values())]
        return cls(
            held_out,
            training,
            c,
            [indices[column] for column in [*encoding.slots, *encoding.means]],
            centres,
            scales,
        )

    def start(self) -> np.ndarray:
        positives = self.training.positives
        return np.r_[
            np.zeros_like(self.scales),
            math.log(positives / (self.training.size - positives)),
        ]

    def shared_terms(self, params: np.ndarray, n_cols: int) -> np.ndarray:
        """Map `params` to one weight per shared column. Unseen codes get 0, and nulls use this model's training mean."""
        weights, (null_slice, numeric_slice, means) = (
            np.zeros(n_cols),
            self._imputation(),
        )
        coefficients = params[:-1] * self.scales
        weights[-1] = params[-1] - coefficients @ self.centres
        weights[self.columns], weights[null_slice] = (
            coefficients,
            coefficients[numeric_slice] * means,
        )
        return weights

    def objective(
        self, params: np.ndarray, loss: float, shared_gradient: np.ndarray
    ) -> Evaluation:
        """Compute the L2-regularised mean loss and its gradient from the summed `loss` and its gradient per shared column."""
        n_rows, (null_slice, numeric_slice, means) = (
            self.training.size,
            self._imputation(),
        )
        coefficients = params[:-1] * self.scales
        model_gradient = shared_gradient[self.columns]
        model_gradient[numeric_slice] += shared_gradient[null_slice] * means
        gradient = (
            model_gradient - self.centres * shared_gradient[-1] + coefficients / self.c
        ) * self.scales
        return (loss + coefficients @ coefficients / (2 * self.c)) / n_rows, np.r_[
            gradient, shared_gradient[-1]
        ] / n_rows

    def _imputation(self) -> tuple[slice, slice, np.ndarray]:
        """Return the null indicators' slice of the shared columns, the numeric coefficients' slice, and the numeric means."""
        n_numeric = len(self.training.encoding.means)
        numeric_slice = slice(len(self.columns) - n_numeric, None)
        return slice(-1 - n_numeric, -1), numeric_slice, self.centres[numeric_slice]


def _build_fold_blocks(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Pack rows into single-fold blocks, serialising labels, slot indices and numeric features as binary arrays."""
    cardinalities = [len(codes) for codes in encoding.counts.values()]
    n_cols = _count_shared_columns(encoding)
    slot_offsets = np.cumsum([0, *cardinalities])[:-1]
    max_rows = math.ceil(BLOCK_CELLS / n_cols)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            blocks = []
            for fold in np.unique(matrix[:, 0]):
                fold_rows = matrix[matrix[:, 0] == fold, 1:]
                for block in np.array_split(
                    fold_rows, math.ceil(len(fold_rows) / max_rows)
                ):
                    labels, indices, values = np.hsplit(
                        block, [1, 1 + len(cardinalities)]
                    )
                    arrays = (
                        labels.astype(np.int8),
                        (indices + slot_offsets).astype(np.min_scalar_type(n_cols)),
                        values,
                    )
                    blocks.append((int(fold), *[array.tobytes() for array in arrays]))
            if blocks:
                yield pa.record_batch(
                    [*map(pa.array, zip(*blocks))],
                    ["fold", "labels", "slots", "numbers"],
                )

    indexed_cols = [encoding.indexed()[name].alias(name) for name in encoding.counts]
    selected = df.select(
        "fold", col("label").cast("double"), *indexed_cols, *encoding.means
    )
    return selected.mapInArrow(
        pack, "fold bigint, labels binary, slots binary, numbers binary"
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], n_cols: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the fold, labels and dense design matrix of each block from `_build_fold_blocks`."""
    for block in (block for batch in batches for block in zip(*batch.columns)):
        fold, label_bytes, slot_bytes, numeric_bytes = (
            value.as_py() for value in block
        )
        n_rows = len(label_bytes)
        inputs = np.zeros((n_rows, n_cols))
        values = np.frombuffer(numeric_bytes).reshape(n_rows, -1)
        indices = (
            np.frombuffer(slot_bytes, np.min_scalar_type(n_cols)).reshape(n_rows, -1)
            + n_cols * np.arange(n_rows)[:, None]
        )
        inputs.ravel()[indices.ravel()] = 1
        is_null = np.isnan(values)
        numeric_inputs = np.hstack(
            [np.where(is_null, 0, values), is_null, np.ones((n_rows, 1))]
        )
        inputs[:, -numeric_inputs.shape[1] :] = numeric_inputs
        yield fold, np.frombuffer(label_bytes, np.int8), inputs


def _compute_losses_and_gradients(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per model in `weights`: the log loss summed over `inputs`, followed by its gradient."""
    signs = 1.0 - 2 * labels
    # Log-odds of the incorrect class for each row.
    error_margins = weights @ inputs.T * signs
    clipped_margins = np.minimum(error_margins, _CERTAIN)
    odds = np.exp(clipped_margins)
    factors = 1 + odds
    products = np.multiply.reduceat(
        factors, np.arange(0, len(labels), _FACTORS_PER_LOG), axis=1
    )
    losses = np.log(products).sum(1) + (error_margins - clipped_margins).sum(1)
    return np.column_stack([losses, odds / factors * signs @ inputs])


def _aggregate_losses_and_gradients(
    blocks: DataFrame, weights: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    """Sum `_compute_losses_and_gradients` over all blocks, excluding each model's `held_out` fold."""
    n_models, n_cols = weights.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, n_models, 1 + n_cols), np.int64)
        for fold, labels, inputs in _unpack_blocks(batches, n_cols):
            trains_on_fold = held_out != fold
            fractional_parts, integer_parts = np.modf(
                _compute_losses_and_gradients(inputs, labels, weights[trains_on_fold])
            )
            totals[:, trains_on_fold] += np.rint(
                [integer_parts, fractional_parts * _PARTS]
            ).astype(np.int64)
        yield pa.record_batch([[totals.tobytes()]], ["totals"])

    partial_sums = [
        np.frombuffer(totals, np.int64)
        for (totals,) in blocks.mapInArrow(
            aggregate_partition, "totals binary"
        ).collect()
    ]
    integer_sums, fractional_sums = sum(partial_sums).reshape(2, n_models, -1)
    return integer_sums + fractional_sums / _PARTS


def _sum_squared_deviations(
    df: DataFrame, columns: Iterable[str], n_folds: int
) -> list[list[float]]:
    """For each fold, compute each column's sum of squared deviations with that fold held out."""

    def build_sql(name: str, fold: int) -> str:
        value = f"IF(fold != {fold}, {name}, NULL)"
        return f"coalesce(var_pop({value}) * count({value}), 0)"

    stats = df.selectExpr(
        "count(*)",
        *[build_sql(name, fold) for fold, name in product(range(n_folds), columns)],
    ).first()
    return np.reshape(stats[1:], (n_folds, -1)).tolist()


def _predict_margins(blocks: DataFrame, weights: np.ndarray) -> DataFrame:
    """Predict each row's log-odds for each `setting`, using the model that held out the row's fold."""
    n_settings, _, n_cols = weights.shape

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, labels, inputs in _unpack_blocks(batches, n_cols):
            margins = (weights[:, fold] @ inputs.T).ravel()
            keys = [
                np.arange(n_settings).repeat(len(labels)),
                np.full(len(margins), fold),
            ]
            yield pa.record_batch(
                [*keys, np.tile(labels, n_settings), margins],
                ["setting", "fold", "label", "margin"],
            )

    return blocks.mapInArrow(
        predict_partition, "setting bigint, fold bigint, label tinyint, margin double"
    )


@contextmanager
def held_out_scores(
    whole: TrainingSet, outside: Sequence[TrainingSet], settings: Sequence[float]
) -> Iterator[DataFrame]:
    """Yield a DataFrame with every row's `label` and out-of-fold `score` for each `c` in `settings`.

    `whole` is the full training set, and `outside[k]` is the training set with fold k held out.
    The `setting` column is the index of `c` in `settings`.
    """
    encoding = whole.encoding
    n_cols = _count_shared_columns(whole.encoding)
    sum_squares = _sum_squared_deviations(whole.rows, encoding.means, len(outside))
    if not np.isfinite(sum_squares).all():
        raise ValueError("Numeric features must be finite or null.")
    problems = [
        _FitProblem.of(fold, train, c, encoding, sum_squares[fold])
        for c, (fold, train) in product(settings, enumerate(outside))
    ]
    with cached(_build_fold_blocks(whole.rows, encoding)) as blocks:
        coalesced = blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)

        def evaluate(
            params_by_model: Mapping[int, np.ndarray],
        ) -> dict[int, Evaluation]:
            weights = np.array(
                [
                    problems[i].shared_terms(params, n_cols)
                    for i, params in params_by_model.items()
                ]
            )
            sums = _aggregate_losses_and_gradients(
                coalesced,
                weights,
                np.array([problems[i].held_out for i in params_by_model]),
            )
            return {
                i: problems[i].objective(params_by_model[i], row[0], row[1:])
                for i, row in zip(params_by_model, sums)
            }

        initial_params = [problem.start() for problem in problems]
        fitted_params = minimise_all(
            evaluate,
            initial_params,
            LOGISTIC_SETTINGS["maxIter"],
            LOGISTIC_SETTINGS["tol"],
        )
        fitted_weights = np.array(
            [
                problem.shared_terms(params, n_cols)
                for problem, params in zip(problems, fitted_params)
            ]
        )
        margins = _predict_margins(
            blocks, fitted_weights.reshape(len(settings), len(outside), n_cols)
        )
        yield margins.withColumn("score", probability(col("margin")))
