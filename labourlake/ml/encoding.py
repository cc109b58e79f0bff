"""Feature selection, and feature encoding based on statistics from the training data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    expr,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from labourlake.functions.lookups import Code, double_literal, build_lookup_sql
from labourlake.sources.small import collect_small, to_ddl, create_local_df
from labourlake.variables import (
    CATEGORICAL_FEATURES,
    INCOMES,
    NUMERIC_FEATURES,
    PROXY_TARGET,
    TARGET,
    TARGET_INPUTS,
)

MAX_INPUTS = 10_000
_ENCODING_SCHEMA = {
    "variable": "string",
    "code": "int",
    "workers": "bigint",
    "mean": "double",
}


@dataclass(frozen=True)
class Features:
    """A model's feature columns. Columns that leak the target require `allow_leakage`."""

    numeric: Sequence[str] = tuple(NUMERIC_FEATURES)
    categorical: Sequence[str] = tuple(CATEGORICAL_FEATURES)
    allow_leakage: bool = False

    def __post_init__(self) -> None:
        leaky_cols = sorted(
            {*INCOMES, *TARGET_INPUTS, TARGET, PROXY_TARGET}.intersection(self.names)
        )
        if leaky_cols and not self.allow_leakage:
            raise ValueError(
                f"These columns give the target away and are no features: {', '.join(leaky_cols)}"
            )

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]


DEFAULT_FEATURES = Features()


def _group_by_feature_code(df: DataFrame, features: Features, *by: str) -> GroupedData:
    """Unpivot the features and group on `by`, `variable` and `code`. Numeric features have a `value` and a null code."""
    stack_args = [
        f"'{name}', {name}, CAST(NULL AS DOUBLE)" for name in features.categorical
    ]
    stack_args += [
        f"'{name}', CAST(NULL AS INT), CAST({name} AS DOUBLE)"
        for name in features.numeric
    ]
    unpivoted = df.selectExpr(
        *by,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (variable, code, value)",
    )
    return unpivoted.groupBy(*by, "variable", "code")


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: training counts per code for categorical features, and means for numeric features.

    Features are sorted by name and codes ascending, nulls first. This order determines the indices of `slots`.
    """

    counts: Mapping[str, Mapping[Code, int]]
    means: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Features) -> Encoding:
        """Compute code counts and means in one pass. An all-null numeric feature gets a mean of 0."""
        summary = _group_by_feature_code(train_df, features).agg(
            F.count("*"), avg("value")
        )
        return cls._from_rows(
            collect_small(summary, "model inputs", MAX_INPUTS), features.numeric
        )

    @classmethod
    def fit_outside(
        cls, df: DataFrame, features: Features, folds: Sequence[int]
    ) -> list[Encoding]:
        """Fit one encoding per fold in a single pass, each equivalent to `fit` with that fold held out."""
        fold_stats = _group_by_feature_code(df, features, "fold").agg(
            F.count("*").alias("workers"),
            F.sum("value").alias("total"),
            F.count("value").alias("known"),
        )

        def aggregate_other_folds(fold: int) -> Column:
            count, total, n_non_null = (
                F.sum(when(col("fold") != fold, col(name)))
                for name in fold_stats.columns[-3:]
            )
            return struct(
                count.alias("workers"), try_divide(total, n_non_null).alias("mean")
            )

        summary = fold_stats.groupBy("variable", "code").agg(
            array(*map(aggregate_other_folds, folds))
        )
        rows_by_fold = [[] for _ in folds]
        for name, code, train_stats in collect_small(
            summary, "model inputs", MAX_INPUTS
        ):
            for fold_rows, (count, mean) in zip(rows_by_fold, train_stats):
                if count:
                    fold_rows.append((name, code, count, mean))
        return [
            cls._from_rows(fold_rows, features.numeric) for fold_rows in rows_by_fold
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Load an encoding written by `save`."""
        rows = collect_small(
            spark.read.schema(to_ddl(_ENCODING_SCHEMA)).parquet(path),
            "model inputs",
            MAX_INPUTS,
        )
        return cls._from_rows(
            rows, [row.variable for row in rows if row.mean is not None]
        )

    @classmethod
    def _from_rows(
        cls, rows: Iterable[Sequence], numeric_cols: Iterable[str]
    ) -> Encoding:
        counts = {}
        means = dict.fromkeys(sorted(numeric_cols), 0.0)
        for name, code, count, mean in sorted(
            rows, key=lambda row: (row[0], row[1] is not None, row[1])
        ):
            if name in means:
                means[name] = mean or 0.0
            else:
                counts.setdefault(name, {})[code] = count
        return cls(counts, means)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per slot and per numeric feature, overwriting any existing encoding."""
        rows = [
            (name, code, self.counts[name][code], None) for name, code in self.slots
        ]
        rows += [(name, None, None, mean) for name, mean in self.means.items()]
        create_local_df(spark, _ENCODING_SCHEMA, rows).coalesce(1).write.parquet(
            path, mode="overwrite"
        )

    @property
    def slots(self) -> list[tuple[str, Code]]:
        """The (feature, code) pairs that have a one-hot indicator, in index order."""
        return [(name, code) for name, codes in self.counts.items() for code in codes]

    def without_base_codes(self) -> Encoding:
        """Drop each feature's most frequent non-null code, making it the reference category."""
        counts = {}
        for name, codes in self.counts.items():
            non_null_codes = [code for code in codes if code is not None]
            base_codes = [max(non_null_codes, key=codes.get)] if non_null_codes else []
            counts[name] = {
                code: count for code, count in codes.items() if code not in base_codes
            }
        return Encoding(counts, self.means)

    def slot_numbers(self) -> Column:
        """Return each row's active slot indices in ascending order, skipping codes unseen in training."""
        indices = {slot: str(index) for index, slot in enumerate(self.slots)}
        lookups = [
            build_lookup_sql(name, {code: indices[name, code] for code in codes}, "-1")
            for name, codes in self.counts.items()
        ]
        return expr(
            f"array_remove(CAST(array({', '.join(lookups)}) AS ARRAY<INT>), -1)"
        )

    def imputed(self) -> dict[str, Column]:
        """Return the unscaled numeric features, with nulls imputed using the training mean."""
        return {
            name: expr(f"coalesce({name}, {double_literal(mean)})")
            for name, mean in self.means.items()
        }

    def indexed(self) -> dict[str, Column]:
        """Return category indices and imputed numeric features for tree models. Unseen codes map to the mode."""
        indexed_cols = {}
        for name, codes in self.counts.items():
            indices = {code: f"{index}D" for index, code in enumerate(codes)}
            indexed_cols[name] = expr(
                build_lookup_sql(name, indices, indices[max(codes, key=codes.get)])
            )
        return {**indexed_cols, **self.imputed()}

    def indexed_vector(self) -> Column:
        """Assemble `indexed` into an MLlib `features` vector, with nominal metadata so trees treat codes as unordered."""
        nominal = [
            {"idx": index, "num_vals": len(codes)}
            for index, codes in enumerate(self.counts.values())
        ]
        attributes = {
            "attrs": {"nominal": nominal},
            "num_attrs": len(self.counts) + len(self.means),
        }
        return array_to_vector(array(*self.indexed().values())).alias(
            "features", metadata={"ml_attr": attributes}
        )

    def one_hot(self, df: DataFrame, keep_cols: Sequence[str] = ("*",)) -> DataFrame:
        """Impute numeric features, then return `keep_cols` and a sparse `features` vector for linear models.

        The vector contains the one-hot slots followed by the numeric features.
        """
        df = df.withColumns(self.imputed())
        size = len(self.slots) + len(self.means)
        numeric_indices = array(*map(lit, range(len(self.slots), size))).cast(
            "array<int>"
        )
        sparse_struct = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(size).alias("size"),
            concat("slots", numeric_indices).alias("indices"),
            concat(array_repeat(lit(1.0), F.size("slots")), array(*self.means)).alias(
                "values"
            ),
        )
        keep_schema = df.select(*keep_cols).schema
        encoded = df.withColumn("slots", self.slot_numbers()).select(
            *keep_schema.names, sparse_struct.alias("features")
        )
        vector_field = StructField(
            "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
        )
        # Spark SQL cannot cast a struct to a vector, but both have the same Arrow representation.
        return encoded.mapInArrow(
            lambda batches: batches, StructType([*keep_schema, vector_field])
        )
