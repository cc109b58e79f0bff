"""Logistic regression models as native Spark expressions, for scoring and exact feature attribution."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from labourlake.functions.lookups import Code, double_literal, build_lookup_sql
from labourlake.ml.encoding import MAX_INPUTS, Encoding
from labourlake.sources.small import collect_small
from labourlake.variables import FEATURES

INTERCEPT = "intercept"


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability using the sigmoid function."""
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class LinearModel:
    """An additive model whose log-odds are an intercept plus one effect per feature.

    A feature's effect is the coefficient for its code plus its slope times its value. Null counts as a code.
    """

    intercept: float
    code_terms: Mapping[str, Mapping[Code, float]]
    slopes: Mapping[str, float]

    scale = "log_odds"

    @classmethod
    def from_terms(cls, terms: DataFrame) -> LinearModel:
        """Build a model from a table of (term_id, variable, code, coefficient), where a null code marks a slope."""
        model_terms = terms.filter(col("variable").isin(INTERCEPT, *FEATURES))
        intercept = 0.0
        code_terms = defaultdict(lambda: defaultdict(float))
        slopes = defaultdict(float)
        for term in sorted(
            collect_small(model_terms, "model terms", MAX_INPUTS),
            key=lambda term: term.term_id,
        ):
            if term.variable == INTERCEPT:
                intercept += term.coefficient
            elif term.code is None:
                slopes[term.variable] += term.coefficient
            else:
                code_terms[term.variable][term.code] += term.coefficient
        return cls(intercept, dict(code_terms), dict(slopes))

    @classmethod
    def from_fitted(
        cls, model: LogisticRegressionModel, encoding: Encoding
    ) -> LinearModel:
        """Convert an MLlib model that was fitted on the output of `encoding.one_hot`."""
        coefficients = model.coefficients.toArray().tolist()
        code_terms = defaultdict(dict)
        for (name, code), coefficient in zip(encoding.slots, coefficients):
            code_terms[name][code] = coefficient
        slopes = dict(
            zip(encoding.means, coefficients[len(encoding.slots) :], strict=True)
        )
        for name, mean in encoding.means.items():
            code_terms[name][None] = slopes[name] * mean
        return cls(model.intercept, dict(code_terms), slopes)

    def margin(self) -> Column:
        """Return each row's predicted log-odds of informality."""
        effects = [
            self._effect(name) for name in sorted({*self.code_terms, *self.slopes})
        ]
        return expr(" + ".join([double_literal(self.intercept), *effects]))

    def contributions(self, workers: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, each worker's `output`, the shared `baseline`, and per-feature Shapley values in `phi`.

        In an additive model, the Shapley value is the feature's effect minus its mean effect over `workers`.
        """
        effects = {name: self._effect(name) for name in FEATURES}
        means_row = workers.selectExpr(
            *[f"avg({effect}) {name}" for name, effect in effects.items()]
        ).first()
        mean_effects = {name: means_row[name] or 0.0 for name in FEATURES}
        shapley_sql = ", ".join(
            f"{effects[name]} - {double_literal(mean_effects[name])} AS {name}"
            for name in FEATURES
        )
        return workers.select(
            *keep_cols,
            self.margin().alias("output"),
            lit(self.intercept + sum(mean_effects.values())).alias("baseline"),
            expr(f"struct({shapley_sql})").alias("phi"),
        )

    def _effect(self, name: str) -> str:
        term_literals = {
            code: double_literal(term)
            for code, term in self.code_terms.get(name, {}).items()
        }
        effect_sql = build_lookup_sql(name, term_literals, "0D")
        if name in self.slopes:
            return f"({effect_sql} + coalesce({double_literal(self.slopes[name])} * {name}, 0D))"
        return effect_sql
