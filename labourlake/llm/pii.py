"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict rules find definite matches. Loose patterns generate many more candidates, which the trees score
on format and context features. A calibrated threshold per PII kind selects the ones to redact.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
)

from labourlake.llm.frames import (
    attach,
    bounded_sample,
    deduplicate_by_key,
    get_document_texts,
)
from labourlake.llm.pii_candidates import KINDS, candidates
from labourlake.llm.pii_examples import generate_annotated_texts
from labourlake.llm.scratch import ScratchTables
from labourlake.sources.small import create_local_df

ANNOTATED_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "spans": "array<struct<kind: string, start: int, end: int>>",
}
SPAN_KEY = ["doc_id", "kind", "start", "end"]

# Context words that precede personal data, a credential, or a non-personal identifier.
PERSONAL_CUES = "account|address|amex|call|card|contact|cpf|e?mail|fax|host|iban|ip|mastercard|mobile|phone|ssn|tel|visa"
SECRET_CUES = "auth|bearer|key|passwd|password|pwd|secret|token"
NON_PII_CUES = "checksum|commit|doi|hash|invoice|isbn|md5|order|part|serial|sha[0-9]*|sku|ticket|tracking|version"
# Words that introduce a website, as in "more at example.com", and could be mistaken for an email's local part.
SITE_CUES = (
    "available|details|find|found|here|hosted|information|it|live|located|look|looked|looking|more|now|online|out|"
    "page|published|site|them|up|us|website|work|worked|working|works"
)

CALIBRATION_FOLDS = 4
# The F-beta weight: how many times more costly a false negative is than a false positive.
RECALL_WEIGHT = 2.0
DEFAULT_THRESHOLD = 0.5


def _build_feature_vector() -> Column:
    value = col("value")
    before = lower("before")
    after = col("after")

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", ""))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?<![a-z])({cues})(\W+[a-z]+)?\W*$")

    format_features = [
        *[col("kind") == kind for kind in KINDS],
        col("is_valid"),
        length(value),
        *map(count_chars, ["0-9", "A-Za-z", " ", ".", "\\-", "/", "()"]),
        count_chars("0-9") / length(value),
        count_chars("a-z") / length(value),
        regexp_count(value, lit("[0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        value.rlike("^[0+]"),
        value.rlike("(?<![0-9])(19|20)[0-9]{2}(?![0-9])"),
        value.rlike(rf"(?i)^({SITE_CUES}) at | at www\b"),
    ]
    context_features = [
        *map(is_preceded_by, [PERSONAL_CUES, SECRET_CUES, NON_PII_CUES]),
        before.rlike(r"(\w|[0-9][.,/-])\z"),
        after.rlike(r"^(\w|[.,/-][0-9])"),
    ]
    return array_to_vector(
        array(
            *[
                feature.cast("double")
                for feature in [*format_features, *context_features]
            ]
        )
    )


def _with_margins(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )


def _find_best_threshold(buckets: list[Row]) -> float:
    """Return the threshold that maximises the F-beta score, midway between two adjacent bucket probabilities.

    `buckets` must be sorted by descending probability.
    """
    true_positives, predicted_positives = np.cumsum(
        [(bucket.hits, bucket.spans) for bucket in buckets], axis=0
    ).T
    if not true_positives[-1]:
        return DEFAULT_THRESHOLD
    best_index = np.argmax(
        true_positives / (RECALL_WEIGHT**2 * true_positives[-1] + predicted_positives)
    )
    probabilities = [*(bucket.probability for bucket in buckets), 0.0]
    return (probabilities[best_index] + probabilities[best_index + 1]) / 2


@dataclass(frozen=True)
class PiiModel:
    """A GBT classifier, its margin-to-probability calibration, and a probability threshold per PII kind."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]

    @classmethod
    def standard(cls, spark: SparkSession) -> Self:
        """Train the default model on the synthetic texts from `pii_examples`."""
        return cls.fit(
            create_local_df(spark, ANNOTATED_SCHEMA, generate_annotated_texts())
        )

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        max_rows: int = 20_000,
        max_iter: int = 20,
        max_depth: int = 5,
    ) -> Self:
        """Train on at most `max_rows` documents with ground-truth `spans`, holding out a quarter for calibration."""
        spark = annotated.sparkSession
        sample = bounded_sample(
            deduplicate_by_key(annotated.select(*ANNOTATED_SCHEMA)),
            ["doc_id"],
            max_rows,
        )
        true_spans = (
            sample.select("doc_id", inline("spans"))
            .distinct()
            .withColumn("label", lit(1.0))
        )
        labelled = (
            candidates(sample.dropna(subset="text"))
            .filter("NOT is_certain")
            .join(true_spans, SPAN_KEY, "left")
        )
        examples = labelled.select(
            "kind",
            _build_feature_vector().alias("features"),
            coalesce("label", lit(0.0)).alias("label"),
            (pmod(F.hash("doc_id"), CALIBRATION_FOLDS) == 0).alias("calibrates"),
        )
        with ScratchTables(spark) as scratch:
            examples = scratch.save(
                examples.repartition(spark.sparkContext.defaultParallelism)
            )
            if examples.select("label", "calibrates").distinct().count() < 4:
                raise ValueError(
                    "Training needs more texts with both personal data and harmless lookalikes."
                )
            gbt = GBTClassifier(
                maxIter=max_iter,
                maxDepth=max_depth,
                stepSize=0.3,
                minInstancesPerNode=5,
                seed=42,
            )
            trees = gbt.fit(examples.filter("NOT calibrates"))
            held_out = scratch.save(_with_margins(examples.filter("calibrates"), trees))
            calibration = IsotonicRegression(
                featuresCol="margin", predictionCol="probability"
            ).fit(held_out)
            buckets = (
                calibration.transform(held_out)
                .groupBy("kind", F.round("probability", 3).alias("probability"))
                .agg(F.sum("label").alias("hits"), count("*").alias("spans"))
                .collect()
            )
        buckets_by_kind = groupby(
            sorted(buckets, reverse=True), lambda bucket: bucket.kind
        )
        thresholds = {
            kind: _find_best_threshold(list(group)) for kind, group in buckets_by_kind
        }
        return cls(
            trees, calibration, dict.fromkeys(KINDS, DEFAULT_THRESHOLD) | thresholds
        )


def _kind_index() -> Column:
    return array_position(lit(KINDS), col("kind")) - 1


def find_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return the spans to redact: doc_id, kind, start, end, is_certain, probability.

    Offsets are zero-based code point positions, with an exclusive end. Strict matches are always returned,
    with probability 1. A candidate that meets its threshold is included unless another returned span
    contains it; for identical ranges, the higher probability wins. See the package docstring for how
    invalid and duplicate rows are handled.
    """
    features = candidates(get_document_texts(documents)).select(
        *SPAN_KEY, "is_certain", _build_feature_vector().alias("features")
    )
    threshold = lit([model.thresholds[kind] for kind in KINDS])[_kind_index()]
    sort_keys = [
        "start",
        desc("end"),
        desc("is_certain"),
        desc("probability"),
        _kind_index(),
    ]
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        model.calibration.transform(_with_margins(features, model.trees))
        .select(
            *SPAN_KEY,
            "is_certain",
            expr("IF(is_certain, 1D, probability) AS probability"),
        )
        .filter(col("is_certain") | (col("probability") >= threshold))
        .withColumn("covered", F.max("end").over(preceding_window))
        .filter("is_certain OR end > coalesce(covered, 0)")
        .drop("covered")
    )


def with_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `spans` array of each document's `find_spans` results, sorted by kind then start. Empty for null text."""
    documents = deduplicate_by_key(documents)
    span_struct = struct(
        _kind_index().alias("number"),
        "start",
        "end",
        "kind",
        "is_certain",
        "probability",
    )
    sorted_spans = transform(
        sort_array(collect_list(span_struct)), lambda span: span.dropFields("number")
    )
    spans_by_doc = (
        find_spans(documents, model).groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )
    return attach(documents, spans_by_doc).withColumn(
        "spans", coalesce("spans", array())
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Redact a batch of texts, converting only those with spans to Python strings."""
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    redacted = map(
        _redact_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))


def redact(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Apply `with_spans` and replace each span in the text with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged. Null text stays null, and invalid UTF-8 becomes U+FFFD.
    """
    redacted = arrow_udf(_redact_batch, "string")(make_valid_utf8("text"), "spans")
    return with_spans(documents, model).withColumn("text", redacted)
