"""Detect licence notices with a trained paragraph classifier. Inference uses only DataFrame functions.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a
licence family or unknown. A prediction is confirmed only if the paragraph also contains most of
the n-grams in one of that family's templates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    desc,
    element_at,
    exp,
    explode,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labourlake.llm import licence_texts
from labourlake.llm.frames import (
    bounded_sample,
    let,
    create_literal_table,
    get_document_texts,
)
from labourlake.llm.licence_texts import PROPRIETARY, UNKNOWN
from labourlake.llm.scratch import ScratchTables

PARAGRAPHS_SCHEMA = {"family": "string", "text": "string"}
PARAGRAPH_KEY = ["doc_id", "paragraph"]

# Matches a newline after the end of a sentence or before a blank line. Other newlines are line wraps.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*+\n))\s*+"
# English words that say nothing about a licence on their own.
STOP_WORDS = "a an and any are as at be by for from in is it not of on or that the this to under was with".split()

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8
CALIBRATION_FOLDS = 5


def _extract_ngrams(df: DataFrame, *key_cols: str) -> DataFrame:
    """Explode `text` into one row per hashed unigram and bigram, keeping `key_cols`.

    `is_telling` flags n-grams that have no empty tokens and at least one non-stop word.
    """
    word = col("words")[col("at")]
    next_word = coalesce(get("words", col("at") + 1), lit(""))
    is_informative = ~word.isin("", *STOP_WORDS)
    next_is_informative = ~next_word.isin("", *STOP_WORDS)
    return (
        df.select(*key_cols, split(lower("text"), r"[^\p{L}\p{N}]+").alias("words"))
        .withColumn("at", explode(sequence(lit(0), size("words") - 1)))
        .withColumn("is_pair", explode(lit([False, True])))
        .select(
            *key_cols,
            when(col("is_pair"), xxhash64(word, next_word))
            .otherwise(xxhash64(word))
            .alias("ngram"),
            when(
                col("is_pair"),
                (word != "")
                & (next_word != "")
                & (is_informative | next_is_informative),
            )
            .otherwise(is_informative)
            .alias("is_telling"),
        )
    )


def _build_ngram_sets(paragraphs_df: DataFrame) -> DataFrame:
    """Return the set of informative n-grams for each distinct labelled paragraph."""
    ngrams = collect_set(when(col("is_telling"), col("ngram")))
    return (
        _extract_ngrams(paragraphs_df, *PARAGRAPHS_SCHEMA)
        .groupBy(*PARAGRAPHS_SCHEMA)
        .agg(ngrams.alias("ngrams"))
    )


def _fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the margin scale and last-class offset that minimize log loss on held-out rows."""

    def compute_log_loss(params: tuple[float, np.ndarray]) -> float:
        logits = params[0] * margins + params[1]
        return np.sum(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )

    steps = sorted(np.arange(-8, 9) / 8, key=abs)
    last_class_mask = np.eye(margins.shape[1])[-1]
    return min(
        product(
            [2**step for step in steps], [4 * step * last_class_mask for step in steps]
        ),
        key=compute_log_loss,
    )


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with calibrated n-gram weights and template n-gram sets. The last family is UNKNOWN."""

    families: list[str]
    intercepts: list[float]
    weights: dict[int, list[float]]
    templates: dict[str, list[list[int]]]

    @classmethod
    def standard(cls, spark: SparkSession) -> Self:
        """Train the default model on the notices in `licence_texts`."""
        return cls.fit(
            create_literal_table(
                spark, PARAGRAPHS_SCHEMA, licence_texts.generate_training_paragraphs()
            ),
            licence_texts.templates(),
        )

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        templates: Sequence[tuple[str, str]],
        max_rows: int = 50_000,
        max_features: int = 20_000,
    ) -> Self:
        """Train on up to `max_rows` (`family`, `text`) rows, holding out a fifth for calibration.

        The vocabulary combines the n-grams in `templates` with the `max_features` most frequent
        n-grams that occur in at least two paragraphs. Rows with nulls and duplicate rows are dropped.
        """
        spark = labelled_df.sparkSession
        sample_df = bounded_sample(
            labelled_df.select(*PARAGRAPHS_SCHEMA).dropna(),
            list(PARAGRAPHS_SCHEMA),
            max_rows,
        )
        templates_by_family = (
            _build_ngram_sets(create_literal_table(spark, PARAGRAPHS_SCHEMA, templates))
            .filter("size(ngrams) > 0")
            .groupBy("family")
        )
        template_sets = dict(templates_by_family.agg(collect_list("ngrams")).collect())
        families = [*sorted(template_sets), UNKNOWN]
        with ScratchTables(spark) as scratch:
            ngram_sets_df = scratch.save(
                _build_ngram_sets(sample_df).repartition(
                    spark.sparkContext.defaultParallelism
                )
            )
            ngram_counts_df = (
                ngram_sets_df.select(explode("ngrams").alias("ngram"))
                .groupBy("ngram")
                .count()
                .filter("count > 1")
            )
            frequent_ngrams = {
                row.ngram
                for row in ngram_counts_df.orderBy(desc("count"), "ngram").take(
                    max_features
                )
            }
            vocabulary = sorted(
                frequent_ngrams.union(
                    *(
                        ngrams
                        for family_templates in template_sets.values()
                        for ngrams in family_templates
                    )
                )
            )

            vectorizer = CountVectorizerModel.from_vocabulary(
                list(map(str, vocabulary)), "ngrams", "features"
            )
            features_df = vectorizer.transform(
                ngram_sets_df.withColumn("ngrams", col("ngrams").cast("array<string>"))
            ).select(
                "features",
                pmod(
                    array_position(lit(families), col("family")) - 1, len(families)
                ).alias("label"),
                (crc32("text") % CALIBRATION_FOLDS == 0).alias("calibrates"),
            )
            if features_df.filter("NOT calibrates").select(
                "label"
            ).distinct().count() < len(families):
                raise ValueError(
                    "Training needs paragraphs of every family that has a template, and unknown ones."
                )
            estimator = LogisticRegression(
                family="multinomial", regParam=1e-4, standardization=False, maxIter=50
            )
            lr_model = estimator.fit(features_df.filter("NOT calibrates"))
            calibration_rows = features_df.filter("calibrates").collect()

        weights = lr_model.coefficientMatrix.toArray().T
        intercepts = lr_model.interceptVector.toArray()
        margins = np.reshape(
            [weights[row.features.indices].sum(0) for row in calibration_rows],
            (-1, len(families)),
        )
        scale, offsets = _fit_calibration(
            margins + intercepts, np.array([row.label for row in calibration_rows], int)
        )
        calibrated_weights = dict(zip(vocabulary, (scale * weights).round(4).tolist()))
        return cls(
            families,
            (scale * intercepts + offsets).round(4).tolist(),
            calibrated_weights,
            template_sets,
        )


def classify_paragraphs(
    documents_df: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the paragraphs classified as licence notices.

    Output columns: doc_id, paragraph (zero-based), family, probability, similarity, confirmed.

    A paragraph is included if its total probability across known families is at least
    `min_probability`. It is assigned the most likely family, with ties broken by name. Paragraphs
    with no n-grams in the model's vocabulary are treated as unknown. `similarity` is the largest
    fraction of a template's n-grams found in the paragraph, across that family's templates, and
    `confirmed` is true when it is at least `min_similarity`.

    Only the model is broadcast. See the package docstring for how malformed rows are handled.
    """
    spark = documents_df.sparkSession
    weights_df = create_literal_table(
        spark, {"ngram": "bigint", "weights": "array<double>"}, model.weights.items()
    )
    templates_df = create_literal_table(
        spark,
        {"family": "string", "templates": "array<array<bigint>>"},
        model.templates.items(),
    )
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    matched_ngrams_df = (
        _extract_ngrams(
            get_document_texts(documents_df).select("doc_id", paragraphs),
            *PARAGRAPH_KEY,
        )
        .join(broadcast(weights_df.select("ngram")), "ngram", "left_semi")
        .groupBy(*PARAGRAPH_KEY)
        .agg(collect_set("ngram").alias("ngrams"))
    )

    margins = array(
        *[
            F.sum(col("weights")[i]) + intercept
            for i, intercept in enumerate(model.intercepts)
        ]
    )
    odds = let(
        array_max("margins"),
        lambda max_margin: transform(
            "margins", lambda margin: exp(margin - max_margin)
        ),
    )
    total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    max_known_odds = array_max(F.slice("odds", 1, len(model.families) - 1))
    similarities = transform(
        "templates",
        lambda template: size(array_intersect(template, "ngrams")) / size(template),
    )
    return (
        matched_ngrams_df.select(*PARAGRAPH_KEY, explode("ngrams").alias("ngram"))
        .join(broadcast(weights_df), "ngram")
        .groupBy(*PARAGRAPH_KEY)
        .agg(margins.alias("margins"), collect_list("ngram").alias("ngrams"))
        .withColumn("odds", odds)
        .filter(1 - element_at("odds", -1) / total_odds >= min_probability)
        .withColumn(
            "family", lit(model.families)[array_position("odds", max_known_odds) - 1]
        )
        .join(broadcast(templates_df), "family")
        .select(
            *PARAGRAPH_KEY,
            "family",
            (max_known_odds / total_odds).alias("probability"),
            array_max(similarities).alias("similarity"),
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licences(
    documents_df: DataFrame, model: LicenceModel, **thresholds: float
) -> DataFrame:
    """Detect licences and return one row per document: doc_id, licence, licences, notices.

    `notices` contains the document's `classify_paragraphs` results in paragraph order, and
    `licences` the distinct families of the confirmed notices. `licence` is the confirmed family
    with the most notices, with ties broken by first occurrence. Any other confirmed family takes
    precedence over PROPRIETARY. If no notice is confirmed, as with null or empty text, `licence`
    is UNKNOWN.
    """
    notice_struct = struct(
        "paragraph", "family", "probability", "similarity", "confirmed"
    )
    notices_df = classify_paragraphs(documents_df, model, **thresholds)
    notices_df = notices_df.groupBy("doc_id").agg(
        collect_list(notice_struct).alias("all")
    )
    notices = sort_array(coalesce("all", array()))
    confirmed_families = array_distinct(
        F.filter(notices, lambda notice: notice.confirmed).family
    )

    def build_ranking_key(family: Column, index: Column) -> Column:
        n_notices = size(F.filter("all", lambda notice: notice.family == family))
        return struct(family != PROPRIETARY, n_notices, -index, family.alias("family"))

    doc_ids_df = documents_df.select("doc_id").dropna().distinct()
    return doc_ids_df.join(notices_df, "doc_id", "left").select(
        "doc_id",
        coalesce(
            array_max(transform(confirmed_families, build_ranking_key)).family,
            lit(UNKNOWN),
        ).alias("licence"),
        confirmed_families.alias("licences"),
        notices.alias("notices"),
    )
