"""Language identification by Bayesian fusion of text and metadata.

    P(language | row)  ~  P(text | language) * P(declaration | language) * P(language | host)

The first factor comes from a trigram model. The other two are estimated from all rows by grouped
aggregation of the text-only predictions. Priors are smoothed hierarchically: host towards domain,
domain towards domain suffix, and suffix towards the corpus, so the prior for an unseen host
under `.de` still favours German.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labourlake.llm.batches import (
    sum_over_partitions,
    sum_segments,
    rebatch_by_text_size,
    encode_utf8,
)
from labourlake.llm.frames import let, create_literal_table, deduplicate_by_key
from labourlake.llm.scratch import ScratchTables, materialize
from labourlake.llm.text import (
    extract_declared_language,
    null_to_empty,
    url_host,
    extract_visible_text,
)

# Label for any language the model was not trained on.
UNKNOWN = "und"

BUCKET_BITS = 17
# Expected fraction of a language's trigrams that were not seen in training.
NOVEL_SHARE = 0.01
# Weight, in rows (pseudo-counts), of the parent level's prior and of the prior on declaration accuracy.
PRIOR_ROWS = 10.0
DECLARATION_TRUST = 0.9
MIN_CONFIDENCE = 0.65

HOST_LEVELS = ["suffix", "domain", "host"]
# Matches the last label, or the last two for country suffixes such as co.uk and com.br.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[a-z][^.]*+)$"


def _parse_language_code(tag: Column | str) -> Column:
    """Extract the language code from a tag such as `pt-BR`, or return null if there is none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), lit(""))


def _text() -> Column:
    return make_valid_utf8(null_to_empty("text")).alias("text")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the byte trigram centred on each letter byte, and the trigram count per text."""
    data, offsets = encode_utf8(pc.utf8_lower(texts), before=" ", after=" ")
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    letters = (data * is_letter).astype(np.uint32)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[is_letter[1:-1]]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.add.reduceat(
        is_letter, offsets[:-1], dtype=np.int64
    )


def _sample_per_language(
    df: DataFrame, row_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Draw a deterministic stratified sample of the languages in `row_counts` by hashing doc_id.

    `max_rows` is split equally, with at least one row per language. A rare language's unused quota goes to the others.
    """
    quotas, remaining = [], max_rows
    for lang in sorted(row_counts, key=lambda lang: (row_counts[lang], lang)):
        quota = min(
            row_counts[lang], max(remaining // (len(row_counts) - len(quotas)), 1)
        )
        quotas.append((lang, row_counts[lang], quota))
        remaining -= quota
    quotas_df = create_literal_table(
        df.sparkSession, {"lang": "string", "size": "bigint", "quota": "bigint"}, quotas
    )
    id_hash = xxhash64("doc_id")
    # Oversample enough to fill each quota while keeping the remaining texts out of the shuffle.
    oversampled = df.join(broadcast(quotas_df), "lang").filter(
        pmod(id_hash, col("size")) < 1.2 * col("quota") + 50
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(id_hash, "text")
    )
    return (
        oversampled.withColumn("number", row_number)
        .filter("number <= quota")
        .select(*df.columns)
    )


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over hashed byte trigrams. The last language is UNKNOWN, which has a uniform trigram distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = 5_000,
        max_languages: int | None = None,
    ) -> Self:
        """Train on rows of doc_id, text and lang, covering all languages or only the `max_languages` most frequent.

        Languages are counted over all rows. Trigrams are counted on a sample of `max_rows` rows, stratified by language.
        """
        normalised = labelled.select(
            "doc_id", _text(), _parse_language_code("lang").alias("lang")
        )
        row_counts = dict(
            normalised.filter(col("lang") != UNKNOWN).groupBy("lang").count().collect()
        )
        languages = sorted(
            sorted(row_counts, key=lambda lang: (-row_counts[lang], lang))[
                :max_languages
            ]
        )
        with ScratchTables(labelled.sparkSession) as scratch:
            sample = scratch.save(
                _sample_per_language(
                    normalised, {lang: row_counts[lang] for lang in languages}, max_rows
                )
            )

            def add_trigram_counts(
                batches: Iterator[pa.RecordBatch], counts: np.ndarray
            ) -> None:
                for batch in rebatch_by_text_size(batches):
                    buckets, lengths = _hash_trigrams(batch["text"])
                    language_indices = pc.index_in(
                        batch["lang"], pa.array(languages)
                    ).to_numpy()
                    np.add.at(
                        counts,
                        (np.repeat(language_indices, lengths) << BUCKET_BITS) + buckets,
                        1,
                    )

            size = len(languages) + 1 << BUCKET_BITS
            counts = sum_over_partitions(sample, add_trigram_counts, size).reshape(
                len(languages) + 1, -1
            )
        log_ratios = np.log(
            NOVEL_SHARE
            + (1 - NOVEL_SHARE)
            * counts
            / np.maximum(counts.mean(1, keepdims=True), 1e-9)
        )
        log_ratios[-1] = 0
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        return cls((*languages, UNKNOWN), (log_ratios / 3).astype(np.float32))

    def weigh(self, df: DataFrame) -> DataFrame:
        """Replace the non-null `text` column with `n_letters` and per-language `log_likelihoods`."""
        broadcast_ratios = df.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                buckets, lengths = _hash_trigrams(batch["text"])
                sums = np.column_stack(
                    [
                        sum_segments(ratios[buckets], lengths)
                        for ratios in broadcast_ratios.value
                    ]
                )
                likelihoods = pa.ListArray.from_arrays(
                    np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
                )
                output = batch.drop_columns("text").append_column(
                    "n_letters", pa.array(lengths)
                )
                yield output.append_column("log_likelihoods", likelihoods)

        schema = f"{df.drop('text').schema.toDDL()}, n_letters bigint, log_likelihoods array<double>"
        return df.mapInArrow(score_batches, schema)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _softmax(logits: Column) -> Column:
    weights = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda value: exp(value - max_logit)),
    )
    return let(
        weights,
        lambda values: let(
            _total(values), lambda total: transform(values, lambda value: value / total)
        ),
    )


def _smooth_language_prior(votes: Column, parent_prior: Column) -> Column:
    """Return a level's language distribution, excluding the row's own vote and smoothed towards `parent_prior`."""
    other_votes = zip_with(
        votes, "vote", lambda total, row_vote: greatest(total - row_vote, lit(0.0))
    )
    counts = zip_with(
        other_votes, parent_prior, lambda count, prob: count + PRIOR_ROWS * prob
    )
    return let(
        _total(other_votes) + PRIOR_ROWS,
        lambda total: transform(counts, lambda count: count / total),
    )


def _declaration_log_likelihoods(
    votes_by_declared: dict[int | None, list[float]], n_languages: int
) -> np.ndarray:
    """Return log P(declared | language), with one row per declared language and a final zero row for no declaration."""
    counts = PRIOR_ROWS * (
        DECLARATION_TRUST * np.eye(n_languages) + (1 - DECLARATION_TRUST) / n_languages
    )
    counts += [
        votes_by_declared.get(declared, [0.0] * n_languages)
        for declared in range(n_languages)
    ]
    return np.vstack([np.log(counts / counts.sum(0)), np.zeros(n_languages)])


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: str = "doc_id",
    min_confidence: float = MIN_CONFIDENCE,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Classify rows of `key`, text, declared and host, returning key, language, confidence, text_language, accepted.

    `confidence` is the posterior probability of `language`, and `text_language` is the text-only prediction.
    A row is accepted if it contains letters and is in a `wanted` language (by default, any known one)
    with at least `min_confidence`. A text without letters has a null `text_language` and is classified
    from the other evidence. A null or malformed declaration is ignored, and a null host is treated as
    empty. Ties are broken alphabetically. See the package documentation for other edge cases.
    """
    n = len(model.languages)
    language_codes = lit(list(model.languages))
    host = regexp_replace(lower(null_to_empty("host")), r"^[^@]*+@|\.?(:[0-9]*+)?$", "")
    position = array_position(language_codes, _parse_language_code("declared"))
    features = deduplicate_by_key(
        df.select(key, "text", "declared", "host"), key, ("text", "declared", "host")
    ).select(
        col(key).alias("id"),
        _text(),
        when(position == 0, n - 1)
        .otherwise(position - 1)
        .cast("int")
        .alias("declared"),
        regexp_extract(host, rf"\.({DOMAIN_SUFFIX_PATTERN})", 1).alias("suffix"),
        regexp_extract(host, rf"(?:^|\.)([^.]++\.{DOMAIN_SUFFIX_PATTERN})", 1).alias(
            "domain"
        ),
        host.alias("host"),
    )
    has_letters = col("n_letters") > 0
    vote = when(has_letters, _softmax(col("log_likelihoods"))).otherwise(lit([0.0] * n))
    vote_sums = array(*[F.sum(col("vote")[index]) for index in range(n)])

    with ScratchTables(df.sparkSession) as scratch:
        evidence = scratch.save(model.weigh(features).withColumn("vote", vote))
        votes_by_declared = dict(evidence.groupBy("declared").agg(vote_sums).collect())
        host_votes = scratch.save(
            evidence.groupBy(*HOST_LEVELS).agg(vote_sums.alias("vote"))
        )
        priors = host_votes.withColumnRenamed("vote", "host_votes")
        for depth, level in enumerate(HOST_LEVELS[:-1], 1):
            level_votes = scratch.save(
                host_votes.groupBy(*HOST_LEVELS[:depth]).agg(
                    vote_sums.alias(f"{level}_votes")
                )
            )
            priors = priors.join(level_votes, HOST_LEVELS[:depth])

        prior = _smooth_language_prior(
            lit(np.sum([[0.0] * n, *votes_by_declared.values()], axis=0).tolist()),
            lit([1 / n] * n),
        )
        for level in HOST_LEVELS:
            prior = _smooth_language_prior(col(f"{level}_votes"), prior)
        declaration = lit(_declaration_log_likelihoods(votes_by_declared, n).tolist())[
            coalesce("declared", lit(n))
        ]
        likelihoods = zip_with(
            "log_likelihoods", declaration, lambda text, declared: text + declared
        )

        def get_top_language(scores_col: str) -> Column:
            return language_codes[array_position(scores_col, array_max(scores_col)) - 1]

        is_target_language = col("language").isin(
            list(model.languages[:-1] if wanted is None else wanted)
        )
        return materialize(
            evidence.join(priors, HOST_LEVELS)
            .withColumn(
                "fused",
                zip_with(
                    likelihoods, prior, lambda likelihood, prob: likelihood + log(prob)
                ),
            )
            .withColumns(
                {
                    "language": get_top_language("fused"),
                    "confidence": array_max(_softmax(col("fused"))),
                }
            )
            .select(
                col("id").alias(key),
                "language",
                "confidence",
                when(has_letters, get_top_language("log_likelihoods")).alias(
                    "text_language"
                ),
                (
                    has_letters
                    & is_target_language
                    & (col("confidence") >= min_confidence)
                ).alias("accepted"),
            )
        )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Prepare web pages as input for `identify_languages`, keyed by page_id."""
    return pages.select(
        "page_id",
        extract_visible_text("html").alias("text"),
        extract_declared_language("html").alias("declared"),
        url_host("url").alias("host"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Prepare documents as input for `identify_languages`, using `lang` as the declaration and `source` as the host."""
    return documents.selectExpr("doc_id", "text", "lang AS declared", "source AS host")


def filter_by_language(
    documents: DataFrame, model: TextModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Return the accepted documents with all their columns, setting `lang` to the identified language."""
    documents = deduplicate_by_key(documents, prefer=("text", "lang", "source"))
    predictions = identify_languages(
        extract_document_features(documents), model, wanted=wanted
    )
    # Join only rejected or relabelled rows, so Spark can avoid shuffling the texts when there are few changes.
    changes = predictions.join(documents.select("doc_id", "lang"), "doc_id").filter(
        "!accepted OR !(language <=> lang)"
    )
    changes = materialize(changes.select("doc_id", "language", "accepted"))
    joined = documents.alias("given").join(
        changes.alias("found"), expr("given.doc_id = found.doc_id"), "left"
    )
    corrected = struct("given.*").withField(
        "lang", coalesce("found.language", "given.lang")
    )
    return (
        joined.filter("found.accepted IS NOT FALSE")
        .select(corrected.alias("row"))
        .select("row.*")
    )
