"""Jobs that apply each operator to the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from labourlake.llm import (
    decontamination,
    jaccard,
    language,
    licences,
    line_dedup,
    lm_scoring,
    pieces,
    pii,
    quality,
    url_filters,
)
from labourlake.llm.pii_candidates import STRICT_PATTERNS
from labourlake.llm.tables import read_benchmark, read_documents, read_pages
from labourlake.llm.url_filters import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of repeated runs of lines, and report the source of each removed run."""
    return line_dedup.remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a model trained on the documents."""
    model = language.TextModel.fit(read_documents(spark, data_dir))
    return language.identify_languages(
        language.extract_page_features(read_pages(spark, data_dir)), model, "page_id"
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, declared language and source."""
    documents = read_documents(spark, data_dir)
    return language.identify_languages(
        language.extract_document_features(documents), language.TextModel.fit(documents)
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.cluster_similar_documents(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL_RULES, falling back to how many pages with its path template are blocked or junk."""
    pages = read_pages(spark, data_dir)
    return url_filters.classify_urls(
        pages, url_filters.generate_weak_labels(pages, URL_RULES), URL_RULES
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text."""
    encoded = pieces.tokenize(
        read_documents(spark, data_dir), pieces.Tokenizer(spark, model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs that state them."""
    return licences.scan_licences(
        read_documents(spark, data_dir), licences.LicenceModel.standard(spark)
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on six sevenths of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_documents(read_documents(spark, data_dir), held_out)


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether enough text remains without its source's boilerplate."""
    assessed = quality.apply_quality_rules(read_documents(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return assessed.select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", n_removed, "depleted"
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a checksum of each document's `is_certain` PII spans, plus all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.is_certain)
    return pii.with_spans(
        read_documents(spark, data_dir), pii.PiiModel.standard(spark)
    ).select(
        "doc_id",
        *map(count_spans, STRICT_PATTERNS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
