"""Readers for the tables in a corpus directory. A missing table is read as an empty DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from labourlake.sources.lake import Lake

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain-text documents with their declared language and source."""
    return Lake(spark, data_dir).table("documents", DOCUMENTS_SCHEMA).read()


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return Lake(spark, data_dir).table("pages", PAGES_SCHEMA).read()


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return Lake(spark, data_dir).table("benchmark", BENCHMARK_SCHEMA).read()
