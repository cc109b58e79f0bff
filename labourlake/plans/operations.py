"""Operational reports for monitoring pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from labourlake.operators import run_logs
from labourlake.sources.lake import Lake


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ingestion run: periods by status, lines loaded and failures."""
    return run_logs.summarise_loads(Lake(spark, data_dir).load_log.read())


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's run success rate, and the stage to restart from if its latest run failed."""
    return run_logs.health_by_feed(Lake(spark, data_dir).run_log.read())


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's duration by month."""
    return run_logs.durations_by_month(Lake(spark, data_dir).run_log.read())


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's period coverage, last load time and the progress of its latest run."""
    lake = Lake(spark, data_dir)
    return run_logs.freshness_by_feed(
        lake.bronze.read(), lake.run_log.read(), lake.load_log.read()
    )


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feed against its SLOs: no duplicates, no unexplained row loss, run success and run duration."""
    lake = Lake(spark, data_dir)
    return run_logs.evaluate_service_levels(
        lake.bronze.read(),
        lake.manifests.read(),
        lake.run_log.read(),
        lake.load_log.read(),
    )
