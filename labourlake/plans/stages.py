"""Orchestrate the five pipeline stages, from landed archives to a saved model."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labourlake.functions.periods import Period, in_periods
from labourlake.functions.weights import informality_rate_aggregates
from labourlake.inputs import get_distinct_periods, read_codebook, read_layouts
from labourlake.ml.classifiers import LOGISTIC, ModelSettings
from labourlake.operators.layer_audits import count_by_curation_rule
from labourlake.operators.run_logs import new_launch_id, run_id_columns
from labourlake.plans.analysis import describe_gold
from labourlake.plans.explanation import choose_and_explain, explained_model
from labourlake.plans.ingestion import ingest_releases
from labourlake.plans.layers import write_gold, write_silver
from labourlake.plans.training import train_logistic_model
from labourlake.session import run_concurrently
from labourlake.sources.lake import Lake
from labourlake.sources.small import create_local_df
from labourlake.sources.table import Table
from labourlake.variables import DEFAULT_QUARTERS, DEFAULT_YEARS

logger = logging.getLogger(__name__)

STAGES = ("ingest", "preprocess", "transform", "analyze", "model")
AUDITED_STAGES = ("preprocess", "transform")

_REPORT_SCHEMA = {
    "stage": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "failed_files": "bigint",
    "rate": "double",
    "accuracy": "double",
}


class StageResult(NamedTuple):
    """Metrics reported by a pipeline stage."""

    rows_in: int | None
    rows_out: int | None
    failed_files: int | None = None
    rate: float | None = None
    accuracy: float | None = None


@dataclass(frozen=True)
class Launch:
    """A single job execution. Its stages write to `target` and are logged there as one run per processed feed."""

    source: Lake
    target: Lake
    launch_id: int = field(default_factory=new_launch_id)

    def ingest(self, **ingest_options) -> StageResult:
        """Load Bronze, forwarding `ingest_options` to `ingest_releases`."""

        def run_stage() -> StageResult:
            lake_roots = self.source.root, self.target.root
            loads = ingest_releases(
                self.target.spark,
                *lake_roots,
                launch_id=self.launch_id,
                **ingest_options,
            )
            requested_count, failed_count = loads.selectExpr(
                "count(*)", "count_if(status = 'error')"
            ).first()
            return StageResult(
                requested_count,
                self.target.bronze.read().count(),
                failed_files=failed_count,
            )

        return self._logged("ingest", self.source.listing_pages, run_stage)

    def preprocess(
        self, bronze: Table, periods: Sequence[Period] | None = None
    ) -> StageResult:
        """Build Silver from `bronze`, overwriting only `periods` if given."""

        def run_stage() -> StageResult:
            source, target = self.source, self.target
            # Copy the layouts and codebook so that every other job can use the output lake as its input.
            for source_table, target_table in [
                (source.layouts, target.layouts),
                (source.codebook, target.codebook),
            ]:
                if not target_table.is_same(source_table):
                    target_table.overwrite(source_table.read())
            write_audit = partial(self._audit, "preprocess")
            counts = write_silver(
                bronze.read(),
                read_layouts(source),
                read_codebook(source),
                target,
                periods,
                write_audit,
            )
            return StageResult(counts.rows_in, counts.rows_out)

        return self._logged("preprocess", bronze, run_stage)

    def transform(self, periods: Sequence[Period] | None = None) -> StageResult:
        """Build Gold from Silver, overwriting only `periods` if given."""

        def run_stage() -> StageResult:
            respondents = self.target.silver.read().filter(
                lit(True) if periods is None else in_periods(periods)
            )
            write_audit = partial(
                self._audit, "transform", count_by_curation_rule(respondents)
            )
            counts, _ = run_concurrently(
                self.target.spark,
                [partial(write_gold, respondents, self.target, periods), write_audit],
            )
            return StageResult(counts.rows_in, counts.rows_out)

        return self._logged("transform", self.target.silver, run_stage)

    def analyze(self) -> StageResult:
        """Publish summary statistics for Gold."""
        lake = self.target

        def run_stage() -> StageResult:
            summary = lake.publish(
                "gold_summary", describe_gold(lake.spark, lake.gold.path)
            )
            overall_metrics = (
                lake.gold.read().agg(*informality_rate_aggregates()).first()
            )
            return StageResult(
                overall_metrics.workers, summary.count(), rate=overall_metrics.rate
            )

        return self._logged("analyze", lake.gold, run_stage)

    def train_baseline(self) -> StageResult:
        """Fit the logistic regression model on Gold and save it."""
        lake = self.target

        def run_stage() -> StageResult:
            predictions = train_logistic_model(
                lake.spark, lake.gold.path, lake.path(f"models/{LOGISTIC}")
            )
            test_rows, accuracy = predictions.selectExpr(
                "count_if(split = 'test')", "max(test_accuracy)"
            ).first()
            return StageResult(lake.gold.read().count(), test_rows, accuracy=accuracy)

        return self._logged("model", lake.gold, run_stage)

    def choose_and_explain(self, model_settings: ModelSettings) -> StageResult:
        """Fit all three models on Gold, then save and explain the best one."""
        lake = self.target

        def run_stage() -> StageResult:
            choose_and_explain(lake.gold.read(), lake, model_settings)
            metrics = explained_model(lake).read()
            test_rows, accuracy = metrics.selectExpr(
                "coalesce(max(test_rows), 0)", "max(accuracy)"
            ).first()
            return StageResult(lake.gold.read().count(), test_rows, accuracy=accuracy)

        return self._logged("model", lake.gold, run_stage)

    def _audit(self, stage: str, rule_counts: DataFrame) -> None:
        self.target.quality_audit.append(
            rule_counts.withColumns(
                {"launch_id": lit(self.launch_id), "stage": lit(stage)}
            )
        )

    def _logged(
        self, stage: str, input_table: Table, run_stage: Callable[[], StageResult]
    ) -> StageResult:
        """Run a stage and append one run log row per feed in `input_table`, even if the stage fails.

        An empty table is logged with a null `feed_id`. Feeds are processed together, so the timings
        and counts in each row cover all feeds.
        """
        started_at = datetime.now(UTC)

        def log_result(result: StageResult, error_message: str | None) -> None:
            ended_at = datetime.now(UTC)
            seconds = (ended_at - started_at).total_seconds()
            logger.info(
                "Launch %d: %s ended after %.1f s: %s",
                self.launch_id,
                stage,
                seconds,
                error_message or result,
            )
            feeds = input_table.read().select("feed_id")
            if feeds.isEmpty():
                feeds = create_local_df(
                    input_table.spark, {"feed_id": "bigint"}, [(None,)]
                )
            log_fields = {
                "stage": stage,
                "started_at": started_at,
                "ended_at": ended_at,
                "seconds": seconds,
            }
            log_fields |= {
                "succeeded": error_message is None,
                "message": error_message,
                **result._asdict(),
            }
            columns = {
                name: lit(value) for name, value in log_fields.items()
            } | run_id_columns(self.launch_id)
            self.target.run_log.append(feeds.distinct().withColumns(columns))

        logger.info("Launch %d: %s started", self.launch_id, stage)
        try:
            result = run_stage()
        except Exception as error:
            log_result(StageResult(None, None), f"{type(error).__name__}: {error}")
            raise
        log_result(result, None)
        return result


def _run_stages(
    stage_runners: dict[str, Callable[[], StageResult]], stages: Sequence[str]
) -> list[tuple]:
    """Run the selected stages in the order they appear in `stage_runners`."""
    if unknown_stages := sorted(set(stages) - set(stage_runners)):
        raise ValueError(
            f"Unknown stages {unknown_stages}; choose from {list(stage_runners)}."
        )
    return [
        (stage, *run_stage())
        for stage, run_stage in stage_runners.items()
        if stage in stages
    ]


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
    pick: str = "first",
    strict: bool = False,
) -> DataFrame:
    """Run the given stages in pipeline order and return one row of metrics per stage.

    Each stage reads only its upstream layer, so any stage can run independently and an interrupted
    run can be restarted from the beginning or resumed where it stopped. Files that fail to load
    keep their existing lines; with `strict`, they abort the run with LoadError after ingestion.
    """
    launch = Launch(Lake(spark, data_dir), Lake.for_output(spark, output_dir))
    stage_runners = {
        "ingest": partial(
            launch.ingest, years=years, quarters=quarters, pick=pick, strict=strict
        ),
        "preprocess": partial(launch.preprocess, launch.target.bronze),
        "transform": launch.transform,
        "analyze": launch.analyze,
        "model": launch.train_baseline,
    }
    return create_local_df(spark, _REPORT_SCHEMA, _run_stages(stage_runners, stages))


def audit_quality_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[str] = AUDITED_STAGES,
) -> DataFrame:
    """Build the input's periods in Silver and Gold, and return this launch's data quality rule counts.

    For each period and stage, reports input and output rows, rows dropped by each rule, and each
    variable's null count by cause. The `quality_audit` table retains the counts from all launches.
    """
    launch = Launch(Lake(spark, data_dir), Lake.for_output(spark, output_dir))
    bronze = launch.source.bronze
    periods = get_distinct_periods(bronze.read())
    stage_runners = {
        "preprocess": partial(launch.preprocess, bronze, periods),
        "transform": partial(launch.transform, periods),
    }
    _run_stages(stage_runners, stages)
    return (
        launch.target.quality_audit.read()
        .filter(col("launch_id") == launch.launch_id)
        .drop("launch_id")
    )
