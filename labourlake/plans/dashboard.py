"""Build and publish the dashboard tables. Each panel is a table of item-value pairs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from labourlake.inputs import RESPONDENTS, read_workers
from labourlake.ml.classifiers import DEFAULT_MODELS, Classifier, ModelSettings
from labourlake.ml.metrics import SUMMARY_METRICS
from labourlake.operators.grouping import OVERALL
from labourlake.operators.rates import rate_by_each_dimension
from labourlake.operators.run_logs import latest_run, success_share, summarise_runs
from labourlake.plans.evaluation import fairness_gaps
from labourlake.plans.explanation import (
    GROUP_SUMMARY,
    explained_model,
    feature_importance,
)
from labourlake.plans.stages import Launch
from labourlake.plans.training import BEST_MODEL_PATH
from labourlake.session import run_concurrently
from labourlake.sources.lake import Lake
from labourlake.sources.small import create_local_df
from labourlake.variables import DEFAULT_QUARTERS, DEFAULT_YEARS

logger = logging.getLogger(__name__)

RATE_DIMENSIONS = ["sex", "race", "region", "education", "sector"]

_FAIRNESS_GAPS_SCHEMA = {
    "model": "string",
    "attribute": "string",
    "recall_gap": "double",
    "fpr_gap": "double",
}


def _build_rates_panel(workers: DataFrame) -> DataFrame:
    return (
        rate_by_each_dimension(workers, RATE_DIMENSIONS)
        .filter((col("dimension") == OVERALL) | col("code").isNotNull())
        .selectExpr("concat_ws('=', dimension, code) item", "rate value")
    )


def _build_fairness_panel(gaps: DataFrame, *item_cols: str) -> DataFrame:
    return (
        gaps.selectExpr("model", "attribute", "recall_gap recall", "fpr_gap fpr")
        .distinct()
        .unpivot(["model", "attribute"], None, "measure", "value")
        .select(concat_ws("/", *item_cols, "measure").alias("item"), "value")
    )


def _build_health_panel(lake: Lake) -> DataFrame:
    metrics = summarise_runs(lake.run_log.read()).agg(
        success_share().alias("success_share"),
        latest_run()["ok"].cast("double").alias("last_run_ok"),
    )
    return metrics.unpivot([], None, "item", "value")


def _build_launch_health_panel(lake: Lake) -> DataFrame:
    """Report the latest ingestion's failed file count and whether the latest launch's files and stages all succeeded."""
    run_log = lake.run_log.read()
    load_errors = lake.load_log.read().filter("status = 'error'")
    latest_expr = "max_by(launch_id, started_at)"
    last_launch_id, last_ingest_id = run_log.selectExpr(
        latest_expr, f"{latest_expr} FILTER (WHERE stage = 'ingest')"
    ).first()
    failures = load_errors.select("launch_id").union(
        run_log.filter("succeeded IS NOT TRUE").select("launch_id")
    )
    metrics = {
        "failed_files": float(
            load_errors.filter(col("launch_id") == last_ingest_id).count()
        ),
        "last_run_ok": (
            None
            if last_launch_id is None
            else float(failures.filter(col("launch_id") == last_launch_id).isEmpty())
        ),
    }
    return create_local_df(
        lake.spark, {"item": "string", "value": "double"}, metrics.items()
    )


def _build_coverage_panel(workers: DataFrame) -> DataFrame:
    period_code = col("year") * 10.0 + col("quarter")
    period_range = workers.agg(
        F.min(period_code).alias("first_period"),
        F.max(period_code).alias("last_period"),
    )
    return period_range.unpivot([], None, "item", "value")


def _publish_panels(
    target: Lake, prefix: str, panels: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Write the panels concurrently to `<prefix>_<panel>` tables and return the union of the published rows."""

    def publish(panel: str) -> DataFrame:
        return target.publish(f"{prefix}_{panel}", panels[panel]()).select(
            lit(panel).alias("panel"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(target.spark, [partial(publish, panel) for panel in panels]),
    )


def publish_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = RESPONDENTS,
) -> DataFrame:
    """Write the `dashboard_<panel>` tables for previously stored models and return all published values."""
    workers = read_workers(spark, data_dir, source)
    panels = {
        "rate": partial(_build_rates_panel, workers),
        "factor": lambda: feature_importance(spark, data_dir, source).selectExpr(
            "variable item", "mean_abs_phi value"
        ),
        "fairness": lambda: _build_fairness_panel(
            fairness_gaps(spark, data_dir), "model", "attribute"
        ),
        "health": partial(_build_health_panel, Lake(spark, data_dir)),
        "coverage": partial(_build_coverage_panel, workers),
    }
    return _publish_panels(Lake.for_output(spark, output_dir), "dashboard", panels)


def publish_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `trained_dashboard_<panel>` tables from a lake's Gold table and explained model, without training.

    Feature importance rankings, overall and by sex and race, are written to `trained_dashboard_ranking`.
    If the saved model does not match the explained model, a warning is logged and the model panels are empty.
    """
    lake = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    saved_model_id = Classifier.saved_id(spark, lake.path(BEST_MODEL_PATH))
    metrics = explained_model(lake).read().filter(col("model_id") == saved_model_id)
    (model_name,) = metrics.agg(F.max("model")).first()
    if model_name is None:
        logger.warning(
            "There is no explained model in %s, so the dashboard shows none.", lake.root
        )
    model_filter = col("model") == model_name
    summary = (
        lake.table("chosen_group_contributions", GROUP_SUMMARY)
        .read()
        .filter(model_filter)
    )
    ranking = target.publish("trained_dashboard_ranking", summary)
    importances = ranking.filter(col("attribute") == OVERALL).selectExpr(
        "variable item", "mean_abs_phi value"
    )
    gaps = (
        lake.table("chosen_fairness_gaps", _FAIRNESS_GAPS_SCHEMA)
        .read()
        .filter(model_filter)
    )

    def make_builder(
        items: DataFrame, model: str | None = None
    ) -> Callable[[], DataFrame]:
        return partial(
            items.select, "item", lit(model).cast("string").alias("model"), "value"
        )

    panels = {
        "rate": make_builder(_build_rates_panel(lake.gold.read())),
        "coverage": make_builder(_build_coverage_panel(lake.gold.read())),
        "health": make_builder(_build_launch_health_panel(lake)),
        "metric": make_builder(
            metrics.unpivot(
                [], ["test_rows", *SUMMARY_METRICS, "auc"], "item", "value"
            ),
            model_name,
        ),
        "factor": make_builder(importances, model_name),
        "fairness": make_builder(_build_fairness_panel(gaps, "attribute"), model_name),
    }
    return _publish_panels(target, "trained_dashboard", panels)


def publish_trained_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
    models: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Build Gold from the landed archives, select and explain the best model, then run `publish_best_model`."""
    target = Lake.for_output(spark, output_dir)
    launch = Launch(Lake(spark, data_dir), target)
    launch.ingest(years=years, quarters=quarters)
    launch.preprocess(target.bronze)
    launch.transform()
    launch.choose_and_explain(models)
    return publish_best_model(spark, target.root, target.root)
