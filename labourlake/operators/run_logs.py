"""Daily pipeline health metrics derived from the run log and the load log."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from labourlake.functions.periods import (
    period,
    period_label,
    seconds_between,
    utc_day,
    utc_month,
)
from labourlake.functions.weights import ratio
from labourlake.operators.line_audits import count_duplicates_by_file
from labourlake.operators.manifests import get_manifest_expectations
from labourlake.operators.quantiles import interpolated_quantile, rank_values
from labourlake.variables import FILE_KEY, PERIOD

# SLOs: the minimum run success rate and the maximum duration of a single-quarter run, both exclusive.
SUCCESS_RATE_SLO = 0.95
QUARTER_RUN_SLO_SECONDS = 900

LOAD_STATUSES = ["new", "replaced", "unchanged", "error"]


def new_launch_id() -> int:
    """Generate a random positive bigint that identifies a job launch."""
    return uuid.uuid4().int >> 65


def run_id_columns(launch_id: int) -> dict[str, Column]:
    """Return the `launch_id` and per-feed `run_id` columns that identify a launch in the logs."""
    launch_id_col = lit(launch_id).cast("bigint")
    return {
        "launch_id": launch_id_col,
        "run_id": shiftrightunsigned(xxhash64(launch_id_col, "feed_id"), 1),
    }


def summarise_loads(load_log: DataFrame) -> DataFrame:
    """Summarise each ingestion run: file counts by status, total lines and duration, and failed periods."""
    is_error = col("status") == "error"
    failed_periods = sort_array(collect_set(when(is_error, period())))
    return (
        load_log.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("periods"),
            *[
                count_if(col("status") == status).alias(f"{status}_periods")
                for status in LOAD_STATUSES
            ],
            F.sum("line_count").alias("total_lines"),
            F.sum("seconds").alias("total_seconds"),
            array_join(transform(failed_periods, period_label), ",").alias(
                "failed_periods"
            ),
            bool_or(is_error).alias("failed"),
        )
    )


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Summarise each run: start and end times, whether all stages succeeded (`ok`), and the first that did not."""
    succeeded = col("succeeded").eqNullSafe(True)
    return run_log.groupBy("feed_id", "run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        bool_and(succeeded).alias("ok"),
        F.min(when(~succeeded, struct("started_at", "stage")))["stage"].alias(
            "restart_stage"
        ),
    )


def success_share() -> Column:
    """Return an aggregate expression for the run success rate over the output of `summarise_runs`."""
    return ratio(count_if("ok"), count("*"))


def latest_run() -> Column:
    """Return an aggregate expression for the most recently started run in `summarise_runs` output, as a struct."""
    return F.max(struct("started_at", "run_id", "feed_id", "ok", "restart_stage"))


def health_by_feed(run_log: DataFrame) -> DataFrame:
    """Report each feed's run success rate against the SLO, and the status of its latest run."""
    return (
        summarise_runs(run_log)
        .groupBy("feed_id")
        .agg(
            count("*").alias("runs"),
            count_if("ok").alias("successful_runs"),
            success_share().alias("success_share"),
            (success_share() > SUCCESS_RATE_SLO).alias("meets_goal"),
            latest_run()["run_id"].alias("last_run_id"),
            latest_run()["started_at"].alias("last_started_at"),
            latest_run()["ok"].alias("last_run_ok"),
            latest_run()["restart_stage"].alias("restart_stage"),
        )
    )


def outcomes_by_day(executions: DataFrame) -> DataFrame:
    """Count executions and their outcomes per UTC day and stage. Expects deduplicated log rows."""
    succeeded = col("succeeded")
    return executions.groupBy(utc_day("started_at").alias("day"), "stage").agg(
        count("*").alias("executions"),
        count_if(succeeded).alias("successes"),
        count_if(~succeeded).alias("failures"),
        count_if(succeeded.isNull()).alias("unfinished"),
    )


def health_columns() -> dict[str, Column]:
    """Return the `success_share` and SLO breach `alert` columns for the counts from `outcomes_by_day`."""
    success_rate = ratio("successes", "executions")
    return {"success_share": success_rate, "alert": success_rate <= SUCCESS_RATE_SLO}


def durations_by_month(run_log: DataFrame) -> DataFrame:
    """Compute exact duration statistics per stage and month, ignoring null and negative durations."""
    seconds = seconds_between("started_at", "ended_at")
    executions = run_log.select(
        "run_id",
        "stage",
        utc_month("started_at").alias("month"),
        when(seconds >= 0, seconds).alias("value"),
    ).distinct()
    return (
        rank_values(executions, ["stage", "month"])
        .groupBy("stage", "month")
        .agg(
            F.sum("rows").alias("executions"),
            F.sum("n").alias("timed"),
            ratio(F.sum(col("n") * col("value")), F.sum("n")).alias("mean_seconds"),
            interpolated_quantile(0.5).alias("p50_seconds"),
            interpolated_quantile(0.95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def freshness_by_feed(
    lines: DataFrame, run_log: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Report each Bronze feed's coverage, last load time and the last successful period of its latest ingestion."""
    coverage = (
        lines.groupBy(*FILE_KEY)
        .agg(F.max("loaded_at").alias("loaded_at"))
        .groupBy("feed_id")
        .agg(
            period_label(F.min(period())).alias("first_period"),
            period_label(F.max(period())).alias("last_period"),
            count("*").alias("periods"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    last_period_by_run = (
        load_log.filter("status != 'error'")
        .groupBy(col("run_id").alias("last_run_id"))
        .agg(period_label(F.max(period())).alias("last_run_period"))
    )
    last_runs = (
        run_log.filter("stage = 'ingest'")
        .groupBy("feed_id")
        .agg(F.max(struct("started_at", "run_id"))["run_id"].alias("last_run_id"))
        .join(last_period_by_run, "last_run_id", "left")
    )
    return coverage.join(last_runs, "feed_id", "left")


def evaluate_service_levels(
    lines: DataFrame, manifests: DataFrame, run_log: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return, per feed, the `value` of each service level indicator that has data and whether its SLO is `met`."""
    distinct_line_count = coalesce(col("total_rows") - col("repeated_rows"), lit(0))
    duplicate_count = col("repeated_rows") + col("duplicate_records")
    data_metrics = (
        count_duplicates_by_file(lines)
        .join(get_manifest_expectations(manifests), FILE_KEY, "full")
        .groupBy("feed_id")
        .agg(
            ratio(F.sum(duplicate_count), F.sum("total_rows")).alias("duplicate_rate"),
            F.sum(
                F.abs(col("manifest_lines").cast("double") - distinct_line_count)
            ).alias("unexplained_lines"),
        )
    )
    is_single_year, is_single_quarter = (F.min(name) == F.max(name) for name in PERIOD)
    run_scopes = load_log.groupBy("run_id").agg(
        (is_single_year & is_single_quarter).alias("one_period")
    )
    quarter_seconds = when(
        col("ok") & col("one_period"), seconds_between("started_at", "ended_at")
    )
    run_metrics = (
        summarise_runs(run_log)
        .join(run_scopes, "run_id", "left")
        .groupBy("feed_id")
        .agg(
            success_share().alias("success_share"),
            F.max(quarter_seconds).alias("quarter_run_seconds"),
        )
    )
    indicator = col("indicator")
    value = col("value")
    meets_slo = (
        when(indicator == "success_share", value > SUCCESS_RATE_SLO)
        .when(indicator == "quarter_run_seconds", value < QUARTER_RUN_SLO_SECONDS)
        .otherwise(value == 0)
    )
    return (
        data_metrics.unpivot("feed_id", None, "indicator", "value")
        .union(run_metrics.unpivot("feed_id", None, "indicator", "value"))
        .filter(value.isNotNull())
        .withColumn("met", meets_slo)
    )
