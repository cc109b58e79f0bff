"""Streaming jobs that monitor informality rates, run health and model fairness."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from labourlake.functions.periods import utc_month
from labourlake.functions.weights import informality_rate_aggregates
from labourlake.ml.fairness import outcomes_by_group
from labourlake.ml.metrics import join_scores_to_workers, compute_metrics
from labourlake.operators.curation import to_gold
from labourlake.operators.run_logs import health_columns, outcomes_by_day
from labourlake.sources.lake import Lake
from labourlake.sources.small import Schema
from labourlake.sources.storage import ScratchSpace
from labourlake.streaming.runner import process_available_batches
from labourlake.variables import PERIOD, PROTECTED, TARGET

_EXECUTIONS_SCHEMA = {
    "month": "date",
    "run_id": "bigint",
    "stage": "string",
    "started_at": "timestamp",
    "succeeded": "boolean",
}
_PREDICTIONS_SCHEMA = {
    "month": "date",
    "model": "string",
    "respondent_id": "bigint",
    "score": "double",
    **dict.fromkeys([TARGET, *PROTECTED], "int"),
}


class _IdempotentCounter:
    """A table of streaming counts in which each row is counted exactly once, even if duplicated or late.

    Each row is recorded with the id of the first batch that contained it. A batch counts only its own
    rows and upserts the counts under its id, so replays are idempotent. Totals are summed across batches.
    `count` must aggregate by `group_columns`, the first of which must be a date.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: Schema,
        key: Sequence[str],
        count: Callable[[DataFrame], DataFrame],
        group_columns: Sequence[str],
        derived_columns: Mapping[str, Column],
    ):
        self._key = ["month", *key]
        self._count = count
        self._derived = dict(derived_columns)
        self._year = year(group_columns[0])
        self._groups = ["year", *group_columns]
        self._seen = lake.table(
            f"{name}_seen", {**schema, "batch_id": "bigint"}, ["month"]
        )
        counts_df = count(self._seen.read()).withColumn("year", self._year)
        self._sums = [
            F.sum(column).alias(column)
            for column in counts_df.columns
            if column not in self._groups
        ]
        self._batches = lake.table(
            f"{name}_batches",
            {**dict(counts_df.dtypes), "batch_id": "bigint"},
            ["year"],
        )
        self._totals = lake.table(
            name, dict(counts_df.withColumns(self._derived).dtypes), ["year"]
        )

    def add(self, batch_df: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        """Add a batch to the totals. `batch_df` must already be deduplicated."""
        current_batch_id = lit(batch_id).cast("bigint")
        batch_df = scratch.save(batch_df)
        seen_df = self._seen.read_around(batch_df).select(*self._key, "batch_id")
        first_seen_df = scratch.save(
            batch_df.join(seen_df, self._key, "left").filter(
                coalesce("batch_id", current_batch_id) == current_batch_id
            )
        )
        self._seen.append(
            first_seen_df.filter("batch_id IS NULL").withColumn(
                "batch_id", current_batch_id
            )
        )

        counts_df = scratch.save(
            self._count(first_seen_df).withColumns(
                {"year": self._year, "batch_id": current_batch_id}
            )
        )
        self._batches.upsert(counts_df, [*self._groups, "batch_id"])
        totals_df = (
            self._batches.read_matching(counts_df.select(*self._groups))
            .groupBy(*self._groups)
            .agg(*self._sums)
        )
        self._totals.replace(
            counts_df.select(*self._groups), totals_df.withColumns(self._derived)
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._totals.read().drop("year")


def stream_informality_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `informality_rates` by quarter, region and sex as respondents arrive.

    Streaming state holds one running total per group, and each batch upserts the groups that changed.
    """
    target = Lake.for_output(spark, output_dir)
    group_columns = [*PERIOD, "region", "sex"]
    workers_df = to_gold(
        Lake(spark, data_dir).respondents.read_stream(files_per_batch), "loaded_at"
    )
    totals_df = workers_df.groupBy(*group_columns).agg(
        *informality_rate_aggregates(), F.max("loaded_at").alias("last_loaded_at")
    )
    rates_table = target.table("informality_rates", dict(totals_df.dtypes), ["year"])

    def process_batch(
        updates_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        rates_table.upsert(scratch.save(updates_df), group_columns)

    process_available_batches(totals_df, process_batch, target, "rates", mode="update")
    return rates_table.read()


def stream_run_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `daily_health`, with an alert for each day and stage that misses the success rate target."""
    target = Lake.for_output(spark, output_dir)
    key = ["run_id", "stage"]
    group_columns = ["day", "stage"]
    counter = _IdempotentCounter(
        target,
        "daily_health",
        _EXECUTIONS_SCHEMA,
        key,
        outcomes_by_day,
        group_columns,
        health_columns(),
    )

    def process_batch(
        run_log_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        counter.add(
            run_log_df.withColumn("month", utc_month("started_at"))
            .select(*_EXECUTIONS_SCHEMA)
            .distinct(),
            batch_id,
            scratch,
        )

    process_available_batches(
        Lake(spark, data_dir).run_log.read_stream(files_per_batch),
        process_batch,
        target,
        "daily_health",
    )
    return counter.read()


def stream_fairness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `monthly_fairness` with each model's error rates by sex and race as scores arrive.

    Each batch reads only the respondents within its id range.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    workers_df = to_gold(source.respondents.read())
    key = ["model", "respondent_id"]
    group_columns = ["month", "model", "attribute", "code"]
    count_outcomes = partial(outcomes_by_group, by=["model", "month"])
    counter = _IdempotentCounter(
        target,
        "monthly_fairness",
        _PREDICTIONS_SCHEMA,
        key,
        count_outcomes,
        group_columns,
        compute_metrics("recall", "fpr"),
    )

    def process_batch(
        scores_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        id_range = scores_df.agg(F.min("respondent_id"), F.max("respondent_id")).first()
        labelled_df = join_scores_to_workers(
            scores_df, workers_df.filter(col("respondent_id").between(*id_range))
        )
        counter.add(
            labelled_df.withColumn("month", utc_month("scored_at")).select(
                *_PREDICTIONS_SCHEMA
            ),
            batch_id,
            scratch,
        )

    process_available_batches(
        source.model_scores.read_stream(files_per_batch),
        process_batch,
        target,
        "monthly_fairness",
    )
    return counter.read()
