"""Input readers shared across jobs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnan, lit, raise_error, when

from labourlake.functions.periods import Period
from labourlake.ml.metrics import join_scores_to_workers
from labourlake.operators.curation import to_gold
from labourlake.operators.decoding import Layouts
from labourlake.sources.lake import Lake
from labourlake.sources.small import broadcast_if_small, collect_small
from labourlake.sources.storage import list_entries, is_folder
from labourlake.sources.table import Table
from labourlake.variables import PERIOD, PERSON_KEY

logger = logging.getLogger(__name__)

RESPONDENTS, GOLD = "respondents", "gold"


def _resolve_gold_table(lake: Lake, source: str) -> Table | None:
    """Return the lake root if it is itself a table, the lake's Gold table if `source` selects it, or None."""
    if source not in (RESPONDENTS, GOLD):
        raise ValueError(
            f"The source must be '{RESPONDENTS}' or '{GOLD}', not '{source}'."
        )
    names = list(list_entries(lake.spark, lake.root))
    is_lake = {f"{RESPONDENTS}.parquet", f"{GOLD}.parquet"} & set(names) and is_folder(
        lake.spark, lake.root
    )
    if not is_lake and (
        lake.root.endswith(".parquet")
        or any(name.startswith(("year=", "part-")) for name in names)
    ):
        return replace(lake.gold, path=lake.root)
    return lake.gold if source == GOLD else None


def _cast_target(gold: Table, target: str) -> DataFrame:
    """Read the Gold table, validating its numeric or boolean `target` column and casting it to a 0/1 integer."""
    if not any(list_entries(gold.spark, gold.path)):
        return gold.read()
    stored_type = dict(gold.spark.read.parquet(gold.path).dtypes).get(target, "int")
    value = col(target).cast("double")
    error = raise_error(
        concat(lit(f"The target {target} must be 0 or 1, not "), value.cast("string"))
    )
    validated = when(value.isin(0, 1), value.cast("int")).when(
        value.isNotNull() & ~isnan(value), error
    )
    return (
        replace(gold, schema={**gold.schema, target: stored_type})
        .read()
        .withColumn(target, validated)
    )


def read_workers(
    spark: SparkSession,
    data_dir: str,
    source: str = RESPONDENTS,
    target: str | None = None,
) -> DataFrame:
    """Read workers from `data_dir`, a lake root or a Gold table directory. A missing table is read as empty.

    For a lake, `source` selects either the respondents table, which is curated on the fly, or the Gold table.
    `target` names a column of a stored Gold table to be read as a 0/1 target.
    """
    lake = Lake(spark, data_dir)
    if gold := _resolve_gold_table(lake, source):
        return _cast_target(gold, target) if target else gold.read()
    if not lake.respondents.exists() and lake.gold.exists():
        logger.warning(
            "%s has no respondents. Ask for the source '%s' to read its Gold table.",
            lake.root,
            GOLD,
        )
    return to_gold(lake.respondents.read())


def get_worker_key_columns(
    spark: SparkSession, data_dir: str, source: str = RESPONDENTS
) -> list[str]:
    """Return the key columns for `read_workers` rows. Only the respondents source guarantees a `respondent_id`."""
    return (
        PERSON_KEY
        if _resolve_gold_table(Lake(spark, data_dir), source)
        else ["respondent_id"]
    )


def get_distinct_periods(df: DataFrame) -> list[Period]:
    """Collect the distinct periods in `df`."""
    return [
        tuple(row) for row in collect_small(df.select(*PERIOD).distinct(), "periods")
    ]


def read_scored_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid model scores, joined to each worker's target and attributes."""
    lake = Lake(spark, data_dir)
    return join_scores_to_workers(
        lake.model_scores.read().drop("scored_at"), to_gold(lake.respondents.read())
    )


def read_layouts(lake: Lake) -> Layouts:
    """Read the lake's record layouts."""
    return Layouts.from_table(lake.layouts.read())


def read_codebook(lake: Lake) -> DataFrame:
    """Read the lake's codebook, with a broadcast hint if it is small enough."""
    return broadcast_if_small(lake.codebook.read())
