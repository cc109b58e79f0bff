"""Build the Silver and Gold layers and reconcile row counts across layers."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sha2, when

from labourlake.functions.labour import EXCLUSION_REASONS, exclusion_reason, is_worker
from labourlake.functions.periods import Period, in_periods, build_periods
from labourlake.functions.weights import informality_rate_aggregates
from labourlake.inputs import (
    RESPONDENTS,
    get_distinct_periods,
    read_codebook,
    read_layouts,
)
from labourlake.operators.codebook import find_orphan_codes
from labourlake.operators.curation import (
    validate_lines,
    to_gold,
    to_respondents,
    to_quarantine,
    to_silver,
)
from labourlake.operators.decoding import Layouts
from labourlake.operators.layer_audits import (
    LAYERS,
    count_duplicates_by_layer,
    count_by_validation_rule,
    trace_records,
)
from labourlake.operators.line_audits import reconcile_row_counts
from labourlake.operators.manifests import parse_manifests
from labourlake.operators.rates import rate_by
from labourlake.session import cached, run_concurrently
from labourlake.sources.archives import extract_archives
from labourlake.sources.bronze import deduplicate_lines
from labourlake.sources.lake import Lake
from labourlake.sources.small import create_local_df, prefilter_by_keys
from labourlake.sources.storage import ScratchSpace, materialize
from labourlake.sources.table import Table
from labourlake.variables import (
    CODED_VARIABLES,
    FILE_KEY,
    LINE_KEY,
    PERIOD,
    PROXY_TARGET,
)

logger = logging.getLogger(__name__)


class LayerMismatchError(RuntimeError):
    """Raised when a written layer's row counts do not match the reconciliation audit."""


@dataclass(frozen=True)
class RowCounts:
    """A layer's input and output row counts, and the number of rows dropped by each rule."""

    rows_in: int
    rows_out: int
    dropped: Mapping[str, int]


def _log_row_counts(lake: Lake, layer: str, counts: RowCounts) -> None:
    logger.info("%s: %s", layer, counts)
    row = (
        layer,
        datetime.now(UTC),
        counts.rows_in,
        counts.rows_out,
        list(counts.dropped.items()),
    )
    lake.row_counts.append(create_local_df(lake.spark, lake.row_counts.schema, [row]))


def _count_validated(validated: DataFrame) -> RowCounts:
    drop_exprs = {
        "no_layout": "IF(reason = 'no_layout', bronze_rows, 0)",
        "bad_length": "IF(reason = 'bad_length', bronze_rows, 0)",
        "duplicate": "IF(reason IS NULL, bronze_rows - 1, 0)",
    }
    count_exprs = ["bronze_rows", "IF(reason IS NULL, 1, 0)", *drop_exprs.values()]
    rows_in, rows_out, *dropped = validated.selectExpr(
        *[f"coalesce(sum({expr}), 0)" for expr in count_exprs]
    ).first()
    return RowCounts(rows_in, rows_out, dict(zip(drop_exprs, dropped)))


def _count_exclusions(people: DataFrame) -> RowCounts:
    exclusion_aggs = [
        count_if(exclusion_reason() == reason) for reason in EXCLUSION_REASONS
    ]
    rows_in, rows_out, *dropped = people.agg(
        count("*"), count_if(is_worker()), *exclusion_aggs
    ).first()
    return RowCounts(rows_in, rows_out, dict(zip(EXCLUSION_REASONS, dropped)))


def _overwrite_table(
    table: Table, rows: DataFrame, periods: Sequence[Period] | None
) -> None:
    if periods is None:
        table.overwrite(rows)
    else:
        table.replace_periods(periods, rows)


def write_silver(
    lines: DataFrame,
    layouts: Layouts,
    codebook: DataFrame,
    target: Lake,
    periods: Sequence[Period] | None = None,
    audit_callback: Callable[[DataFrame], None] | None = None,
) -> RowCounts:
    """Write Silver, the quarantine table, orphan codes and row counts from a single scan of `lines`.

    If `periods` is given, only those periods are overwritten; otherwise the tables are fully
    overwritten. `audit_callback` receives the counts for every data quality rule.
    """
    with cached(validate_lines(lines, layouts)) as validated:
        counts = _count_validated(validated)
        orphan_codes = find_orphan_codes(
            to_respondents(validated), codebook, [*CODED_VARIABLES, "region"]
        )
        writes = [
            partial(
                _overwrite_table, target.silver, to_silver(validated, codebook), periods
            ),
            partial(
                _overwrite_table, target.quarantine, to_quarantine(validated), periods
            ),
            partial(target.publish, "silver_orphan_codes", orphan_codes),
        ]
        if audit_callback:
            writes.append(
                partial(audit_callback, count_by_validation_rule(lines, validated))
            )
        run_concurrently(target.spark, writes)
    _log_row_counts(target, "silver", counts)
    return counts


def write_gold(
    people: DataFrame, target: Lake, periods: Sequence[Period] | None = None
) -> RowCounts:
    """Overwrite Gold, or only the given `periods`, with the workers in `people`, and log the row counts."""
    actions = [
        partial(_count_exclusions, people),
        partial(_overwrite_table, target.gold, to_gold(people), periods),
    ]
    counts, _ = run_concurrently(target.spark, actions)
    _log_row_counts(target, "gold", counts)
    return counts


def _write_layers(source: Lake, target: Lake, periods: Sequence[Period]) -> None:
    """Rebuild `periods` in Silver from the source's Bronze, then in Gold from the written Silver."""
    write_silver(
        source.bronze.read(),
        read_layouts(source),
        read_codebook(source),
        target,
        periods,
    )
    write_gold(target.silver.read().filter(in_periods(periods)), target, periods)


def deduplicate_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite Bronze without exact duplicate rows, and return it with `raw` replaced by its hash."""
    source = Lake(spark, data_dir).bronze
    target = Lake.for_output(spark, output_dir).bronze
    write = target.rewrite if target.is_same(source) else target.overwrite
    write(deduplicate_lines(source.read()))
    return target.read().select(
        *LINE_KEY, "source_file", "loaded_at", sha2("raw", 256).alias("raw_sha256")
    )


def build_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode Bronze into Silver: one typed and labelled row per distinct record in each file.

    Lines with an invalid length or no layout are quarantined. Codes missing from the codebook are
    retained and reported. Overwrites the periods present in the input and returns their written rows.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    lines = source.bronze.read()
    periods = get_distinct_periods(lines)
    write_silver(lines, read_layouts(source), read_codebook(source), target, periods)
    return target.silver.read().filter(in_periods(periods))


def build_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = (RESPONDENTS,),
) -> DataFrame:
    """Curate respondents into Gold: workers only, with feature, target and lineage columns.

    `sources` names the input tables: 'respondents', 'silver' or both. Silver rows have no
    respondent ID, so `record_id` is also returned when Silver is a source.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    tables = {RESPONDENTS: source.respondents, "silver": source.silver}
    if not sources or set(sources) - set(tables):
        raise ValueError(f"Choose the sources from {list(tables)}.")
    source_dfs = [table.read() for name, table in tables.items() if name in sources]
    write_gold(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs),
        target,
    )
    return target.gold.read().drop(
        "registered", PROXY_TARGET, *([] if "silver" in sources else ["record_id"])
    )


def consolidate_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the typed early years and raw recent quarters into Gold, and return metrics by period and origin."""
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    records = to_respondents(validate_lines(source.bronze.read(), read_layouts(source)))
    target.gold.overwrite(
        to_gold(source.respondents.read()).unionByName(to_gold(records))
    )
    origin = (
        when(col("respondent_id").isNull(), "raw").otherwise("typed").alias("origin")
    )
    return (
        target.gold.read()
        .groupBy(*PERIOD, origin)
        .agg(
            *informality_rate_aggregates(),
            avg("age").alias("mean_age"),
            count("temporary_job").alias("temporary_known"),
        )
    )


def backfill_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    years: Sequence[int],
    quarters: Sequence[int],
) -> DataFrame:
    """Backfill the selected Gold periods in `output_dir` from the respondents, leaving other periods unchanged.

    A selected period with no workers ends up empty, and a failed backfill preserves the existing rows.
    Returns the informality rate of every period in the table, and whether it was `reloaded`.
    """
    gold = Lake(spark, output_dir).gold
    periods = build_periods(years, quarters)
    gold.replace_periods(
        periods,
        to_gold(Lake(spark, data_dir).respondents.read().filter(in_periods(periods))),
    )
    return rate_by(
        gold.read().withColumn("reloaded", in_periods(periods)), [*PERIOD, "reloaded"]
    )


def check_layers(audit: DataFrame, lake: Lake) -> None:
    """Raise LayerMismatchError if per-file row counts in Silver or Gold differ from the audit.

    Only periods with Bronze rows are checked.
    """
    is_audited_period = in_periods(
        get_distinct_periods(audit.filter("bronze_rows > 0"))
    )
    signed_counts = (
        audit.select(*FILE_KEY, "silver_rows", "gold_rows")
        .union(
            lake.silver.read()
            .filter(is_audited_period)
            .selectExpr(*FILE_KEY, "-1", "0")
        )
        .union(
            lake.gold.read().filter(is_audited_period).selectExpr(*FILE_KEY, "0", "-1")
        )
    )
    count_diffs = signed_counts.groupBy(*FILE_KEY).agg(
        F.sum("silver_rows").alias("silver"), F.sum("gold_rows").alias("gold")
    )
    if mismatch_count := count_diffs.filter("silver != 0 OR gold != 0").count():
        raise LayerMismatchError(
            f"The layers in {lake.root} differ from the audit in {mismatch_count} files."
        )


def reconcile_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the input's periods in Silver and Gold, and reconcile per-file row counts from manifest to Gold.

    The audit is computed independently from Bronze, written to `reconciliation`, and then checked
    against the written layers. `unexplained` is the row loss that no rule accounts for.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    lines = source.bronze.read()
    build_layers = partial(_write_layers, source, target, get_distinct_periods(lines))
    reconciliation = reconcile_row_counts(
        lines, source.manifests.read(), read_layouts(source)
    )
    _, audit = run_concurrently(
        spark, [build_layers, partial(target.publish, "reconciliation", reconciliation)]
    )
    check_layers(audit, target)
    return audit


def measure_layer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records per period in a lake's Bronze, Silver and Gold, without writing anything."""
    lake = Lake(spark, data_dir)
    return count_duplicates_by_layer(
        lake.bronze.read(), lake.silver.read(), lake.gold.read()
    )


def layer_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check idempotency by building Silver and Gold twice and counting the duplicates in each layer.

    The result is written to `layer_duplicates`. It has the columns of `measure_layer_duplicates`
    plus `first_rows`, each layer's row count after the first run.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    tables = [source.bronze, target.silver, target.gold]
    periods = get_distinct_periods(source.bronze.read())
    _write_layers(source, target, periods)
    layer_dfs = [
        table.read().select(lit(name).alias("layer"), *PERIOD)
        for name, table in zip(LAYERS, tables)
    ]
    first_run_counts = materialize(
        reduce(DataFrame.union, layer_dfs)
        .groupBy("layer", *PERIOD)
        .agg(count("*").alias("first_rows"))
    )
    _write_layers(source, target, periods)
    audit = first_run_counts.join(
        count_duplicates_by_layer(*[table.read() for table in tables]),
        ["layer", *PERIOD],
        "right",
    )
    return target.publish("layer_duplicates", audit.fillna({"first_rows": 0}))


def trace_gold_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each worker record in Bronze to its line and its manifest's source archive, and write `gold_lineage`.

    The `verdict` is 'confirmed' if the archive contains the same record at the same line, and
    otherwise 'moved', 'not_found', 'no_archive' or 'no_source'.
    """
    lake = Lake(spark, data_dir)
    workers = to_respondents(
        validate_lines(lake.bronze.read(), read_layouts(lake))
    ).filter(is_worker())
    source_urls = parse_manifests(lake.manifests.read()).select(*FILE_KEY, "source_url")
    archives = prefilter_by_keys(
        lake.archives.read().select("url", "content", "location"),
        source_urls.selectExpr("source_url url"),
    )
    with ScratchSpace(spark) as scratch:
        lineage = trace_records(
            workers, source_urls, extract_archives(archives, scratch.save)
        )
        return Lake.for_output(spark, output_dir).publish("gold_lineage", lineage)
