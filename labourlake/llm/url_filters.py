"""URL filtering with allow/block rules and a learnt tree of path templates. Uses only DataFrame functions.

Each host's paths form a tree, which is generalised top-down:

1. Numbers and identifiers within a segment are normalised to `{n}` and `{id}`, and a node's
   infrequent segments are grouped as `{var}`.
2. Sibling branches whose bad-page rate does not differ significantly from their parent's are merged
   into `*`. The rest are merged by direction of deviation and purity band, as in `{es,+1}`.
   Merged branches share their children, so label counts are pooled at deeper levels.
3. A node's *purity* is the fraction of its labelled pages that are bad, smoothed towards its parent's.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    lower,
    octet_length,
    regexp_replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from labourlake.llm.frames import let, deduplicate_by_key
from labourlake.llm.scratch import ScratchTables, materialize
from labourlake.llm.text import url_host, url_path, extract_visible_text

ALLOW, BLOCK = "allow", "block"

# Matches a UUID, or a long alphanumeric token containing both letters and digits.
IDENTIFIER_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?<![0-9a-z])(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])[0-9a-z]{12,}+"
JUNK_SYMBOLS = "[#*$%&|<>!]+"
MAX_JUNK_SHARE = 0.05

NODE_KEY = ["host", "template"]
COUNT_COLUMNS = ["pages", "labelled", "bad"]


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building path templates and deciding which to block."""

    # A segment with fewer pages than this under its parent is treated as a variable.
    min_pages: int = 5
    # Significance threshold for a branch's deviation from its parent, in standard errors.
    z_score: float = 2.58
    # Number of purity bands. Significant branches in the same band are merged if they deviate in the same direction.
    bands: int = 5
    # Smoothing weight of the parent's purity, as a pseudo-count of labelled pages.
    prior_pages: float = 4.0
    min_labelled: int = 5
    min_purity: float = 0.8
    # Maximum tree depth. The remainder of a deeper path is treated as a single final segment.
    levels: int = 6


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null. Block rules take precedence on ties."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def generate_weak_labels(pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return `page_id` and a heuristic `is_bad` label for each page.

    A page is bad if a rule blocks it or its junk symbol ratio exceeds `MAX_JUNK_SHARE`.
    The label is null for unblocked pages with no text.
    """

    def is_junk(text: Column) -> Column:
        symbol_count = octet_length(text) - octet_length(
            regexp_replace(text, JUNK_SYMBOLS, "")
        )
        return try_divide(symbol_count, octet_length(trim(text))) > MAX_JUNK_SHARE

    matched_rule = match_longest_rule(rules, col("host"), col("path"))
    parsed_pages = pages.select(
        "page_id", "html", url_host("url").alias("host"), url_path("url").alias("path")
    )
    is_bad = when(matched_rule.verdict == BLOCK, True).otherwise(
        let(extract_visible_text("html"), is_junk)
    )
    return parsed_pages.select("page_id", is_bad.alias("is_bad"))


def _normalise_path_segments(path: Column, max_depth: int) -> Column:
    masked_path = regexp_replace(
        regexp_replace(lower(path), IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(
        split(btrim(regexp_replace(masked_path, "/+", "/"), lit("/")), "/", max_depth),
        "",
    )


def _sums(df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS], *extra_aggs
    )


def _purity(prior: Column, settings: TreeSettings) -> Column:
    return (col("bad") + settings.prior_pages * prior) / (
        col("labelled") + settings.prior_pages
    )


def _expand_tree_level(
    shapes: DataFrame, depth: int, settings: TreeSettings, scratch: ScratchTables
) -> DataFrame:
    """Merge the children of the nodes at `depth` and assign each shape (normalised path) to its child node."""
    shapes = shapes.withColumn("segment", col("shape")[depth])
    prior = col("purity")
    parent_purity_agg = F.max("purity").alias("purity")
    branch = when(col("pages") >= settings.min_pages, col("segment")).otherwise("{var}")
    segments = scratch.save(
        _sums(shapes, [*NODE_KEY, "segment"], parent_purity_agg).withColumn(
            "branch", branch
        )
    )

    residual = col("bad") - col("labelled") * prior
    is_significant = F.abs(residual) > settings.z_score * sqrt(
        col("labelled") * prior * (1 - prior)
    )
    bucket = when(
        is_significant,
        signum(residual) * ceil(_purity(prior, settings) * settings.bands),
    ).otherwise(0)
    branches = scratch.save(
        _sums(segments, [*NODE_KEY, "branch"], parent_purity_agg).withColumn(
            "kind", bucket.cast("int")
        )
    )

    child_name = (
        when(count("*") == 1, F.min("branch"))
        .when(col("kind") == 0, "*")
        .otherwise(format_string("{%s,+%d}", F.min("branch"), count("*") - 1))
    )
    children = _sums(
        branches, [*NODE_KEY, "kind"], parent_purity_agg, child_name.alias("name")
    )
    children = scratch.save(
        children.select(
            *NODE_KEY, "kind", "name", _purity(prior, settings).alias("child_purity")
        )
    )
    edges = (
        segments.join(branches, [*NODE_KEY, "branch"])
        .select(*NODE_KEY, "segment", "kind")
        .join(children, [*NODE_KEY, "kind"])
    )
    return shapes.join(edges, [*NODE_KEY, "segment"]).selectExpr(
        "host",
        "shape",
        *COUNT_COLUMNS,
        "template || '/' || name AS template",
        "purity AS prior",
        "child_purity AS purity",
    )


def _build_templates(
    shapes: DataFrame, settings: TreeSettings, scratch: ScratchTables
) -> DataFrame:
    """Return the template for each host and shape, with its labelled page count and purity."""
    n_bad, n_labelled, max_depth = (
        shapes.agg(F.sum("bad"), F.sum("labelled"), F.max(size("shape")))
        .fillna(0)
        .first()
    )
    base_rate = lit((n_bad + 1) / (n_labelled + 2))
    roots = _sums(shapes, ["host"]).select(
        "host", base_rate.alias("prior"), _purity(base_rate, settings).alias("purity")
    )
    active = shapes.join(scratch.save(roots), "host").withColumn("template", lit(""))
    finished = []
    for depth in range(max_depth):
        finished.append(active.filter(size("shape") == depth))
        active = scratch.save(
            _expand_tree_level(
                active.filter(size("shape") > depth), depth, settings, scratch
            )
        )
    assignments = reduce(DataFrame.unionByName, finished, active)
    leaves = _sums(assignments, NODE_KEY, F.max("prior").alias("prior"))
    leaves = scratch.save(
        leaves.select(
            *NODE_KEY, "labelled", _purity(col("prior"), settings).alias("purity")
        )
    )
    return assignments.select(*NODE_KEY, "shape").join(leaves, NODE_KEY)


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns one row per page: page_id, host, path, rule, verdict, template, n_labelled, purity.

    `labels` has page_id and is_bad for any subset of the pages. The longest matching rule sets the
    verdict. If none matches, a page is blocked when its template meets `min_labelled` and `min_purity`.

    A URL that is null or lacks `://` has an empty host and path. Null labels are ignored, and a page
    with conflicting labels counts as bad. Rows with a null page_id are dropped, and the rest are
    deduplicated by page_id, keeping the greatest url. Other columns are ignored.
    """
    urls = (
        deduplicate_by_key(pages.select("page_id", "url"), "page_id", ["url"])
        .select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
        .withColumn("shape", _normalise_path_segments(col("path"), settings.levels))
    )
    labels = labels.groupBy("page_id").agg(bool_or("is_bad").alias("is_bad"))
    count_aggs = [
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    ]
    with ScratchTables(pages.sparkSession) as scratch:
        shapes = scratch.save(
            urls.join(labels, "page_id", "left")
            .groupBy("host", "shape")
            .agg(*count_aggs)
        )
        templates = materialize(_build_templates(shapes, settings, scratch))

    is_rejected = (col("labelled") >= settings.min_labelled) & (
        col("purity") >= settings.min_purity
    )
    return (
        urls.join(templates, ["host", "shape"])
        .withColumn("ruled", match_longest_rule(rules, col("host"), col("path")))
        .select(
            "page_id",
            "host",
            "path",
            "ruled.rule",
            coalesce("ruled.verdict", when(is_rejected, BLOCK).otherwise(ALLOW)).alias(
                "verdict"
            ),
            "template",
            col("labelled").alias("n_labelled"),
            "purity",
        )
    )
