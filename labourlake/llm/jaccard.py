"""An exact Jaccard self-join on word shingles using the grouped prefix join (Bouros et al., 2012).

Two similar sets must share a shingle in their prefixes, which hold their rarest shingles. Documents
with the same prefix and size form a *group*, which is filtered once for all its members.

The number of pairs grows quadratically with the number of near-duplicates, so candidate pairs are
never materialised as rows. Groups that share prefix shingles are bucketed into *cells*, and the
prefix, position and count filters first select the cell pairs that can contain a match. Cells are
split into compressed *blocks* of bounded size, and a pair of blocks forms a *tile*. A task filters
the group pairs of one tile, expands them into member pairs and verifies those. Each member pair
belongs to exactly one tile.

Tiles are streamed from a join and never stored, and only the texts of candidate cells are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from labourlake.llm.batches import lengths_to_offsets, rebatch_by_text_size
from labourlake.llm.components import connected_components
from labourlake.llm.frames import deduplicate_by_key, get_document_texts
from labourlake.llm.scratch import ScratchTables, materialize
from labourlake.llm.shingles import ShingleOrder
from labourlake.llm.sieve import BloomFilter

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Groups share a cell if more than this many have the same prefix shingle, or if they share this fraction of a prefix.
FREQUENT_SHINGLE_THRESHOLD = 16
CLOSE_SHARE = 0.25
# Approximate limits on the number of sets and shingles in a block (one side of a tile).
TILE_SETS = 512
TILE_SHINGLES = 200_000
# Maximum number of stripes a cell's blocks are partitioned into. A block is replicated once per stripe it joins.
STRIPES = 16
# Number of entries of a tile's incidence matrix that are multiplied at once.
MATRIX_CELLS = 1 << 20

GROUP_KEY = ["size", "prefix_key"]
CELL_KEY = ["band", "anchor"]
OTHER_CELL_KEY = ["other_band", "other_anchor"]

TileSummariser = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _get_prefix(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    return shingles[
        : len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _compute_signatures(
    texts: DataFrame, shingle_order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Compute each document's shingle set size, its prefix, and hashes of the set and the prefix."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = list(shingle_order.value.sets(batch["text"]))
            prefixes = [_get_prefix(shingles, threshold) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "prefix_key": [
                        xxhash.xxh3_128_digest(prefix) for prefix in prefixes
                    ],
                    "prefix": _to_list_array(prefixes),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, size bigint, set_key binary, prefix_key binary, prefix array<bigint>",
    )


def _group_prefixes(
    signatures: DataFrame, groups: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return each group's prefix. Most documents represent a single-set group, so their prefixes skip the shuffle."""
    prefixes = signatures.filter("size > 0").selectExpr(
        "doc_id AS group_id", "size", "prefix"
    )
    non_singleton_ids = scratch.save(
        prefixes.select("group_id").join(
            groups.filter("n_sets = 1"), "group_id", "left_anti"
        )
    )
    candidates, singletons = BloomFilter.of(
        non_singleton_ids, "group_id", scratch.save
    ).split(prefixes, "group_id")
    representatives = scratch.save(
        candidates.join(
            groups.select("group_id", "n_sets").hint("shuffle_hash"), "group_id"
        )
    )
    return representatives.unionByName(singletons.withColumn("n_sets", lit(1)))


def _max_candidate_size(overlap: str, threshold: Fraction) -> Column:
    """Return the largest set size that can match a set of `size` when the two share `overlap` shingles."""
    return expr(
        f"({overlap}) * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size"
    )


def _build_shared_postings(
    groups: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle that also occurs in another set's prefix.

    `reach` is the position filter: the largest candidate size that can still meet the threshold if this
    is the first shingle the two sets share. Each size `band` is slightly wider than the threshold
    allows, so similar sets fall in the same or adjacent bands regardless of rounding in the logarithm.
    """
    postings = groups.select(
        "group_id", "size", "n_sets", posexplode("prefix").alias("position", "shingle")
    )
    # Nearly all of these shingles are unique, so map-side aggregation would only spill.
    counts = (
        postings.repartition("shingle")
        .groupBy("shingle")
        .agg(F.sum("n_sets").alias("n"))
    )
    shared_shingles = scratch.save(counts.filter("n > 1").drop("n"))
    candidates, _ = BloomFilter.of(shared_shingles, "shingle", scratch.save).split(
        postings, "shingle"
    )
    band = (
        floor(log("size") / (1e-9 - math.log(threshold)))
        if threshold < 1
        else col("size")
    )
    max_size = _max_candidate_size("size - position", threshold)
    return candidates.join(shared_shingles.hint("shuffle_hash"), "shingle").withColumns(
        {"reach": max_size, "band": band}
    )


def _assign_anchors(
    postings: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Assign each group to a cell, keyed by its band and an `anchor`: the lowest group ID to co-locate it with.

    Groups are co-located first by a frequent shingle, which would otherwise create many cell pairs,
    and then by substantial prefix overlap. The assignment affects shuffle volume but never the
    result. `n_shared` counts the group's postings.
    """
    shingle_stats = postings.groupBy("shingle", "band").agg(
        F.min("group_id").alias("anchor"), count("*").alias("crowd")
    )
    has_high_overlap = count("*") >= F.max("size") * float(1 - threshold) * CLOSE_SHARE
    anchor_candidates = (
        postings.join(
            scratch.save(shingle_stats.filter("crowd > 1")).hint("shuffle_hash"),
            ["shingle", "band"],
            "left",
        )
        .groupBy("group_id", "band", coalesce("anchor", "group_id").alias("anchor"))
        .agg(
            (F.max("crowd") > FREQUENT_SHINGLE_THRESHOLD).alias("is_crowded"),
            has_high_overlap.alias("is_close"),
            count("*").alias("n_shared"),
        )
    )
    anchor = "coalesce(min(anchor) FILTER (WHERE is_crowded), min(anchor) FILTER (WHERE is_close), group_id)"
    return anchor_candidates.groupBy("group_id", "band").agg(
        expr(anchor).alias("anchor"), F.sum("n_shared").alias("n_shared")
    )


def _find_candidate_cell_pairs(
    postings: DataFrame, anchors: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Return the distinct cell pairs, including self-pairs, in which some pair of sets can pass all filters.

    The overlap of two sets is at most their prefix overlap plus the suffix after the prefix that ends
    first. One set must therefore be within the other's `span`, the largest candidate size allowed by
    all its postings. At threshold t, the prefix overlap must also exceed t (smaller - t larger) / (1 + t).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    agg_exprs = [
        "min(size) least",
        "max(size) most",
        "max(reach) reach",
        "max(span) span",
        "sum(n_sets) n_sets",
    ]
    cell_stats = scratch.save(
        postings.join(anchors.hint("shuffle_hash"), ["group_id", "band"])
        .withColumn(
            "span",
            _max_candidate_size(
                f"n_shared + size - size * {denominator - numerator} DIV {denominator} - 1",
                threshold,
            ),
        )
        .groupBy("shingle", *CELL_KEY)
        .agg(*map(expr, agg_exprs))
    )
    other_cell_stats = cell_stats.toDF(
        "shingle", *[f"other_{name}" for name in cell_stats.columns[1:]]
    )
    t = float(threshold)
    min_overlap = (
        t
        * (
            F.min(least("least", "other_least"))
            - t * F.max(greatest("most", "other_most"))
        )
        / (1 + t)
    )
    passes_position_filter = bool_or(
        expr("least <= other_reach AND other_least <= reach")
    )
    return (
        cell_stats.withColumn("other_band", explode(F.array("band", col("band") + 1)))
        .join(other_cell_stats, ["shingle", "other_band"])
        .filter(
            "band < other_band OR anchor < other_anchor OR anchor = other_anchor AND n_sets > 1"
        )
        .filter(
            f"(least <= other_span OR other_least <= span) AND other_least * {numerator} <= most * {denominator}"
        )
        .groupBy(*CELL_KEY, *OTHER_CELL_KEY)
        .agg((passes_position_filter & (count("*") >= min_overlap)).alias("passes"))
        .filter("passes")
        .drop("passes")
    )


def _count_overlaps(
    sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by `rows` with each other set indexed by `columns`."""
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, elements, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[elements] > 1
    set_indices = set_indices[is_shared]
    elements = (np.cumsum(counts > 1) - 1)[elements[is_shared]]
    n_shared = np.count_nonzero(counts > 1)
    chunk_size = max(MATRIX_CELLS // len(sets), 1)
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (elements >= start) & (elements < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[set_indices[in_chunk], elements[in_chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps


def _join_tile(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's matching pairs as left row indices, right row indices and Jaccard similarities."""
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in sets])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )

    _, representatives, row_groups = np.unique(
        tile["group_id"].to_numpy(), return_index=True, return_inverse=True
    )
    all_groups = np.arange(len(representatives))
    group_pairs = (
        _count_overlaps(
            [_get_prefix(sets[index], threshold) for index in representatives],
            all_groups,
            all_groups,
        )
        > 0
    )
    np.fill_diagonal(group_pairs, True)
    passes_length_filter = (
        threshold.denominator * sizes[representatives, None]
        >= threshold.numerator * sizes[representatives]
    )
    group_pairs &= passes_length_filter & passes_length_filter.T

    candidates = group_pairs[np.ix_(row_groups[left], row_groups[right])]
    rows, columns = np.nonzero(
        np.triu(candidates, 1) if np.array_equal(left, right) else candidates
    )
    intersection = (
        _count_overlaps(sets, left, right)[rows, columns] if len(rows) else rows
    )
    union = sizes[left[rows]] + sizes[right[columns]] - intersection
    is_match = threshold.denominator * intersection >= threshold.numerator * union
    return (
        left[rows[is_match]],
        right[columns[is_match]],
        intersection[is_match] / union[is_match],
    )


def _links_to_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    """Return each linked set's component root (lowest set ID) and number of linked documents within a tile."""
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(len(ids))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return pa.table({"set_id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _links_to_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    return pa.table(
        {
            "left_id": ids[np.minimum(left, right)],
            "right_id": ids[np.maximum(left, right)],
            "similarity": similarity,
        }
    )


def _compute_cell_metadata(members: DataFrame, cell_pairs: DataFrame) -> DataFrame:
    """Compute each candidate cell's block count, and whether its blocks join with themselves and with other blocks."""
    load = greatest(
        count("*") / TILE_SETS, F.sum(least("size", lit(TILE_SHINGLES))) / TILE_SHINGLES
    )
    pairs = cell_pairs.withColumn(
        "is_own", expr("band = other_band AND anchor = other_anchor")
    )
    endpoints = pairs.select(*CELL_KEY, "is_own").union(
        pairs.select(*OTHER_CELL_KEY, "is_own")
    )
    return (
        members.groupBy(*CELL_KEY)
        .agg(ceil(load).alias("n_parts"))
        .join(
            endpoints.groupBy(*CELL_KEY).agg(
                expr("any(is_own) meets_itself"), expr("any(NOT is_own) has_partner")
            ),
            CELL_KEY,
        )
        .selectExpr(
            *CELL_KEY,
            "n_parts",
            "meets_itself",
            "has_partner OR n_parts > 1 AS meets_others",
        )
    )


def _serialise_sets(sets: pa.Table) -> bytes:
    """Serialise sets as zstd-compressed Arrow IPC, where a near-duplicate costs little more than its differences."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sets.schema) as writer:
        writer.write_table(sets.combine_chunks())
    stream = sink.getvalue()
    return stream.size.to_bytes(8) + pa.compress(stream, "zstd", asbytes=True)


def _deserialise_sets(payload: bytes, is_left: bool, is_right: bool) -> pa.Table:
    sets = pa.ipc.open_stream(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd")
    ).read_all()
    sets = sets.append_column("is_left", pa.repeat(is_left, len(sets)))
    return sets.append_column("is_right", pa.repeat(is_right, len(sets)))


def _build_blocks(
    texts: DataFrame,
    members: DataFrame,
    cells: DataFrame,
    shingle_order: Broadcast,
    scratch: ScratchTables,
) -> DataFrame:
    """Return one row per block of each candidate cell, with its members' full shingle sets serialised in `sets`.

    Most blocks have two rows, so `applyInArrow`, which opens a stream for each group, would cost far more.
    """
    block_cols = [*CELL_KEY, "part", "meets_itself", "meets_others"]
    member_cols = ["set_id", "group_id", "copies"]
    assignments = members.join(cells, CELL_KEY).withColumn(
        "part", pmod(xxhash64("set_id"), "n_parts")
    )
    assignments = scratch.save(assignments.select(*block_cols, *member_cols))
    candidates, _ = BloomFilter.of(assignments, "set_id", scratch.save).split(
        texts.withColumnRenamed("doc_id", "set_id"), "set_id"
    )

    def iter_block_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = batch.drop_columns("text").append_column(
                "shingles", _to_list_array([*shingle_order.value.sets(batch["text"])])
            )
            run_ends = pc.run_end_encode(sets["block"]).run_ends.to_pylist()
            yield from (sets[start:stop] for start, stop in pairwise([0, *run_ends]))

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (first, *rest) in groupby(
            iter_block_chunks(batches), lambda chunk: chunk["block"][0].as_py()
        ):
            sets = pa.Table.from_batches([first, *rest]).select(
                [*member_cols, "shingles"]
            )
            yield first.select(block_cols)[:1].append_column(
                "sets", pa.array([_serialise_sets(sets)], pa.binary())
            )

    return (
        candidates.join(assignments.hint("shuffle_hash"), "set_id")
        .withColumn("block", concat_ws("/", *CELL_KEY, "part"))
        .repartition("block")
        .sortWithinPartitions("block", "set_id")
        .mapInArrow(
            serialise_blocks,
            f"{assignments.select(*block_cols).schema.toNullable().toDDL()}, sets binary",
        )
    )


def _build_tiles(
    blocks: DataFrame, cells: DataFrame, cell_pairs: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the `sets` and `other_sets` of every tile. `other_sets` is null when a block is joined with itself.

    The smaller cell of each pair is shuffled to the larger one. Blocks are replicated per stripe and
    paired by the join, so a block's replication factor stays bounded however large the other cell is.
    """
    cell_sizes = cells.select(*CELL_KEY, "n_parts")
    cell = struct("n_parts", *CELL_KEY)
    other_cell = expr(
        "struct(other_n_parts AS n_parts, other_band AS band, other_anchor AS anchor)"
    )
    ordered_pairs = scratch.save(
        cell_pairs.join(cell_sizes, CELL_KEY)
        .join(cell_sizes.toDF(*OTHER_CELL_KEY, "other_n_parts"), OTHER_CELL_KEY)
        .select(
            least(cell, other_cell).alias("guest"),
            greatest(cell, other_cell).alias("host"),
        )
        .filter("guest != host OR guest.n_parts > 1")
        .select("guest.*", "host.*")
        .toDF("n_parts", *CELL_KEY, "other_n_parts", *OTHER_CELL_KEY)
    )

    def explode_stripes(n_parts_col: str) -> Column:
        return expr(f"explode(sequence(0L, least({n_parts_col}, {STRIPES}) - 1))")

    blocks_to_join = blocks.filter("meets_others").select(*CELL_KEY, "part", "sets")
    left_blocks = (
        blocks_to_join.join(ordered_pairs.hint("shuffle_hash"), CELL_KEY)
        .withColumn("stripe", col("part") % STRIPES)
        .withColumn("other_stripe", explode_stripes("other_n_parts"))
    )
    right_blocks = (
        blocks_to_join.toDF(*OTHER_CELL_KEY, "other_part", "other_sets")
        .join(
            ordered_pairs.groupBy(*OTHER_CELL_KEY)
            .agg(F.max("n_parts").alias("most_parts"))
            .hint("shuffle_hash"),
            OTHER_CELL_KEY,
        )
        .withColumn("other_stripe", col("other_part") % STRIPES)
        .withColumn("stripe", explode_stripes("most_parts"))
    )
    return (
        left_blocks.join(
            right_blocks.hint("merge"), [*OTHER_CELL_KEY, "stripe", "other_stripe"]
        )
        .filter("band != other_band OR anchor != other_anchor OR part < other_part")
        .select("sets", "other_sets")
        .union(blocks.filter("meets_itself").select("sets", lit(None)))
    )


def _deserialise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each tile's sets in ascending `set_id` order, flagged by join side."""
    for batch in batches:
        for sets, other_sets in zip(
            batch["sets"].to_pylist(), batch["other_sets"].to_pylist()
        ):
            if other_sets is None:
                yield _deserialise_sets(sets, True, True)
            else:
                yield pa.concat_tables(
                    [
                        _deserialise_sets(sets, True, False),
                        _deserialise_sets(other_sets, False, True),
                    ]
                ).sort_by("set_id")


def _run_similarity_join(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    summarise: TileSummariser,
    schema: str,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set, identified by its lowest doc_id, and the output of `summarise` on each tile's links."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = get_document_texts(documents)
    shingle_order = documents.sparkSession.sparkContext.broadcast(
        ShingleOrder.fit(texts, shingle_words)
    )
    signatures = scratch.save(
        _compute_signatures(texts, shingle_order, threshold_ratio)
    )

    sets = signatures.filter("size > 0").groupBy("set_key", *GROUP_KEY)
    sets = scratch.save(
        sets.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    groups = scratch.save(
        sets.groupBy(*GROUP_KEY).agg(
            F.min("set_id").alias("group_id"), count("*").alias("n_sets")
        )
    )
    with ScratchTables(documents.sparkSession) as step_scratch:
        postings = scratch.save(
            _build_shared_postings(
                _group_prefixes(signatures, groups, step_scratch),
                threshold_ratio,
                step_scratch,
            )
        )
    with ScratchTables(documents.sparkSession) as step_scratch:
        anchors = step_scratch.save(
            _assign_anchors(postings, threshold_ratio, step_scratch)
        )
        cell_pairs = scratch.save(
            _find_candidate_cell_pairs(postings, anchors, threshold_ratio, step_scratch)
        )
        members = scratch.save(
            sets.drop("set_key")
            .join(groups.join(anchors, "group_id"), GROUP_KEY)
            .drop("prefix_key")
        )
    cells = scratch.save(_compute_cell_metadata(members, cell_pairs))
    blocks = scratch.save(_build_blocks(texts, members, cells, shingle_order, scratch))

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _deserialise_tiles(batches):
            left, right, similarity = _join_tile(tile, threshold_ratio)
            if len(left):
                yield from summarise(
                    tile, left, right, similarity
                ).combine_chunks().to_batches()

    links = _build_tiles(blocks, cells, cell_pairs, scratch).mapInArrow(
        verify_tiles, schema
    )
    membership = signatures.select("doc_id", "set_key", "size").join(
        sets.drop(*GROUP_KEY), "set_key", "left"
    )
    return (
        membership.withColumn("set_id", coalesce("set_id", "doc_id")).fillna(
            {"copies": 1}
        ),
        links,
    )


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Cluster similar documents and return one row each: doc_id, n_shingles, component_id, n_links, set_id.

    A document's set holds its distinct n-grams of `shingle_words` words, split on ASCII whitespace
    with A-Z lowercased. A shorter text is a single shingle; a text without words has none and is
    never linked. Two documents are linked if their Jaccard similarity is at least `threshold`,
    compared using integer arithmetic. `component_id` is the lowest doc_id in the connected component,
    `n_links` counts directly linked documents, and `set_id` is the lowest doc_id with an identical
    set. See the package documentation for other edge cases.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        schema = "set_id bigint, root bigint, n_links bigint"
        membership, forests = _run_similarity_join(
            documents, shingle_words, threshold, _links_to_forest, schema, scratch
        )
        forests = scratch.save(forests)
        components = connected_components(
            forests.select("set_id", "root"), scratch
        ).toDF("set_id", "component_id")
        linked_sets = (
            forests.groupBy("set_id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(components, "set_id", "left")
        )
        return materialize(
            membership.join(scratch.save(linked_sets), "set_id", "left").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component_id, set_id) AS component_id",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
                "set_id",
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the pairs of distinct sets linked by `cluster_similar_documents`, by `set_id`: left_id, right_id, similarity."""
    with ScratchTables(documents.sparkSession) as scratch:
        schema = "left_id bigint, right_id bigint, similarity double"
        return materialize(
            _run_similarity_join(
                documents, shingle_words, threshold, _links_to_pairs, schema, scratch
            )[1]
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster from `cluster_similar_documents`, with all its columns."""
    duplicate_ids = (
        cluster_similar_documents(documents, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    candidates, non_duplicates = BloomFilter.of(
        duplicate_ids, "doc_id", materialize
    ).split(deduplicate_by_key(documents), "doc_id")
    return candidates.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).unionByName(non_duplicates)
