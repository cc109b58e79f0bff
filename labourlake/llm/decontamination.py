"""Detect benchmark contamination, even with changed numbers, names and units. Uses only DataFrame functions.

Documents and benchmark items are normalised to templates, so "Tom ran 5 km" becomes `<name> ran <number> <unit>`,
then joined on sliding-window hashes. A rewritten question substitutes values consistently: every "Tom" becomes
the same name, and no other name maps to it. Matches with inconsistent substitutions are discarded.

Each window is also hashed on its literal values, to catch copies whose capitalisation causes missed or false
name detections. Joining on templates that are mostly slots would match every numeric sequence in the corpus
to every one in the benchmark, so they are only compared where an anchor has aligned the two texts.
An item's anchors are its distinctive windows or, if it has none, the window with the most literal tokens.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from labourlake.llm.frames import let, deduplicate_by_key, get_document_texts
from labourlake.llm.scratch import ScratchTables, materialize

WINDOW_SIZE = 8
# An item is reported if its matched tokens reach either this count or this share of the item.
MIN_TOKENS = 13
MIN_SHARE = 0.5
MIN_CONSISTENCY = 0.75
# Shorter items would match almost any text.
MIN_ITEM_TOKENS = 4
# A window with at least this share of literal (non-slot) tokens is distinctive: it can match on template alone.
MIN_LITERAL_SHARE = 1 / 3
MAX_BROADCAST_HASHES = 5_000_000

TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of currency, ratio, temperature, length, weight, volume, time and speed.
UNITS = """$ € £ ¥ dollar dollars euro euros cent cents yen % percent ° degree degrees
    mm cm m km meter meters metre metres centimeters kilometer kilometers kilometres inch inches ft foot feet yard yards
    mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph""".split()
# Common English, French, German and Spanish sentence starters that should not be tagged as names.
SENTENCE_STARTERS = """a after all an and are as at be before but by calculate can compute did do does each every explain find for
    from given he her his how if in is it its let no now of on or she so solve suppose that the their then there these
    they this to was we what when where which while who why with yes you
    combien dans de des du elle en et il la le les pour que quel quelle si un une
    das der die ein eine er es sie und wenn wie
    cuál cuántos el ella las los qué una y""".split()


def _template_token(token: Column, lower: Column) -> Column:
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | lower.isin(NUMBER_WORDS),
            "<number>",
        )
        .when(lower.isin(UNITS), "<unit>")
        .when(
            (token != lower) & ~lower.isin(SENTENCE_STARTERS) & (token != upper(token)),
            "<name>",
        )
        .otherwise(lower)
    )


def canonicalise(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Tokenise texts, returning `key`, `values` (lowercase tokens) and `template` (tokens with typed placeholders)."""
    return (
        texts.select(key, regexp_extract_all("text", lit(TOKEN), 0).alias("tokens"))
        .withColumn("values", transform("tokens", lambda token: F.lower(token)))
        .select(
            key,
            "values",
            zip_with("tokens", "values", _template_token).alias("template"),
        )
    )


def _slice_window_tokens(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.slice(name, col("start"), col("width"))
            for name in ("values", "template")
        }
    )


def _build_sliding_windows(canonical: DataFrame) -> DataFrame:
    """Return one row per sliding window of `width` tokens, with its 1-based `start` position."""
    n_windows = size("template") - col("width") + 1
    starts = explode(when(n_windows > 0, sequence(lit(1), n_windows)))
    return _slice_window_tokens(canonical.withColumn("start", starts))


def _explode_hashes(*columns: Column | str) -> Column:
    return explode(array(*map(xxhash64, columns))).alias("hash")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    # Names cannot be detected in all-lowercase or all-uppercase text, so index those variants too.
    case_variants = explode(array(col("text"), F.lower("text"), upper("text")))
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        "item_id", case_variants.alias("text")
    )
    tokenised = canonicalise(items, "item_id").withColumn(
        "item_tokens", size("template")
    )
    tokenised = tokenised.filter(col("item_tokens") >= MIN_ITEM_TOKENS).withColumn(
        "spelling", xxhash64("template", "values")
    )
    n_literal = size(F.filter("template", lambda token: ~token.startswith("<")))
    rank_window = Window.partitionBy("item_id", "spelling").orderBy(
        desc("n_literal"), "start"
    )
    has_most_literals = (row_number().over(rank_window) == 1) & (col("n_literal") > 0)
    match_key = when(col("is_anchor"), col("template")).otherwise(col("values"))
    return (
        _build_sliding_windows(
            tokenised.withColumn("width", least("item_tokens", lit(window)))
        )
        .withColumn("n_literal", n_literal)
        .withColumn(
            "is_distinctive", col("n_literal") >= MIN_LITERAL_SHARE * col("width")
        )
        .withColumn("is_anchor", col("is_distinctive") | has_most_literals)
        .select(
            _explode_hashes(match_key, "values"),
            xxhash64("template").alias("template_hash"),
            "is_distinctive",
            "is_anchor",
            "width",
            "item_id",
            "item_tokens",
            col("start").alias("item_start"),
            col("values").alias("item_values"),
            transform("template", lambda token: token.startswith("<")).alias("is_slot"),
        )
        .distinct()
    )


def _find_matching_windows(
    texts: DataFrame, index: DataFrame, max_broadcast_hashes: int
) -> DataFrame:
    counts_by_width = dict(index.groupBy("width").count().collect())
    widths = explode(lit(sorted(counts_by_width)).cast("array<int>"))
    windows = _build_sliding_windows(canonicalise(texts).withColumn("width", widths))
    windows = windows.select(
        "doc_id", "start", "values", _explode_hashes("template", "values")
    )
    if sum(counts_by_width.values()) <= max_broadcast_hashes:
        # Optimisation only: pre-filter with a broadcast semi-join to avoid shuffling unmatched windows.
        windows = windows.join(broadcast(index.select("hash")), "hash", "left_semi")
    return windows.join(index, "hash").drop("hash")


def _extend_anchor_matches(
    matches: DataFrame, texts: DataFrame, index: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the non-anchor windows whose templates match at the same offset as an anchor in `matches`."""
    item_keys = ["item_id", "item_tokens"]
    offset = (col("start") - col("item_start")).alias("offset")
    candidates = scratch.save(
        matches.filter("is_anchor")
        .select("doc_id", *item_keys, offset)
        .distinct()
        .join(index.filter("NOT is_anchor"), item_keys)
        .withColumn("start", col("item_start") + col("offset"))
        .filter("start >= 1")
        .drop("hash", "offset")
    )
    spans = candidates.groupBy("doc_id").agg(
        collect_set(struct("start", "width")).alias("places")
    )
    aligned = canonicalise(texts.join(candidates, "doc_id", "left_semi")).join(
        spans, "doc_id"
    )
    return (
        _slice_window_tokens(
            aligned.select("doc_id", "values", "template", inline("places"))
        )
        .select(
            "doc_id", "start", "values", xxhash64("template").alias("template_hash")
        )
        .join(candidates, ["doc_id", "start", "template_hash"])
    )


def _is_consistent(tokens_col: str, min_consistency: float) -> Column:
    def meets_threshold(slots: Column) -> Column:
        min_distinct = least(
            size(array_distinct(slots.was)), size(array_distinct(slots.now))
        )
        return min_distinct >= min_consistency * size(slots)

    slot_pairs = transform(
        F.filter(tokens_col, lambda token: token.is_slot),
        lambda token: token.dropFields("place"),
    )
    return let(array_distinct(slot_pairs), meets_threshold)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_consistency: float = MIN_CONSISTENCY,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per document-item match: doc_id, item_id, matched_tokens, coverage, reparameterised.

    Matching ignores case, punctuation and whitespace. Windows with the same document-to-item offset
    form an alignment. Its consistency is the smaller of the two sides' distinct slot value counts,
    divided by the number of distinct value pairs: 1 for a one-to-one mapping. The alignments that
    reach `min_consistency` must together cover at least MIN_TOKENS or MIN_SHARE of the item.

    Windows that are mostly slots and have different values only count if their alignment has a
    distinctive window or covers the whole item, and remains consistent when they are included.
    An item made up entirely of slots can only be matched on its values.

    Items shorter than `window` must match in full. Items with a null id or fewer than MIN_ITEM_TOKENS
    are ignored, and duplicates count once. See the package docstring for document edge cases.
    """
    positions = sequence("item_start", col("item_start") + col("width") - 1).alias(
        "place"
    )
    token = explode(
        arrays_zip(
            positions,
            "is_slot",
            col("item_values").alias("was"),
            col("values").alias("now"),
        )
    )
    is_strong_match = col("is_distinctive") | (col("values") == col("item_values"))
    can_extend = col("is_distinctive") | (
        size(array_distinct("extended.place")) == col("item_tokens")
    )
    strong_tokens = when(_is_consistent("firm", min_consistency), col("firm"))
    accepted_tokens = when(
        can_extend & _is_consistent("extended", min_consistency), col("extended")
    ).otherwise(strong_tokens)
    texts = get_document_texts(documents)
    with ScratchTables(documents.sparkSession) as scratch:
        index = scratch.save(_build_benchmark_windows(benchmark, window))
        matches = scratch.save(
            _find_matching_windows(texts, index, max_broadcast_hashes)
        )
        return materialize(
            matches.unionByName(_extend_anchor_matches(matches, texts, index, scratch))
            .withColumn("is_firm", is_strong_match)
            .withColumn("token", token)
            .groupBy(
                "doc_id", "item_id", "item_tokens", col("start") - col("item_start")
            )
            .agg(
                collect_set("token").alias("extended"),
                collect_set(when(col("is_firm"), col("token"))).alias("firm"),
                bool_or("is_distinctive").alias("is_distinctive"),
            )
            .select("doc_id", "item_id", "item_tokens", inline(accepted_tokens))
            .groupBy("doc_id", "item_id")
            .agg(
                size(collect_set("place")).cast("bigint").alias("matched_tokens"),
                (size(collect_set("place")) / F.max("item_tokens")).alias("coverage"),
                bool_or(col("was") != col("now")).alias("reparameterised"),
            )
            .filter(
                (col("matched_tokens") >= MIN_TOKENS) | (col("coverage") >= MIN_SHARE)
            )
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Return one row per document: doc_id, contaminated, n_items and its longest `find_benchmark_matches` match."""
    match = struct("item_id", "matched_tokens", "coverage", "reparameterised")
    match_summary = (
        find_benchmark_matches(documents, benchmark, **settings)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            min_by(match, struct(-col("matched_tokens"), "item_id")).alias("best"),
        )
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    flagged = doc_ids.join(match_summary, "doc_id", "left").fillna({"n_items": 0})
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all input columns."""
    contaminated_ids = find_benchmark_matches(documents, benchmark, **settings).select(
        "doc_id"
    )
    return deduplicate_by_key(documents).join(contaminated_ids, "doc_id", "left_anti")
