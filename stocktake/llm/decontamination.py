"""Detect benchmark contamination, including copies with changed numbers, names and units. Built-in expressions only.

Both sides are normalized to *templates*: lowercase tokens without punctuation, in which numbers, names (capitalized
words) and units are typed slots. Sliding windows over the templates are joined on their hash, and matches that place
an item at the same document offset form an alignment. An alignment counts as contamination if it is long enough and
is either verbatim or *consistent*: every occurrence of a value in the item has the same replacement, and distinct
names remain distinct. A non-verbatim alignment also needs at least half a window of plain words, since slots alone
would match any numeric table.

A text with a multi-token name or number, such as "Mary Jane" or "twenty-five", gets a second template with each of
them *merged* into one slot, so that a replacement with a different token count does not break the alignment.

Documents are processed whole and are not shuffled. The benchmark is broadcast if its measured size is small enough.
Otherwise, the windows that pass a size-bounded Bloom filter are shuffled, salted to avoid skew from common items.

Null and empty texts never match, on either side. Rows are keyed by both id and text, so rows with null or duplicate
ids are evaluated on their own text, and duplicate rows get the same result. Result columns replace input columns of
the same name. An empty benchmark produces no matches, and an empty document table produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stocktake.functions.columns import column
from stocktake.llm.expressions import let
from stocktake.llm.frames import pack_rows, unpack_rows
from stocktake.operators.prefilter import (
    broadcast_if_small,
    fits_broadcast,
    bloom_prefilter,
)
from stocktake.operators.skew import (
    join_null_safe,
    deterministic_salt,
    salted_join,
    collect_used_salts,
)
from stocktake.sources.scratch import materialize

# Templates encode slots as these constants and plain words as their 64-bit hashes.
NUMBER, UNIT, NAME = range(3)

# Scripts written without spaces are tokenized by character.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[{_CJK_RANGES}$€£¥%°]"
# Separators allowed within a multi-token name or number.
_SEPARATOR_PATTERN = r"\A(?:[\s\h]++|[\p{Pd}/:])\z"

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
UNIT_SYMBOLS = "$ € £ ¥ % °".split()
# These words are treated as units only when they follow a number.
UNIT_WORDS = (
    "mm cm m km meter meters metre metres kilometer kilometers inch inches ft foot feet yard yards mile miles mph "
    "mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s second seconds min minute minutes h hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur percent degree degrees"
).split()


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for matching a benchmark item, in tokens."""

    window: int = 8
    """Sliding window size. Shorter matching spans are ignored."""
    min_tokens: int = 13
    """Minimum number of tokens an alignment must cover. Shorter items must match in full."""
    shortest_item: int = 5
    """Minimum item length. Shorter items are treated as common phrases and skipped."""

    def __post_init__(self):
        if not 1 <= self.shortest_item <= self.window <= self.min_tokens:
            raise ValueError("Expected 1 <= shortest_item <= window <= min_tokens")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Return one row per document and matched benchmark item, with metrics for the longest alignment.

    The columns are ``id, text_hash, item_id, matched_tokens, item_tokens, changed_slots``. Ties on alignment
    length are broken by the fewest changed slots.
    """
    item_windows = materialize(
        _build_item_windows(benchmark, config, item_col, text_col), "benchmark-windows"
    )
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [config.window]

    texts = docs.select(
        *(
            expr.alias(name)
            for name, expr in _document_key_columns(id_col, text_col).items()
        ),
        column(text_col).alias("text"),
    )
    templates = _expand_template_variants(
        _build_templates(texts, are_names=lit(None))
    ).withColumn("width", explode(lit(widths)))
    doc_windows = _explode_windows(templates).select(
        "id",
        "text_hash",
        "merged",
        "position",
        "key",
        _slice_window("values").alias("found"),
    )
    matches = _join_windows(doc_windows, item_windows)

    token_pairs = transform(
        "found",
        lambda doc_token, index: struct(
            (col("item_position") + index).alias("position"),
            col("kinds")[index].alias("kind"),
            col("original")[index].alias("original"),
            doc_token.alias("found"),
        ),
    )
    # An alignment holds at most one window per item position, regardless of document length.
    alignments = matches.groupBy(
        *(
            "id",
            "text_hash",
            "merged",
            "item_id",
            "view",
            "item_merged",
            "item_tokens",
            "item_length",
        ),
        (col("position") - col("item_position")).alias("shift"),
    ).agg(
        _collect_array_union(token_pairs).alias("pairs"),
        _collect_array_union(when(col("found") == col("original"), token_pairs)).alias(
            "verbatim"
        ),
    )

    slots = F.filter("pairs", lambda pair: _is_slot(pair["kind"]))
    required_tokens = least("item_tokens", lit(config.min_tokens))
    # Count the shorter side of a merged slot, so that a single number cannot count as a whole sequence of numbers.
    overlap_tokens = _total(
        "pairs",
        lambda pair: least(
            _count_tokens(pair["original"]), _count_tokens(pair["found"])
        ),
    )
    is_long_enough = (size("pairs") == col("item_length")) | (
        overlap_tokens >= required_tokens
    )
    has_enough_words = 2 * (size("pairs") - size(slots)) >= least(
        "item_length", lit(config.window)
    )
    # If no slot changed its token count, defer to the unmerged alignment, which is more precise.
    has_resized_slot = exists(
        slots,
        lambda slot: _count_tokens(slot["original"]) != _count_tokens(slot["found"]),
    )
    is_eligible = ~(col("merged") | col("item_merged")) | has_resized_slot
    is_variant = (
        is_eligible
        & is_long_enough
        & has_enough_words
        & _is_consistent(_trim_boundary_slots(slots, col("pairs")))
    )
    accepted_alignments = alignments.filter(
        (size("verbatim") >= required_tokens) | is_variant
    )
    changed_slots = size(
        F.filter(slots, lambda slot: slot["original"] != slot["found"])
    )
    matched_tokens = _total("pairs", lambda pair: _count_tokens(pair["original"]))
    best_alignment = F.min(
        struct(
            (-matched_tokens).alias("shortness"),
            changed_slots.alias("changed_slots"),
            "item_tokens",
        )
    )
    return accepted_alignments.groupBy("id", "text_hash", "item_id").agg(
        (-best_alignment["shortness"]).alias("matched_tokens"),
        best_alignment["item_tokens"].alias("item_tokens"),
        best_alignment["changed_slots"].alias("changed_slots"),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and total ``matched_tokens`` and ``changed_slots``."""
    metric_cols = ("matched_tokens", "changed_slots")
    matches = (
        find_contamination(docs, benchmark, config, id_col, text_col)
        .groupBy("id", "text_hash")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
    packed_df = pack_rows(docs, **_document_key_columns(id_col, text_col))
    joined_df = join_null_safe(
        packed_df,
        broadcast_if_small(materialize(matches, "contaminated")),
        ["id", "text_hash"],
        "left",
    )
    return unpack_rows(
        joined_df,
        contaminated=isnotnull("item_ids"),
        item_ids=coalesce("item_ids", array()),
        **{name: coalesce(name, lit(0)) for name in metric_cols},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    matches = find_contamination(docs, benchmark, config, id_col, text_col).select(
        "id", "text_hash"
    )
    packed_df = pack_rows(docs, **_document_key_columns(id_col, text_col))
    return unpack_rows(
        join_null_safe(
            packed_df,
            broadcast_if_small(materialize(matches, "contaminated")),
            matches.columns,
            "left_anti",
        )
    )


def _document_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    return {"id": column(id_col), "text_hash": xxhash64(column(text_col))}


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    if fits_broadcast(item_windows):
        return doc_windows.join(broadcast(item_windows), "key")
    candidates = materialize(
        bloom_prefilter(doc_windows, item_windows, "key"), "likely-windows"
    )
    salt = deterministic_salt("id", "text_hash", "position")
    return salted_join(
        candidates,
        item_windows.join(
            candidates.groupBy("key").agg(collect_used_salts(salt)), "key"
        ),
        ["key"],
        salt,
    )


def _build_item_windows(
    benchmark: DataFrame, config: OverlapConfig, item_col: str, text_col: str
) -> DataFrame:
    """Build windows for three views of each item: as written, with no words as names, and with all words as names.

    The second view matches uppercase or lowercase copies, and the third matches title-case copies. Where a window
    contains only slots, wider windows of the minimum alignment length anchor those slots to the adjacent words.
    """
    views = benchmark.select(
        column(item_col).alias("item_id"),
        column(text_col).alias("text"),
        explode(lit([None, False, True])).alias("are_names"),
    )
    templates = _build_templates(
        views.withColumn("view", xxhash64("text", "are_names")), col("are_names")
    )
    templates = _expand_template_variants(
        templates.withColumn("item_tokens", size("template"))
    )

    def clamp_width(max_width: int) -> Column:
        return greatest(
            least(size("template"), lit(max_width)), lit(config.shortest_item)
        )

    def has_only_slots(offset: Column) -> Column:
        return (
            _count_plain_words(
                F.slice("template", col("position") + offset, config.window)
            )
            == 0
        )

    widths = array_distinct(
        array(clamp_width(config.window), clamp_width(config.min_tokens))
    )
    windows = _explode_windows(templates.withColumn("width", explode(widths)))
    extra_width = col("width") - config.window
    is_template_key = col("key") == xxhash64(_slice_window("template"))
    is_anchor_window = is_template_key & exists(
        sequence(lit(0), extra_width), has_only_slots
    )
    return windows.filter(
        when(extra_width > 0, is_anchor_window).otherwise(True)
    ).select(
        *("key", "item_id", "view", "width", "item_tokens"),
        col("merged").alias("item_merged"),
        size("template").alias("item_length"),
        col("position").alias("item_position"),
        _slice_window("template").alias("kinds"),
        _slice_window("values").alias("original"),
    )


def _build_templates(texts: DataFrame, are_names: Column) -> DataFrame:
    """Tokenize ``text`` and add its lowercase token ``values`` and its ``template``.

    ``are_names`` treats all words as names if true, none if false, and only capitalized words if null.
    """
    # Uppercasing irreversibly maps the German sharp s to SS, so normalize it to "ss" on both sides.
    text = replace(coalesce("text", lit("")), lit("ß"), lit("ss"))

    def is_number(value: Column) -> Column:
        return value.between("0", ":") | value.isin(NUMBER_WORDS)

    def encode_token(token: Column, index: Column) -> Column:
        value = col("values")[index]
        previous = get("values", index - 1)
        return (
            when(is_number(value), NUMBER)
            .when(
                value.isin(UNIT_SYMBOLS + UNIT_WORDS)
                & (value.isin(UNIT_SYMBOLS) | is_number(previous)),
                UNIT,
            )
            .when(
                coalesce(
                    are_names, (token != value) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
                ),
                NAME,
            )
            .otherwise(xxhash64(value))
        )

    return (
        texts.withColumn("tokens", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .withColumn("template", transform("tokens", encode_token))
        .drop("tokens")
    )


def _expand_template_variants(templates: DataFrame) -> DataFrame:
    """Emit each template, plus a ``merged`` variant if its ``text`` has adjacent slots of the same type."""

    def find_boundaries(separators: Column) -> Column:
        def is_continuation(index: Column) -> Column:
            kind = get("template", index)
            is_mergeable = _is_slot(kind) & separators[index].rlike(_SEPARATOR_PATTERN)
            return when(kind == get("template", index - 1), is_mergeable).otherwise(
                False
            )

        return F.filter(
            sequence(lit(0), size("template")), lambda index: ~is_continuation(index)
        )

    bounds = col("bounds")
    span_count = size(bounds) - 1
    needs_merge = span_count < size("template")

    def map_spans(func: Callable[[Column, Column], Column]) -> Column:
        return when(
            needs_merge,
            zip_with(
                F.slice(bounds, 1, span_count), F.slice(bounds, 2, span_count), func
            ),
        )

    # Inside a lambda, slicing would copy the whole array for every token.
    def concat_tokens(start: Column, end: Column) -> Column:
        tokens = transform(sequence(start, end - 1), lambda index: col("values")[index])
        return when(end - start == 1, col("values")[start]).otherwise(
            array_join(tokens, " ")
        )

    merged_cols = {
        "template": map_spans(lambda start, _: col("template")[start]),
        "values": map_spans(concat_tokens),
    }
    return (
        templates.withColumn(
            "bounds",
            let(split(coalesce("text", lit("")), _TOKEN_PATTERN), find_boundaries),
        )
        .withColumns({f"merged_{name}": expr for name, expr in merged_cols.items()})
        .withColumn("merged", explode(array_distinct(array(lit(False), needs_merge))))
        .withColumns(
            {
                name: when(col("merged"), col(f"merged_{name}")).otherwise(col(name))
                for name in merged_cols
            }
        )
        .drop("text", "bounds", "merged_template", "merged_values")
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Return one row per window of ``width`` tokens and join ``key``, with the window's 1-based ``position``.

    A window containing a plain word is keyed by its template. A window of mostly slots is also keyed by its values,
    which matches quoted numbers and headings regardless of capitalization and does not require merging.
    """
    last_position = size("template") - col("width") + 1
    window = _slice_window("template")
    join_keys = array(
        when(col("words") > 0, xxhash64(window)),
        when(
            ~col("merged") & (2 * col("words") < col("width")),
            xxhash64(_slice_window("values")),
        ),
    )
    return (
        templates.withColumn(
            "position",
            explode(when(last_position > 0, sequence(lit(1), last_position))),
        )
        .withColumn("words", _count_plain_words(window))
        .withColumn("key", explode(join_keys))
        .filter(isnotnull("key"))
    )


def _count_plain_words(template: Column) -> Column:
    return size(array_remove(array_remove(array_remove(template, NUMBER), UNIT), NAME))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("position"), col("width"))


def _is_slot(kind: Column) -> Column:
    return kind.isin(NUMBER, UNIT, NAME)


def _trim_boundary_slots(slots: Column, pairs: Column) -> Column:
    """Drop boundary slots that repeat another slot but were merged with text outside the item (e.g. "So Ann")."""

    def trim(bounds: Column) -> Column:
        def has_matching_slot(
            slot: Column, predicate: Callable[[Column], Column]
        ) -> Column:
            return exists(
                slots,
                lambda other: (other["original"] == slot["original"])
                & predicate(other["found"]),
            )

        def crosses_boundary(slot: Column) -> Column:
            extends_left = has_matching_slot(
                slot, lambda value: slot["found"].endswith(concat(lit(" "), value))
            )
            extends_right = has_matching_slot(
                slot, lambda value: slot["found"].startswith(concat(value, lit(" ")))
            )
            return ((slot["position"] == bounds[0]) & extends_left) | (
                (slot["position"] == bounds[1]) & extends_right
            )

        return F.filter(slots, lambda slot: ~crosses_boundary(slot))

    return let(array(array_min(pairs["position"]), array_max(pairs["position"])), trim)


def _is_consistent(slots: Column) -> Column:
    def count_distinct(structs: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    structs, lambda slot: struct(*(slot[field] for field in fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    has_consistent_replacements = count_distinct(
        slots, "kind", "original", "found"
    ) == count_distinct(slots, "kind", "original")
    return has_consistent_replacements & (
        count_distinct(name_slots, "found") == count_distinct(name_slots, "original")
    )


def _count_tokens(value: Column) -> Column:
    return size(split(value, " "))


def _total(array_col: str, size_func: Callable[[Column], Column]) -> Column:
    return aggregate(array_col, lit(0), lambda acc, x: acc + size_func(x))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
