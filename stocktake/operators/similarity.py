"""Exact similarity self-join for descriptions whose word sets have a Jaccard similarity of at least 0.8.

Prefix filtering avoids a cross join. In a qualifying pair, at most a ninth of the smaller set's words and a
fifth of the larger set's are unmatched. With every set's words sorted by ascending frequency, the first ``w``
common words therefore fall within the first ``w + slack`` words of each, where ``slack`` is the number of
unmatched words allowed. Every combination of ``w`` prefix words is a *signature*, and only sets that share a
signature are compared in full. There are no false negatives (Wang, Li and Feng, SIGMOD 2012).

Multi-word signatures matter because descriptions are short and built from a small vocabulary: in
a large catalogue, even the rarest word of a description is shared by many others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktake.functions.order import row_order_key
from stocktake.functions.text import words
from stocktake.operators.skew import (
    USED_SALTS,
    deterministic_salt,
    salted_join,
    collect_used_salts,
    with_group_aggregates,
)
from stocktake.sources.scratch import materialize

# Minimum Jaccard similarity as a fraction: intersection size (SHARED) over union size (EITHER).
SHARED, EITHER = 4, 5

# (max set size, words per signature). Larger sets contain rare words, so single-word signatures suffice.
_SIGNATURE_WIDTHS = ((16, 4), (48, 2))
# Rows with the same join key are split into tiles of about this size, each joined in a separate task.
_TILE_ROWS = 1000


def find_similar_descriptions(inventory: DataFrame) -> DataFrame:
    """Return ``row_id_a, row_id_b, similarity`` for similar distinct descriptions, each identified by its first row."""
    descriptions = materialize(_build_word_sets(inventory), "word-sets")
    word_sets = _deduplicate_word_sets(descriptions)
    self_pairs = word_sets.filter(col("spellings") > 1).select("set_id", "set_id")
    candidates = materialize(
        _generate_candidate_pairs(word_sets).union(self_pairs), "candidates"
    )

    # A generic description can match many variants and cause skew, so the remaining joins are salted.
    pair_members = candidates.withColumn(
        "set_id", explode(array("set_id_a", "set_id_b"))
    )
    salts = pair_members.groupBy("set_id").agg(collect_used_salts(_pair_salt()))
    matched = materialize(descriptions.join(salts, "set_id"), "involved")
    return _expand_to_description_pairs(
        _verify_candidate_pairs(candidates, _deduplicate_word_sets(matched)), matched
    )


def _build_word_sets(inventory: DataFrame) -> DataFrame:
    """Tokenize distinct descriptions. Those with the same words share a ``set_id``; ``spellings`` counts them."""
    descriptions = inventory.groupBy("description").agg(
        F.min(row_order_key(inventory)).alias("row_id")
    )
    tokenized = descriptions.select(
        "row_id", sort_array(words("description")).alias("words")
    )
    aggregates = [
        F.min("row_id").alias("set_id"),
        count("*").alias("spellings"),
        F.max(F.size("words")).alias("size"),
    ]
    return with_group_aggregates(
        tokenized,
        ["words"],
        aggregates,
        deterministic_salt("row_id"),
        having=col("size") > 0,
    ).drop("size")


def _deduplicate_word_sets(descriptions: DataFrame) -> DataFrame:
    return descriptions.filter(col("row_id") == col("set_id")).drop("row_id")


def _generate_candidate_pairs(word_sets: DataFrame) -> DataFrame:
    """Return pairs of distinct word sets that share a signature and can still reach the similarity threshold."""
    signatures = materialize(
        _generate_signatures(
            _sort_words_by_frequency(word_sets.filter(F.size("words") >= SHARED))
        ),
        "signatures",
    )
    shared = with_group_aggregates(
        signatures,
        ["signature"],
        [count("*").alias("holders"), bool_or("as_smaller").alias("sought")],
        deterministic_salt("set_id"),
        having=(col("holders") > 1) & col("sought"),
    )
    set_info = struct("size", "set_id", "most_shared")
    smaller = shared.filter("as_smaller").select(
        "signature", _explode_tiles("holders").alias("tile"), set_info.alias("a")
    )
    larger = shared.select(
        "signature",
        _assign_tile("set_id", "holders").alias("tile"),
        set_info.alias("b"),
    )
    is_ordered = struct("a.size", "a.set_id") < struct("b.size", "b.set_id")
    max_overlap = least("a.most_shared", "b.most_shared")
    can_reach_threshold = (
        max_overlap * EITHER >= (col("a.size") + col("b.size") - max_overlap) * SHARED
    )
    matches = smaller.join(larger, ["signature", "tile"]).filter(
        is_ordered & can_reach_threshold
    )
    return matches.select(
        col("a.set_id").alias("set_id_a"), col("b.set_id").alias("set_id_b")
    ).distinct()


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    """Sort each set's ``words`` by ascending frequency, and count the words unique to that set as ``lone``."""
    occurrences = word_sets.select("set_id", explode("words").alias("word"))
    frequencies = with_group_aggregates(
        occurrences, ["word"], [count("*").alias("uses")], deterministic_salt("set_id")
    )
    return frequencies.groupBy("set_id").agg(
        sort_array(collect_list(struct("uses", "word")))["word"].alias("words"),
        count_if(col("uses") == 1).cast("int").alias("lone"),
    )


def _generate_signatures(word_sets: DataFrame) -> DataFrame:
    """Generate each set's signatures as the larger of a pair; ``as_smaller`` flags those also used as the smaller.

    ``most_shared`` is an upper bound on a pair's overlap, assuming the signature holds its first common words.
    """
    size = col("size")
    width = col("width")
    last_idx = col("last")
    slack_as_larger = floor(size * (EITHER - SHARED) / EITHER).cast("int")
    slack_as_smaller = floor(size * (EITHER - SHARED) / (EITHER + SHARED))
    # The smaller set of a pair determines the signature width.
    widths = array_distinct(
        array(_signature_width(size), _signature_width(size - slack_as_larger))
    )

    # Skip words unique to one set, since a signature containing them cannot match.
    combinations = word_sets.withColumns(
        {"size": F.size("words"), "last": col("lone") - 1, "signature": lit(0)}
    )
    combinations = combinations.filter(col("lone") <= slack_as_larger).withColumn(
        "width", explode(widths)
    )
    for step in range(_SIGNATURE_WIDTHS[0][1]):
        indices = when(
            width > step, sequence(last_idx + 1, slack_as_larger + step)
        ).otherwise(array(last_idx))
        combinations = combinations.withColumn("last", explode(indices))
        combinations = combinations.withColumn(
            "signature", xxhash64("signature", get("words", last_idx))
        )
    return combinations.select(
        "signature",
        "set_id",
        "size",
        (width + size - last_idx - 1).alias("most_shared"),
        (
            (width == _signature_width(size)) & (last_idx < width + slack_as_smaller)
        ).alias("as_smaller"),
    )


def _verify_candidate_pairs(pairs: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each candidate pair and keep those that meet the threshold."""
    for side in "ab":
        pairs = salted_join(
            pairs, _add_column_suffix(word_sets, side), [f"set_id_{side}"], _pair_salt()
        )
    overlap = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - overlap
    return pairs.filter(overlap * EITHER >= union_size * SHARED).withColumn(
        "similarity", overlap / union_size
    )


def _expand_to_description_pairs(
    pairs: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Expand pairs of word sets into the corresponding pairs of descriptions."""
    members = descriptions.select(
        "set_id",
        _assign_tile("row_id", "spellings").alias("tile"),
        "row_id",
        USED_SALTS,
    )
    for side in "ab":
        tiled = pairs.withColumn(f"tile_{side}", _explode_tiles(f"spellings_{side}"))
        pairs = salted_join(
            tiled,
            _add_column_suffix(members, side),
            [f"set_id_{side}", f"tile_{side}"],
            _pair_salt(),
        )
    a, b = col("row_id_a"), col("row_id_b")
    unique_pairs = pairs.filter((col("set_id_a") != col("set_id_b")) | (a < b))
    return unique_pairs.select(
        least(a, b).alias("row_id_a"), greatest(a, b).alias("row_id_b"), "similarity"
    )


def _pair_salt() -> Column:
    return deterministic_salt("set_id_a", "set_id_b")


def _signature_width(size: Column) -> Column:
    return coalesce(
        *(when(size <= max_size, width) for max_size, width in _SIGNATURE_WIDTHS),
        lit(1),
    )


def _assign_tile(id_col: str, group_size_col: str) -> Column:
    return pmod(xxhash64(id_col), ceil(col(group_size_col) / _TILE_ROWS))


def _explode_tiles(group_size_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(group_size_col) / _TILE_ROWS) - 1))


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != USED_SALTS}
    )
