"""Map sheets with different headers to the standard schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    exists,
    get,
    lit,
    reverse,
    struct,
    transform,
    when,
)

from stocktake.functions.columns import column, typed_literal, create_literal_df
from stocktake.functions.text import fold
from stocktake.schema import SHEET_COLUMNS
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.sheet import CELLS_TYPE, explode_block_rows

EXACT = "exact"
SUBSTRING = "substring"
NO_MATCH = "none"


def match_headers(sheets: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS) -> DataFrame:
    """Add ``matches``, with one ``(target, match_kind, col_idx, header)`` per target, from the ``header`` cells.

    Headers are lower-cased and stripped before comparison. Each target uses its highest-priority exact match,
    falling back to the leftmost header that contains a synonym. The fallback is permissive: ``um`` matches ``Numero``,
    and ``Giacenza reale`` can map to two targets. If several variants of the matched header occur, the one whose
    first occurrence comes last is used.

    Matching is a column expression on one row per sheet, so it needs no shuffle and also works on streams.
    """
    rules = typed_literal(
        [
            {"target": target, "synonyms": list(aliases)}
            for target, aliases in synonyms.items()
        ],
        "array<struct<target: string, synonyms: array<string>>>",
    )
    raw_headers = col("_spellings")
    normalized_headers = col("_folded")

    def find_candidates(rule: Column) -> Column:
        substring_matches = F.filter(
            normalized_headers,
            lambda name: exists(
                rule["synonyms"], lambda synonym: name.contains(synonym)
            ),
        )
        exact_matches = array_intersect(rule["synonyms"], normalized_headers)
        return struct(
            rule["target"].alias("target"),
            get(exact_matches, 0).alias(EXACT),
            get(substring_matches, 0).alias(SUBSTRING),
        )

    def resolve_match(candidates: Column) -> Column:
        exact_match = candidates[EXACT]
        substring_match = candidates[SUBSTRING]
        raw_header = _lookup_by_key(
            reverse(normalized_headers),
            reverse(raw_headers),
            coalesce(exact_match, substring_match),
        )
        return struct(
            candidates["target"].alias("target"),
            when(exact_match.isNotNull(), EXACT)
            .when(substring_match.isNotNull(), SUBSTRING)
            .otherwise(NO_MATCH)
            .alias("match_kind"),
            _lookup_by_key(
                col("header.value"), col("header.col_idx"), raw_header
            ).alias("col_idx"),
            raw_header.alias("header"),
        )

    return (
        sheets.withColumn("_spellings", array_distinct("header.value"))
        .withColumn("_folded", transform(raw_headers, fold))
        .withColumn(
            "matches", transform(transform(rules, find_candidates), resolve_match)
        )
        .drop("_spellings", "_folded")
    )


def source_column(target: str) -> Column:
    """Return the ``col_idx`` mapped to ``target`` in ``matches``, or null if it is unmatched."""
    return _lookup_by_key(col("matches.target"), col("matches.col_idx"), lit(target))


def source_columns(targets: Sequence[str] = SHEET_COLUMNS) -> Column:
    """Build the ``sources`` array of each target's ``source_column``, the only header metadata a data row needs."""
    return array(*map(source_column, targets)).alias("sources")


def cell_value(col_idx: Column) -> Column:
    """Return the value at ``col_idx`` in a row's ``cells``, or null if that cell is blank."""
    return get("cells", _index_of(col("cells.col_idx"), col_idx))["value"]


def common_columns() -> list[Column]:
    """Extract the six standard columns as strings from a row's ``cells``, using its sheet's ``sources``."""
    return [
        cell_value(col("sources")[index]).alias(name)
        for index, name in enumerate(SHEET_COLUMNS)
    ]


def standardize_blocks(
    blocks: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Convert decoded file blocks with ``src_idx`` and ``mese_rif`` to raw inventory rows."""
    mapped = match_headers(blocks, synonyms).select(
        "src_idx", "mese_rif", "rows", source_columns()
    )
    rows = explode_block_rows(mapped, "src_idx", "mese_rif", "sources")
    return rows.select("src_idx", "row_idx", *common_columns(), "mese_rif")


def standardize_columns(
    df: DataFrame, synonyms: Synonyms = HEADER_SYNONYMS, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the ``passthrough`` columns and the six standard string columns, matching column names as headers.

    Do not use on already standardized tables: ``stock`` and ``outgoing`` are not recognized headers.
    """
    cells = [
        {"col_idx": index, "value": name}
        for index, name in enumerate(df.columns)
        if name not in passthrough
    ]
    header_row = create_literal_df(df.sparkSession, [(cells,)], f"header {CELLS_TYPE}")
    matches = match_headers(header_row, synonyms).first().matches
    column_mapping = {
        match.target: column(match.header) for match in matches if match.header
    }
    return df.select(
        *passthrough,
        *(
            column_mapping.get(name, lit(None)).cast("string").alias(name)
            for name in SHEET_COLUMNS
        ),
    )


def union_snapshots(
    snapshots: Iterable[tuple[str, DataFrame]], synonyms: Synonyms = HEADER_SYNONYMS
) -> DataFrame:
    """Union a few ``(month, table)`` pairs in load order. Each table has a ``row_idx`` and its own headers.

    The query plan has one branch per table. For thousands of files, use ``scan_manifest``.
    """
    tables = (
        standardize_columns(table, synonyms, ["row_idx"]).select(
            lit(src_idx).cast("bigint").alias("src_idx"),
            "*",
            lit(month).alias("mese_rif"),
        )
        for src_idx, (month, table) in enumerate(snapshots)
    )
    return reduce(DataFrame.unionByName, tables)


def _index_of(keys: Column, key: Column) -> Column:
    return (array_position(keys, key) - 1).cast("int")


def _lookup_by_key(keys: Column, values: Column, key: Column) -> Column:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null if not found."""
    return get(values, _index_of(keys, key))
