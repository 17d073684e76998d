"""Exact Jaccard similarity self-join on word shingles, using pigeonhole filtering on parity sketches.

The sketches of similar sets differ in at most *d* cells (see ``parity_sketch``). The join has four steps:

1. Prune singletons. A document with more than *d* cells unique to it cannot match any other, so a single
   aggregation over the cells of all documents eliminates most of a corpus.
2. Deduplicate identical shingle sets among the remaining documents.
3. Generate candidates by prefix filtering. Two similar sets share one of the *d* + 1 rarest cells of each, so a
   widely quoted passage rarely produces candidates. Sets are grouped into neighbourhoods by *leader*, the minimum
   id among the sets containing a prefix cell, and every similar pair falls within at least one neighbourhood.
4. Verify candidates. Neighbourhoods are split into tiles of bounded size. Within a tile, pairs are filtered by
   the Hamming distance of their bit sketches and then verified against the full sets.

Shingles are compared by 64-bit fingerprints. Null, empty or blank texts have no shingles and no matches; texts are
never truncated. Rows with a null id are excluded. Rows with the same id are treated as one document, using the
maximum text value. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from stocktake.functions.columns import column
from stocktake.llm.frames import (
    ROW_COL,
    has_duplicate_ids,
    deduplicate_by_id,
    pack_rows,
    unpack_rows,
    limit_arrow_batch_size,
)
from stocktake.llm.parity_sketch import (
    BAND_MASK,
    BAND_TOPS,
    SimilarityConfig,
    build_bit_sketches,
    hamming_distances,
)
from stocktake.operators.components import find_connected_components
from stocktake.operators.prefilter import broadcast_if_small, bloom_prefilter
from stocktake.operators.skew import (
    deterministic_salt,
    salted_join,
    collect_used_salts,
    with_group_aggregates,
)
from stocktake.sources.scratch import materialize

# Average number of shingles on each side of a tile. A fixed per-set overhead gives small sets extra weight.
TILE_SHINGLES = 1 << 16
_SET_OVERHEAD = 64
# A small probe side is cheap to replicate, so the other side is then split into smaller blocks.
_OTHERS_PER_PROBE = 32
_ROWS_PER_BATCH = 256
_LINK_COLUMNS = ("id_a", "id_b", "label_a", "label_b")


class SimilarPairs(NamedTuple):
    members: DataFrame
    """``<id>, n_shingles, set_id``: one row per document; ``set_id`` is the minimum id with the same non-empty set."""
    links: DataFrame
    """``id_a, id_b, jaccard``: all similar pairs of distinct sets, keyed by ``set_id``, with ``id_a < id_b``."""


class _Candidates(NamedTuple):
    members: DataFrame
    sets: DataFrame
    neighbourhoods: DataFrame


def find_similar_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``<id>, n_shingles, component_id``, labelling each document with its connected component's minimum id.

    The first pass compares each set with its leaders, which connects a large near-duplicate group in linear time.
    The second compares only pairs in different components, so no edge that affects connectivity is missed.
    """
    members, shingle_sets, neighbourhoods = _generate_candidates(
        docs, config, id_col, text_col
    )
    members = members.withColumn("label", col("set_id"))
    neighbourhoods = neighbourhoods.withColumn("label", col("id"))
    for build_comparisons in (
        _build_leader_comparisons,
        _build_cross_component_comparisons,
    ):
        edges = _verify_candidates(
            build_comparisons(neighbourhoods), shingle_sets, config, every_link=False
        )
        components = find_connected_components(
            edges.select(
                greatest("label_a", "label_b").alias("node"),
                least("label_a", "label_b").alias("other"),
            )
        )
        label_mapping = broadcast_if_small(
            components.withColumnRenamed("node", "label")
        )
        members = _relabel(members, label_mapping)
        neighbourhoods = _relabel(neighbourhoods, label_mapping)
    return members.select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("label").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all similar pairs. Output is quadratic in near-duplicate group size, unlike ``find_similar_groups``."""
    members, shingle_sets, neighbourhoods = _generate_candidates(
        docs, config, id_col, text_col
    )
    comparisons = neighbourhoods.withColumns(
        {"label": col("id"), "is_probe": explode(lit([True, False]))}
    )
    return SimilarPairs(
        members.select(
            col("id").alias(id_col), col("size").alias("n_shingles"), "set_id"
        ),
        _verify_candidates(comparisons, shingle_sets, config, every_link=True)
        .select("id_a", "id_b", "jaccard")
        .distinct(),
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each near-duplicate group, plus rows with a null id. All columns are preserved."""
    groups = find_similar_groups(docs, config, id_col, text_col).toDF(
        "id", "n_shingles", "component_id"
    )
    duplicate_ids = materialize(
        groups.filter(col("id") != col("component_id")).select("id"), "surplus"
    )
    deduped = pack_rows(docs, id=column(id_col)).join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    )
    if has_duplicate_ids(docs, id_col):
        max_row = max_by(ROW_COL, struct(col(ROW_COL)[text_col], to_json(ROW_COL)))
        deduped = (
            deduped.filter(isnotnull("id"))
            .groupBy("id")
            .agg(max_row.alias(ROW_COL))
            .union(deduped.filter(isnull("id")))
        )
    return unpack_rows(deduped)


def _generate_candidates(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> _Candidates:
    limit_arrow_batch_size(docs)
    texts = deduplicate_by_id(docs, id_col, content=column(text_col).cast("binary"))
    singletons = materialize(_find_singletons(texts, config), "loners")
    candidate_ids = materialize(
        texts.select("id").join(singletons, "id", "left_anti"), "suspects"
    )
    candidate_texts = bloom_prefilter(texts, candidate_ids, "id").join(
        broadcast_if_small(candidate_ids), "id"
    )
    shingled = materialize(_build_shingle_sets(candidate_texts, config), "shingles")

    salt = deterministic_salt("id")
    sets_by_digest = shingled.groupBy("digest", "size").agg(
        F.min("id").alias("set_id"),
        first("content").alias("content"),
        collect_used_salts(salt),
    )
    distinct_sets = materialize(sets_by_digest, "sets")
    doc_to_set = salted_join(
        shingled.select("id", "digest"), distinct_sets.drop("content"), ["digest"], salt
    )
    members = doc_to_set.select(
        "id",
        "size",
        when(col("size") > 0, col("set_id")).otherwise(col("id")).alias("set_id"),
    )
    shingle_sets = distinct_sets.select(col("set_id").alias("id"), "content")
    return _Candidates(
        members.unionByName(singletons.withColumn("set_id", col("id"))),
        shingle_sets,
        materialize(_build_neighbourhoods(shingle_sets, config), "neighbourhoods"),
    )


def _find_singletons(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``id, size`` for documents with too many unique cells in each of their bands to have a match."""
    unique_cells = (
        _explode_sketch_cells(texts, config, config.shingles)
        .groupBy("key")
        .agg(
            count("*").alias("holders"),
            F.max("id").alias("id"),
            F.max("size").alias("size"),
        )
        .filter(col("holders") == 1)
    )
    size = col("size")
    threshold_pct = config.percent
    upper_bounds = array(*(lit(bound).cast("bigint") for bound in BAND_TOPS))
    num_bands = 1 + F.size(
        F.filter(
            upper_bounds,
            lambda bound: (bound < size) & (size * threshold_pct <= bound * 100),
        )
    )
    band_singletons = (
        unique_cells.groupBy("id", "size", _band_from_key())
        .count()
        .filter(
            col("count") * threshold_pct
            > least(size, upper_bounds[col("band")]) * (100 - threshold_pct)
        )
    )
    return (
        band_singletons.groupBy("id", "size")
        .count()
        .filter(col("count") == num_bands)
        .drop("count")
    )


def _build_neighbourhoods(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``leader, id, size``, pairing each set with the minimum set id for each of its rarest cells."""
    aggregates = [count("*").alias("holders"), F.min("id").alias("leader")]
    shared_cells = with_group_aggregates(
        _explode_sketch_cells(shingle_sets, config, _deserialize_shingles),
        ["key"],
        aggregates,
        deterministic_salt("id"),
        col("holders") > 1,
    )
    frequency_window = Window.partitionBy("id", "band").orderBy(desc("holders"), "key")
    prefix_cells = (
        shared_cells.select("*", _band_from_key())
        .repartition("id")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") > col("spare"))
    )
    return prefix_cells.select("leader", "id", "size").distinct()


def _build_leader_comparisons(neighbourhoods: DataFrame) -> DataFrame:
    non_leaders = neighbourhoods.filter(col("id") != col("leader"))
    leaders = non_leaders.groupBy("leader").agg(F.min("size").alias("size"))
    probes = leaders.withColumns(
        {"id": col("leader"), "label": col("leader"), "is_probe": lit(True)}
    )
    return non_leaders.withColumn("is_probe", lit(False)).unionByName(probes)


def _build_cross_component_comparisons(neighbourhoods: DataFrame) -> DataFrame:
    """Mark sets outside their neighbourhood's largest component as probes; every unconnected pair includes one."""
    salt = deterministic_salt("id")
    multi_component = (
        neighbourhoods.groupBy("leader", "label")
        .count()
        .groupBy("leader")
        .agg(
            count("*").alias("labels"),
            F.max(struct("count", "label"))["label"].alias("majority"),
        )
        .filter(col("labels") > 1)
        .join(neighbourhoods.groupBy("leader").agg(collect_used_salts(salt)), "leader")
    )
    probe_flags = when(col("label") == col("majority"), lit([False])).otherwise(
        lit([False, True])
    )
    unresolved = salted_join(neighbourhoods, multi_component, ["leader"], salt)
    return materialize(
        unresolved.select(
            "leader", "id", "size", "label", explode(probe_flags).alias("is_probe")
        ),
        "undecided",
    )


def _verify_candidates(
    comparisons: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
) -> DataFrame:
    """Compare probe rows with non-probe rows in each neighbourhood, using one tile per pair of blocks."""
    is_probe = col("is_probe")

    def total_weight(side_filter: Column) -> Column:
        return F.sum(
            when(side_filter, least(col("size") + _SET_OVERHEAD, lit(TILE_SHINGLES)))
        )

    def select_by_side(probe_value: Column, other_value: Column) -> Column:
        return when(is_probe, probe_value).otherwise(other_value)

    other_block_weight = least(
        _OTHERS_PER_PROBE * total_weight(is_probe), lit(TILE_SHINGLES)
    )
    block_counts = [
        ceil(total_weight(is_probe) / TILE_SHINGLES).alias("probe_blocks"),
        ceil(total_weight(~is_probe) / other_block_weight).alias("other_blocks"),
    ]
    block_id = pmod(
        xxhash64("id"), select_by_side(col("probe_blocks"), col("other_blocks"))
    )
    opposite_block_ids = sequence(
        lit(0), select_by_side(col("other_blocks"), col("probe_blocks")) - 1
    )
    tiles = (
        with_group_aggregates(
            comparisons, ["leader"], block_counts, deterministic_salt("id")
        )
        .join(shingle_sets, "id")
        .withColumn("facing", explode(opposite_block_ids))
        .select(
            "leader",
            select_by_side(block_id, col("facing")).alias("probe_block"),
            select_by_side(col("facing"), block_id).alias("other_block"),
            *("id", "label", "is_probe", "content"),
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        schema = pa.schema(
            [*((name, pa.int64()) for name in _LINK_COLUMNS), ("jaccard", pa.float64())]
        )
        return pa.Table.from_pylist(
            [
                dict(zip(schema.names, edge))
                for edge in _links(tile, config, every_link)
            ],
            schema,
        )

    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS) + ", jaccard double"
    return tiles.groupBy("leader", "probe_block", "other_block").applyInArrow(
        verify_tile, schema
    )


def _links(
    tile: pa.Table, config: SimilarityConfig, every_link: bool
) -> Iterator[tuple]:
    """Yield all similar pairs in a tile if ``every_link`` is set, otherwise only a spanning forest."""
    ids, labels, is_probe = (
        tile[name].to_numpy() for name in ("id", "label", "is_probe")
    )
    shingle_sets = list(map(_deserialize_shingles, tile["content"].to_pylist()))
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    sketches = build_bit_sketches(shingle_sets)
    component = labels.copy()
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe
            & (ids > ids[probe] if every_link else component != component[probe])
        )
        distances = hamming_distances(sketches[candidates], sketches[probe])
        for candidate in candidates[
            config.may_link(sizes[probe], sizes[candidates], distances)
        ]:
            if not every_link and component[candidate] == component[probe]:
                continue
            if jaccard := config.jaccard_if_similar(
                shingle_sets[probe], shingle_sets[candidate]
            ):
                component[component == component[candidate]] = component[probe]
                yield ids[probe], ids[candidate], labels[probe], labels[
                    candidate
                ], jaccard


def _explode_sketch_cells(
    rows: DataFrame,
    config: SimilarityConfig,
    to_shingles: Callable[[bytes], np.ndarray],
) -> DataFrame:
    """Return ``id, size, spare, key`` per sketch cell; ``spare`` is the number of cells prefix filtering may skip."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for set_id, content in _iter_contents(batches):
            shingles = to_shingles(content)
            for band in config.bands(len(shingles)) if len(shingles) else ():
                keys = config.cell_keys(shingles, band)
                yield set_id, len(shingles), len(keys) - config.differences(
                    len(shingles), band
                ) - 1, keys

    sketches = rows.mapInArrow(
        lambda batches: _to_record_batches(
            compute_sketches(batches), ["id", "size", "spare", "keys"]
        ),
        "id bigint, size bigint, spare bigint, keys array<bigint>",
    )
    return sketches.select("id", "size", "spare", explode("keys").alias("key"))


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in _iter_contents(batches):
            shingles = config.shingles(text)
            yield doc_id, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), shingles.tobytes()

    return texts.mapInArrow(
        lambda batches: _to_record_batches(
            compute_shingles(batches), ["id", "size", "digest", "content"]
        ),
        "id bigint, size bigint, digest binary, content binary",
    )


def _iter_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None]]:
    for batch in batches:
        yield from zip(
            batch["id"].to_pylist(), (content.as_py() for content in batch["content"])
        )


def _to_record_batches(
    rows: Iterator[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([pa.array(values) for values in zip(*chunk)], names=names)


def _deserialize_shingles(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint64)


def _band_from_key() -> Column:
    return col("key").bitwiseAND(BAND_MASK).cast("int").alias("band")


def _relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    return (
        rows.join(label_mapping, "label", "left")
        .withColumn("label", coalesce("other", "label"))
        .drop("other")
    )
