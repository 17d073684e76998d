"""Mix sources to target weights by upsampling and downsampling their documents.

Each source is assigned a target token count and a sampling rate of target / size. A document is emitted floor(rate)
times, plus once more with probability equal to the rate's fractional part. Sampling uses a hash of the seed and id,
so it is deterministic across reruns and task retries. A small source that misses its target by chance is resampled
with the next seed (rejective sampling, Hajek, 1964). For a fixed seed, increasing a rate only adds copies.

A null source is treated as a regular source, and null or negative sizes count as 0. Sources with no weight or no
tokens are excluded. Rows with the same id are all counted and share a sampling key; rows with a null id are keyed by
content. Output columns overwrite input columns of the same name, and empty input produces an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from stocktake.functions.columns import ColumnLike, column, typed_literal
from stocktake.functions.numbers import ratio_or_zero
from stocktake.llm.expressions import hash_to_uniform
from stocktake.llm.frames import broadcast_or_salted_join, pack_rows, unpack_rows
from stocktake.operators.ranking import with_running_totals, with_position
from stocktake.operators.skew import deterministic_salt, collect_used_salts
from stocktake.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    """Weights by source (0 if unlisted), or a sequence assigned round-robin in code point order, nulls last."""
    budget: float = 1.5
    """Target size of the mix, as a multiple of the corpus size."""
    max_rate: float = 2.0
    """Maximum sampling rate per source. Excess budget is redistributed to the other sources by weight."""
    tolerance: float = 0.01
    """Maximum relative deviation from a source's target for a sample to be accepted."""
    attempts: int = 32
    """Number of sampling attempts. If none is within tolerance, the closest is used; 1 disables resampling."""

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or self.attempts < 1
            or min(*weights, self.budget, self.max_rate, self.tolerance) < 0
        ):
            raise ValueError(
                "A recipe needs weights and an attempt, and none of its figures may be negative"
            )


def plan_mix(
    docs: DataFrame,
    size: ColumnLike,
    config: MixConfig = MixConfig(),
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add the per-document ``copies`` column and the per-source ``source_size``, ``target`` and ``rate`` columns."""
    plan = _build_mix_plan(docs, size, config, source_col, id_col, seed)
    return unpack_rows(
        plan,
        **{name: col(name) for name in ("source_size", "target", "rate", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    size: ColumnLike,
    config: MixConfig = MixConfig(),
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
    copy_col: str | None = "copy",
) -> DataFrame:
    """Return one row per planned copy of each document, with a zero-based index in ``copy_col`` unless it is None."""
    sampled = _build_mix_plan(docs, size, config, source_col, id_col, seed).filter(
        col("copies") > 0
    )
    replicated = sampled.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    return unpack_rows(replicated, **({copy_col: col("copy")} if copy_col else {}))


def _build_mix_plan(
    docs: DataFrame,
    size: ColumnLike,
    config: MixConfig,
    source_col: str,
    id_col: str,
    seed: int,
) -> DataFrame:
    row_key = coalesce(column(id_col).cast("string"), to_json(struct("*")))
    packed = pack_rows(
        docs,
        source=column(source_col).cast("string"),
        size=greatest(column(size).cast("bigint"), lit(0)),
        key=xxhash64(lit(seed), row_key),
    )
    doc_sizes = materialize(packed.select("source", "size", "key"), "sizes")
    salt = deterministic_salt("key")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), collect_used_salts(salt)
    )
    rates = materialize(
        _with_rates(_with_weights(materialize(sources, "sources"), config), config),
        "rates",
    )
    selected_attempts = (
        broadcast_or_salted_join(doc_sizes, rates, "source", salt)
        .groupBy("source", "source_size", "target", "rate")
        .agg(
            _select_sampling_attempt(config).alias("attempt"), collect_used_salts(salt)
        )
    )
    plan = broadcast_or_salted_join(
        packed, materialize(selected_attempts, "draws"), "source", salt
    )
    return plan.withColumn("copies", _copies(col("attempt")))


def _copies(attempt: Column) -> Column:
    base_copies = floor("rate")
    return base_copies + (
        hash_to_uniform(col("key"), attempt.cast("int")) < col("rate") - base_copies
    ).cast("bigint")


def _select_sampling_attempt(config: MixConfig) -> Column:
    """Build a single-pass aggregate that selects a source's first attempt within tolerance, or else the closest."""
    target = col("target")
    tokens_per_attempt = array(
        *(
            F.sum(col("size") * _copies(lit(attempt)))
            for attempt in range(config.attempts)
        )
    )

    def build_sort_key(tokens: Column, attempt: Column) -> Column:
        return struct(
            greatest(F.abs(tokens - target), config.tolerance * target),
            attempt.alias("attempt"),
        )

    return array_min(transform(tokens_per_attempt, build_sort_key))["attempt"]


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_map = typed_literal(
            {name: w for name, w in config.weights.items() if name is not None},
            "map<string, double>",
        )
        source = col("source")
        weight = when(source.isNull(), config.weights.get(None)).otherwise(
            try_element_at(weight_map, source)
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight_cycle = typed_literal(list(config.weights), "array<double>")
    ranked = with_position(sources, [asc_nulls_last("source")])
    weighted = ranked.withColumn(
        "weight", weight_cycle[(col("position") - 1) % len(config.weights)]
    ).drop("position")
    return materialize(weighted, "weights")


def _with_rates(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and ``rate`` using non-iterative water-filling: target = min(``level`` x weight, cap).

    Sources reach their caps in order of cap / weight. Each source yields a candidate level by assuming all earlier
    sources are capped. An incorrect assumption can only lower the level, so the maximum candidate is the true level.
    """
    size = col("source_size")
    weight = col("weight")
    eligible_size = when(weight > 0, size).otherwise(0)
    running_totals = with_running_totals(
        sources,
        [try_divide(size, weight), "source"],
        {"tokens": size, "usable": eligible_size, "weights": weight},
    )
    remaining_budget = config.budget * col("tokens_total") - config.max_rate * (
        col("usable") - eligible_size
    )
    candidate_level = when(
        weight > 0, remaining_budget / (col("weights_total") - col("weights") + weight)
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(size * float(config.max_rate), weight * level)
    return sources.withColumns(
        {"target": target, "rate": ratio_or_zero(target, size)}
    ).drop("weight")
