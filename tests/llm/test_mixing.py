"""Tests comparing source targets with an iterative reference allocation, and copy counts with sampling rates."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first

from stocktake.llm.mixing import MixConfig, mix_sources, plan_mix
from stocktake.llm.queries import source_mix
from stocktake.operators import prefilter
from stocktake.sources.tables import read_table
from tests.comparing import collect_sorted_rows

SCHEMA = "doc_id bigint, source string, size bigint"


def compute_expected_allocation(sizes: dict, budget: float = 1.5) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped_targets = {}
    while True:
        remaining_budget, uncapped_weight = budget * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, target in targets.items() if target > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("budget", [1.5, 3.0])
def test_targets_match_iterative_capped_allocation(spark, budget):
    sizes = {"a": 900, "B": 5, "": 40, "é": 0, "🧪": 300, "\uffff": 210, None: 120}
    docs = spark.createDataFrame(
        [(doc_id, *source) for doc_id, source in enumerate(sizes.items())], SCHEMA
    )
    targets = dict(
        collect_sorted_rows(
            plan_mix(docs, "size", MixConfig(budget=budget)), "source", "target"
        )
    )
    assert targets == pytest.approx(compute_expected_allocation(sizes, budget))


def test_copies_match_sampling_rate_and_are_deterministic_across_plans(
    spark, monkeypatch
):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "if(id < 6000, 'web', if(id < 8000, null, 'junk')) AS source",
        "10 AS size",
    )
    config = MixConfig({"web": 1, None: 2}, budget=0.75, max_rate=4)
    mixed_rows = collect_sorted_rows(
        mix_sources(docs, "size", config), "source", "copy", "doc_id"
    )
    counts = Counter(row[:2] for row in mixed_rows)
    assert counts == pytest.approx(
        {("web", 0): 2250, (None, 0): 2000, (None, 1): 2000, (None, 2): 500}, rel=0.1
    )
    monkeypatch.setattr(prefilter, "BROADCAST_BYTES", -1)
    assert (
        collect_sorted_rows(
            mix_sources(docs.repartition(5), "size", config), "source", "copy", "doc_id"
        )
        == mixed_rows
    )


def test_resamples_only_sources_outside_target_tolerance(spark):
    docs = spark.range(60_400).selectExpr(
        "id AS doc_id",
        "if(id < 400, string(id % 10), 'web') AS source",
        "1 + id * 7 % 90 AS size",
    )
    weights = dict(docs.groupBy("source").sum("size").collect())

    def compute_relative_errors(attempts: int) -> dict[str, float]:
        mix_plan = plan_mix(docs, "size", MixConfig(weights, attempts=attempts))
        sampled_size = F.sum(col("copies") * col("size"))
        return dict(
            mix_plan.groupBy("source")
            .agg(F.abs(sampled_size / first("target") - 1))
            .collect()
        )

    initial_errors = compute_relative_errors(1)
    final_errors = compute_relative_errors(32)
    assert max(final_errors.values()) <= 0.02 < max(initial_errors.values())
    assert initial_errors["web"] <= 0.01 and all(
        final_errors[source] == error
        for source, error in initial_errors.items()
        if error <= 0.01
    )


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    rows = [(1, "a", 4), (1, "a", 4), (None, "a", 2), (2, "a", None), (3, "empty", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS rate", "'y' AS weight", "'z' AS _salt"
    )
    mix_plan = plan_mix(docs, "size", MixConfig(budget=2))
    assert mix_plan.columns == [
        "doc_id",
        "source",
        "size",
        "weight",
        "_salt",
        "source_size",
        "target",
        "rate",
        "copies",
    ]
    assert collect_sorted_rows(mix_plan, "doc_id", "source_size", "copies") == [
        (None, 10, 2),
        (1, 10, 2),
        (1, 10, 2),
        (2, 10, 2),
        (3, 0, 0),
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})


def test_query_samples_whole_documents_up_to_rate_cap(spark, sample_dir):
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, sample_dir, "documents").collect()
    }
    sizes = Counter()
    for doc in docs_by_id.values():
        sizes[doc.source] += len(doc.text.encode().split())
    rows = source_mix(spark, sample_dir).collect()
    targets = compute_expected_allocation(sizes)
    assert len(rows) == len(docs_by_id)
    for row in rows:
        source = docs_by_id[row.doc_id].source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * sizes.total(), rel=0.1)


def test_query_samples_each_source_within_target_tolerance(spark, larger_sample_dir):
    source_totals = (
        source_mix(spark, larger_sample_dir)
        .groupBy("source_size", "target")
        .sum("taken")
        .collect()
    )
    assert [sampled_size for _, _, sampled_size in source_totals] == pytest.approx(
        [target for _, target, _ in source_totals], rel=0.05
    )
