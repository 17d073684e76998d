"""Test operators that split large groups across partitions against brute-force results."""

import statistics
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from stocktake.operators import similarity
from stocktake.operators.materials import group_materials_by_description
from stocktake.operators.outliers import find_quantity_outliers
from stocktake.operators.ranking import exact_median, with_running_totals
from stocktake.operators.sheets import integrate_sheets
from stocktake.operators.skew import deterministic_salt, with_group_aggregates
from stocktake.queries import inputs
from stocktake.queries.profiles_sql import QUANTITY_OUTLIERS
from stocktake.sources.tables import SCHEMAS
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small test inputs stay distributed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_running_totals_accumulate_across_partitions(spark):
    weights = Random(1).choices([1, 1, 1, 2, 50], k=500)
    df = spark.createDataFrame(enumerate(weights), "id int, weight long")
    ranked_df = with_running_totals(
        df, [desc("weight"), "id"], {"position": lit(1), "sum": col("weight")}
    )
    ids = sorted(range(500), key=lambda index: -weights[index])
    expected = zip(
        range(1, 501),
        ids,
        accumulate(weights[index] for index in ids),
        [sum(weights)] * 500,
    )
    assert collect_sorted_rows(ranked_df, "position", "id", "sum", "sum_total") == list(
        expected
    )


def test_exact_median_handles_even_odd_and_tied_groups(spark):
    rng = Random(2)
    groups = {
        size: [float(rng.randint(-size, size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 600, 601)
    }
    groups[0] = [5.0] * 300 + [7.0] * 300
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value double"), ["key"], col("value")
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("most_broadcast", [50_000, 0])
def test_outlier_scores_for_skewed_codes_match_reference_sql(
    spark, sample_dir, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        "stocktake.operators.outliers._MAX_BROADCAST_CODES", most_broadcast
    )
    outliers_df = find_quantity_outliers(
        inputs.stored_inventory(spark, sample_dir), rows_per_task=6
    )
    assert_matches_sql(outliers_df, QUANTITY_OUTLIERS, sample_dir)


def test_salted_join_distributes_hot_key_without_dropping_rows(spark):
    key = when(col("id") >= 6000, col("id") % 1000)
    df = spark.range(9000).withColumn("key", key)
    joined_df = with_group_aggregates(
        df, ["key"], [count("*").alias("size")], deterministic_salt("id")
    )
    assert collect_sorted_rows(joined_df.groupBy("size").count()) == [
        (3, 3000),
        (6000, 6000),
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2500
    )


def test_large_sheet_joins_headers_in_every_salt_bucket(spark):
    sheets_df = spark.createDataFrame(
        [(1, "clean", "long", "GENNAIO")], SCHEMAS["sheets"]
    )
    cells_df = spark.range(100_000).selectExpr(
        "1L AS sheet_id",
        "id AS row_idx",
        "4L AS col_idx",
        "'string' AS kind",
        "if(id = 0, 'Codice', string(id)) AS value",
    )
    assert (
        integrate_sheets(sheets_df, cells_df).filter("code = string(row_idx)").count()
        == 99_999
    )


def test_material_grouping_finds_connected_components_in_chains_and_stars(spark):
    codes = [f"C{number:03}" for number in Random(3).sample(range(400), 400)]
    chain_codes = codes[:150]
    star_codes = codes[150:390]
    isolated_codes = codes[390:]
    rows = [
        (code, f" Link {index + offset}")
        for index, code in enumerate(chain_codes)
        for offset in (0, 1)
    ]
    rows += [(code, "da definire") for code in star_codes] + [
        (code, text) for code in isolated_codes for text in (None, "\t")
    ]
    groups_df = group_materials_by_description(
        spark.createDataFrame(
            [*rows, (None, "link 3")], "code string, description string"
        )
    )
    expected = [
        (code, min(group), len(group))
        for group in (chain_codes, star_codes, *zip(isolated_codes))
        for code in group
    ]
    assert_rows_equal(groups_df, expected)


def test_similarity_join_matches_brute_force_jaccard_across_lengths(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_ROWS", 3)
    rng = Random(4)
    vocabulary = [f"w{number}" for number in range(110)]
    word_lists = []
    for size in [*range(1, 24), *range(44, 64, 2), 90]:
        base_words = rng.sample(vocabulary[: size + 20], size)
        for _ in range(12):
            num_dropped, num_added = (
                rng.randint(0, size // 6 + 1) * rng.randint(0, 1) for _ in range(2)
            )
            word_lists.append(
                rng.sample(base_words, size - num_dropped)
                + rng.sample(vocabulary, num_added)
            )
    texts = list(dict.fromkeys(" ".join(words) for words in word_lists))

    word_sets = [set(text.split()) for text in texts]
    expected = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(word_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert {0.8, 1.0} < {pair[2] for pair in expected}
    assert_rows_equal(
        similarity.find_similar_descriptions(
            spark.createDataFrame(enumerate(texts), "row_id long, description string")
        ),
        expected,
    )
