"""Test that sketch estimates match exact counts within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from stocktake.operators import sketches
from stocktake.queries import inputs, profiles
from stocktake.queries.common_sql import code, number, union
from tests.comparing import run_sql


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def compute_value_counts(spark, data_dir: str) -> dict[str, Counter]:
    columns = inputs.stock_lines(spark, data_dir).toArrow().to_pydict()
    return {
        name: Counter(value for value in values if value is not None)
        for name, values in columns.items()
    }


def test_approx_cardinality_is_within_error_bounds(spark, data_dir):
    counts = compute_value_counts(spark, data_dir)
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 7
    for name, non_null_count, distinct_count in estimates:
        assert (non_null_count, distinct_count) == (
            counts[name].total(),
            approx_estimate(len(counts[name])),
        )


def test_approx_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = spark.createDataFrame([("", None)], "blank string, unknown string")
    assert sketches.approx_column_cardinality(df, df.columns).collect() == [
        ("blank", 1, 1),
        ("unknown", 0, 0),
    ]


def test_approx_month_coverage_is_within_error_bounds(spark, data_dir):
    _, lines = run_sql(f"SELECT mese_rif, {code('code')} FROM stock_lines", data_dir)
    coverage = (
        profiles.approx_month_coverage(spark, data_dir).orderBy("mese_n").collect()
    )
    cumulative_codes = set()
    assert len(coverage) == 7
    for month in coverage:
        codes = [
            cleaned_code
            for month_name, cleaned_code in lines
            if month_name == month.mese
        ]
        cumulative_codes |= set(codes) - {None}
        assert month.codici_cumulati == approx_estimate(len(cumulative_codes))
        assert (month.righe, month.codici_unici) == (
            (len(codes), approx_estimate(len(set(codes) - {None})))
            if codes
            else (None, None)
        )


def test_approx_quantiles_are_within_error_bounds(spark, data_dir):
    unpivot_sql = union(
        f"SELECT mese_rif, '@' AS name, {number('@')} AS value FROM stock_lines"
    )
    _, groups = run_sql(
        f"SELECT mese_rif, name, list(value) FROM ({unpivot_sql}) WHERE value NOTNULL GROUP BY ALL",
        data_dir,
    )
    values_by_group = {(month, name): sorted(values) for month, name, values in groups}
    estimates = profiles.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values_by_group)
    for month, name, percentile, size, value in estimates:
        values = values_by_group[month, name]
        assert size == len(values) and value in values
        assert bisect_left(values, value) <= (percentile + 0.5) / 100 * size + 1
        assert bisect_right(values, value) >= (percentile - 0.5) / 100 * size - 1


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir):
    counts = compute_value_counts(spark, data_dir)
    estimates = profiles.approx_frequent_values(spark, data_dir).collect()
    total = counts["src_idx"].total()
    for name, value, estimate, total_rows in estimates:
        assert total_rows == total and counts[name][value] >= total / 1000 >= abs(
            estimate - counts[name][value]
        )
    for name in ("code", "description", "uom"):
        frequent_values = {
            value for value, count in counts[name].items() if count >= total / 500
        }
        assert frequent_values <= {
            row.value for row in estimates if row.colonna == name
        }


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 2000
    value = (
        when(bucket < 4, "frequent")
        .when(bucket == 4, "rare")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(400_000, numPartitions=7).select(value.alias("code"))
    (result,) = sketches.approx_frequent_values(df, ["code"]).collect()
    assert (result.value, result.conteggio) == ("frequent", pytest.approx(800, abs=400))


def test_small_min_share_is_applied_or_rejected(spark):
    df = spark.range(11_000, numPartitions=3).select(
        col("id").cast("string").alias("code")
    )
    assert (
        sketches.approx_frequent_values(df, ["code"], min_share=0.00005).count()
        == 11_000
    )
    with pytest.raises(ValueError, match="min_share"):
        sketches.approx_frequent_values(df, ["code"], min_share=1e-6)
