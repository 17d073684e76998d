"""End-to-end tests of the corpus pipeline on a synthetic corpus with known edge cases."""

from collections import Counter
from random import Random

import corpus_pipeline
from stocktake.sources.scratch import materialize
from stocktake.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    replace_random_words,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(16)
    benchmark_text = generate_text(rng, 25)
    clean = [
        (n, generate_text(rng, 100, lang), lang, f"src{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        (None, generate_text(rng, 30), None, None),
        (60, generate_text(rng, 40_000), "aa", None),
    ]
    unknown_language = [
        (100, None, "aa", "src0"),
        (101, "", None, "src0"),
        (102, "12 34", "aa", "src0"),
        (103, "漢字仮名交じり文です", None, "src0"),
    ]
    duplicates = [
        (200, clean[0][1].upper(), "aa", "src1"),
        (201, replace_random_words(rng, clean[3][1], 1), "aa", None),
        clean[5],
    ]
    contaminated = [(300, f"{generate_text(rng, 50)} {benchmark_text}", "aa", "src2")]
    spark.createDataFrame([(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    docs = spark.createDataFrame(
        clean + edge_cases + unknown_language + duplicates + contaminated,
        DOCUMENT_SCHEMA,
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"'kept' AS {name}"
            for name in ("id", "row", "score", "size", "copy", "shard")
        ),
    )

    input_columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    expected_by_stage = [
        clean + edge_cases + duplicates + contaminated,
        clean + edge_cases + contaminated,
        clean + edge_cases,
    ]
    assert stage_id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        stage_id_counts[3].keys() <= stage_id_counts[2].keys()
        and max(stage_id_counts[3].values()) == 2
        and stage_id_counts[4] == stage_id_counts[3]
    )
    assert (
        len(set(collect_sorted_rows(docs, "shard", "slot")))
        == stage_id_counts[4].total()
    )
    assert set(collect_sorted_rows(docs, "id", "row", "score", "size", "copy")) == {
        ("kept",) * 5
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(table_path(tmp_path, name))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "lang", "source", "shard", "slot"],
        0,
    )
