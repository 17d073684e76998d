"""Tests comparing the parity-sketch Jaccard join with a brute-force all-pairs reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import jaccard_join
from stocktake.llm.jaccard_join import (
    deduplicate_by_similarity,
    find_similar_groups,
    find_similar_pairs,
)
from stocktake.llm.parity_sketch import (
    SimilarityConfig,
    build_bit_sketches,
    hamming_distances,
)
from stocktake.llm.queries import near_duplicate_groups
from stocktake.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from stocktake.operators import prefilter
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import replace_random_words, generate_text, words

SCHEMA = "doc_id bigint, text string"


def shingles(text: str | None) -> frozenset:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def brute_force_similar_pairs(shingle_sets: dict[int, frozenset]) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= 75 * union
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(1)
    edge_cases = [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "b a",
        "a\xa0b",
        "a\vb",
        "la " * 900,
        "la " * 9,
    ]
    corpus = edge_cases + [generate_text(rng, rng.randint(1, 60)) for _ in range(40)]
    # Near-duplicate groups close to the similarity threshold and the size band boundaries.
    for length in (7, 12, 40, 120, 250, 270, 1000, 1100):
        base_text = generate_text(rng, length)
        corpus += [
            replace_random_words(rng, base_text, rng.randint(0, 1 + length // 30))
            for _ in range(12)
        ]
        corpus += [
            " ".join(base_text.split()[: int(length * fraction)])
            for fraction in (0.6, 0.74, 0.78, 0.9)
        ]
    # A transitive chain with disjoint endpoints, pairs at and just below the threshold, and a high-frequency passage.
    chain_words = words(rng, 400)
    threshold_words = words(rng, 104)
    passage = generate_text(rng, 80)
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    corpus += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    corpus += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(40)]
    long_text = generate_text(rng, 30_000)
    corpus += [long_text, replace_random_words(rng, long_text, 500)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("cramped", [False, True])
def test_similar_groups_match_brute_force(
    spark, texts, monkeypatch, configure, cramped
):
    if cramped:
        monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 1000)
        monkeypatch.setattr(prefilter, "BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shingle_sets = dict(enumerate(map(shingles, texts)))
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    groups = find_similar_groups(spark.createDataFrame(enumerate(texts), SCHEMA))
    assert collect_sorted_rows(groups) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def test_similar_pairs_match_brute_force(spark, texts):
    first_id_by_shingles = {}
    set_ids = [
        first_id_by_shingles.setdefault(shingles(text) or doc_id, doc_id)
        for doc_id, text in enumerate(texts)
    ]
    members, pairs = find_similar_pairs(spark.createDataFrame(enumerate(texts), SCHEMA))
    assert collect_sorted_rows(members, "doc_id", "set_id") == list(enumerate(set_ids))
    assert_rows_equal(
        pairs,
        brute_force_similar_pairs(
            {set_id: shingles(texts[set_id]) for set_id in set_ids}
        ),
    )


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "a", 0),
        (None, "a", 0),
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 2),
        (2, "z", 3),
        (3, "z", 4),
        (4, None, 5),
    ]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, id int").selectExpr(
        "*", "id AS row", "id AS `size.x`"
    )
    deduplicated = deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "id") == [
        (None, "a", 0),
        (None, "a", 0),
        (1, "a", 1),
        (2, "z", 3),
        (4, None, 5),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )


@settings(deadline=None)
@given(
    st.integers(1, 1500), st.integers(0, 200), st.integers(0, 200), st.integers(65, 100)
)
def test_sketches_have_no_false_negatives(overlap, only_a, only_b, percent):
    config = SimilarityConfig(percent=percent)
    tokens = np.random.default_rng(overlap).integers(
        1, 2**64, overlap + only_a + only_b, np.uint64
    )
    a, b = tokens[: overlap + only_a], tokens[only_a:]
    sketches = build_bit_sketches([a, b])
    assert hamming_distances(sketches, sketches[0])[1] <= only_a + only_b
    if config.jaccard_if_similar(a, b):
        band = config.bands(min(len(a), len(b)))[-1]
        assert band in config.bands(max(len(a), len(b)))
        keys_a, keys_b = (
            set(config.cell_keys(token_set, band)) for token_set in (a, b)
        )
        assert keys_a & keys_b and len(keys_a - keys_b) <= config.differences(
            len(a), band
        )


def test_sets_hashed_to_one_cell_share_empty_cell_keys():
    colliding_tokens = np.array([1 << 8, 1 << 9, 1 << 10, 1 << 11], np.uint64)
    assert set(SimilarityConfig().cell_keys(colliding_tokens, 0)) & set(
        SimilarityConfig().cell_keys(colliding_tokens[:3], 0)
    )


def test_rejects_threshold_below_pigeonhole_bound():
    with pytest.raises(ValueError, match="65%"):
        SimilarityConfig(percent=50)
