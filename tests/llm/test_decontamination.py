"""Tests for template-based decontamination using synthetic questions and documents."""

import re
from random import Random

import pytest

from stocktake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from stocktake.llm.queries import benchmark_contamination
from stocktake.operators import prefilter
from stocktake.sources.tables import read_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the Straße with {1}, and then {0} walks another {2} {4} "
    "while {1} rests for {3} minutes. How far did {0} go?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", "3", "20", "km")
NUMERIC_TEXT = " ".join(str(n * n) for n in range(20))
SHORT_QUESTION = "name the longest river of all"
RACE_TEMPLATE = "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?"
MONEY_TEMPLATE = "{} has ${} and {} has ${}. How much do they have together?"
MEAN_TEMPLATE = "Find the mean of these: {} km, {} km, {} km, {} km, {} km, {} km"
SCORES_TEMPLATE = "Ada {} Ben {} Cem {} against Dan {} Eva {} Fay {} Gus {}"
BAKER_TEMPLATE = "A baker puts all the fresh rolls into {} boxes and sells them at the market before noon"
LOAN_TEMPLATE = "{0} lends a bike to {1} because {0} has twenty-one of them"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, NUMERIC_TEXT),
    (3, SHORT_QUESTION),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (7, RACE_TEMPLATE.format("Tom", "60 km", 2, "Ann", "90 km", 3)),
    (8, MONEY_TEMPLATE.format("Tom", 5, "Ann", 7)),
    (9, MEAN_TEMPLATE.format(*range(6))),
    (10, SCORES_TEMPLATE.format(*range(7))),
    (11, BAKER_TEMPLATE.format(12)),
    (12, LOAN_TEMPLATE.format("Mary Jane", "Ben")),
    (None, "an item that nobody gave a number"),
]
ITEM_SCHEMA = "item_id bigint, text string"
DOC_SCHEMA = "doc_id bigint, text string"
FILLER = generate_text(Random(10), 30_000)

# Case name -> (document text, expected item IDs, expected number of changed slots).
CASES = {
    "verbatim": (f"so {ORIGINAL_QUESTION} said he", [1], 0),
    "twice": (f"{ORIGINAL_QUESTION}\n{ORIGINAL_QUESTION}", [1], 0),
    "upper case": (ORIGINAL_QUESTION.upper(), [1], 0),
    "title case": (ORIGINAL_QUESTION.title(), [1], 0),
    "a short item as a heading": (SHORT_QUESTION.title(), [3], 0),
    "another heading": ("Name The Highest Mountain Of All", [], 0),
    "lower case without punctuation": (
        re.sub(r"[,.?]", "", ORIGINAL_QUESTION.lower()).replace(" ", "\n "),
        [1],
        0,
    ),
    "other parameters": (
        QUESTION_TEMPLATE.format("Zoë", "Kim", "1,200.5", "five", "miles"),
        [1],
        10,
    ),
    "at the end of a long text": (f"{FILLER} {ORIGINAL_QUESTION}", [1], 0),
    "a long part": (" ".join(ORIGINAL_QUESTION.split()[3:17]), [1], 0),
    "a short part": (" ".join(ORIGINAL_QUESTION.split()[3:13]), [], 0),
    "one number replaced in two ways": (
        QUESTION_TEMPLATE.format("Zoë", "Kim", "7", "5", "km").replace("7", "8", 1),
        [],
        0,
    ),
    "two names replaced by one": (
        QUESTION_TEMPLATE.format("Kim", "Kim", "7", "5", "km"),
        [],
        0,
    ),
    "the same figures": (f"see {NUMERIC_TEXT}", [2], 0),
    "other figures": (" ".join(map(str, range(100, 160))), [], 0),
    "a question of mostly slots": (
        RACE_TEMPLATE.format("Bob", "40 miles", 5, "Eve", "70 miles", 4),
        [7],
        8,
    ),
    "a question that begins with mostly slots": (
        MONEY_TEMPLATE.format("Bob", 8, "Eve", 9),
        [8],
        4,
    ),
    "mostly slots, two names replaced by one": (
        MONEY_TEMPLATE.format("Bob", 8, "Bob", 9),
        [],
        0,
    ),
    "a question that ends in a window of slots": (
        MEAN_TEMPLATE.format(*range(10, 16)),
        [9],
        6,
    ),
    "the same table": (SCORES_TEMPLATE.format(*range(7)), [10], 0),
    "another table with the same word": (SCORES_TEMPLATE.format(*range(10, 17)), [], 0),
    "a heading with small words": ("Name the Longest River of All", [3], 0),
    "a longer number": (BAKER_TEMPLATE.format("twenty-five"), [11], 1),
    "a longer number at the end of a long text": (
        f"{FILLER} {BAKER_TEMPLATE.format('two hundred')}",
        [11],
        1,
    ),
    "a list in place of a number": (BAKER_TEMPLATE.format("3, 4"), [], 0),
    "longer names": (MONEY_TEMPLATE.format("Jean-Luc", 5, "Mary Jane", 7), [8], 2),
    "shorter names and numbers": (
        LOAN_TEMPLATE.format("Ann", "Ben").replace("twenty-one", "3"),
        [12],
        3,
    ),
    "a longer name after a capital": (
        "So " + LOAN_TEMPLATE.format("Ann", "Jean Luc"),
        [12],
        3,
    ),
    "two names replaced by one longer name": (
        MONEY_TEMPLATE.format("Mary Jane", 5, "Mary Jane", 7),
        [],
        0,
    ),
    "a short item, whole": (f"now {SHORT_QUESTION} and {ORIGINAL_QUESTION}", [1, 3], 0),
    "an everyday phrase": ("say yes or no", [], 0),
    "clean": (FILLER, [], 0),
    "empty": ("", [], 0),
    "null": (None, [], 0),
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA)


@pytest.fixture(scope="module")
def flagged(spark, items) -> dict:
    rows = [
        (doc_id, text, name, "x")
        for doc_id, (name, (text, _, _)) in enumerate(CASES.items())
    ]
    docs = spark.createDataFrame(rows, f"{DOC_SCHEMA}, id string, contaminated string")
    return {row.id: row for row in flag_contaminated(docs, items).collect()}


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_benchmark_items(flagged, case):
    _, item_ids, changed_slots = CASES[case]
    row = flagged[case]
    assert (row.contaminated, row.item_ids, row.changed_slots) == (
        bool(item_ids),
        item_ids,
        changed_slots,
    )


def test_slot_heavy_question_matches_all_tokens(flagged):
    assert flagged["a question of mostly slots"].matched_tokens == 18
    assert flagged["a question that begins with mostly slots"].matched_tokens == 15


def test_variable_length_substitution_matches_all_item_tokens(flagged):
    assert flagged["a longer number"].matched_tokens == 18
    assert flagged["shorter names and numbers"].matched_tokens == 15


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark, items):
    clean_rows = [(None, None), (None, "fine"), (1, "fine"), (1, "fine")]
    docs = spark.createDataFrame(
        [
            *clean_rows,
            (None, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (2, BENCHMARK_ITEMS[-1][1]),
        ],
        DOC_SCHEMA,
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == clean_rows
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_physical_plan(find_contamination(docs, items)),
    )


def test_uses_salted_join_when_benchmark_exceeds_broadcast_threshold(
    spark, items, configure, monkeypatch
):
    texts = [text for text, _, _ in CASES.values()] + [ORIGINAL_QUESTION] * 50
    docs = spark.createDataFrame(enumerate(texts), DOC_SCHEMA)
    expected = collect_sorted_rows(find_contamination(docs, items))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(prefilter, "BROADCAST_BYTES", 0)
    matches = find_contamination(docs, items)
    assert re.search(
        r"Exchange hashpartitioning\(.*_salt", get_physical_plan(matches)
    ) and "Broadcast" not in get_physical_plan(matches)
    assert collect_sorted_rows(matches) == expected


def test_empty_benchmark_drops_no_documents(spark, items):
    docs = spark.createDataFrame([(1, ORIGINAL_QUESTION)], DOC_SCHEMA)
    assert collect_sorted_rows(drop_contaminated(docs, items.limit(0))) == [
        (1, ORIGINAL_QUESTION)
    ]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    benchmark_texts = [
        text.lower()
        for (text,) in collect_sorted_rows(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text.lower() for item in benchmark_texts))
        for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
