"""Test secret scanning against a Python reference implementation. All credentials are synthetic."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest

from stocktake.llm.queries import document_secrets
from stocktake.llm.secret_scan import CHARACTER_CLASSES, scan_secrets
from stocktake.sources.tables import table_path
from tests.comparing import get_physical_plan, collect_sorted_rows

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FAKE_SECRET = "q7Zk2Lw9Xv4Rb8Nc1Ty6Hm3Js5Pd0Gf"


def find_base_rule_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_entropy_spans(text: str) -> list[tuple]:
    spans = []
    for kind, alphabet, width, min_bits in CHARACTER_CLASSES:
        mask = [" "] * len(text)
        for start in range(len(text) - width + 1):
            counts = Counter(text[start : start + width])
            entropy = -sum(n / width * math.log2(n / width) for n in counts.values())
            if set(counts) <= set(alphabet) and entropy >= min_bits:
                mask[start : start + width] = "x" * width
        spans += [(kind, *match.span()) for match in re.finditer("x+", "".join(mask))]
    return spans


def scan_texts(spark, texts: list, **options) -> list[list[tuple]]:
    rows = scan_secrets(
        spark.createDataFrame(zip(texts), "text string"), **options
    ).collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def generate_edge_case_texts() -> list[str | None]:
    rng = Random(9)
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "apiKey",
            "ſecret",
            " = ",
            ":",
            "='",
            '": "',
            "\t=",
            "AKIA",
            " ",
            "\n",
            "🧪é",
            "a" * 30,
        ),
        *(
            "".join(rng.choices(alphabet, k=k))
            for alphabet in ("0123456789abcdef", string.ascii_uppercase, FAKE_SECRET)
            for k in (6, 15, 16, 40)
        ),
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(150)
    ]
    return [
        None,
        "",
        "token=secret: abcdefghijklmnop",
        f"{FAKE_SECRET}{'A' * 60}{FAKE_SECRET}",
        "🧪 00000000000000aa " * 700,
        *random_texts,
    ]


def test_spans_match_brute_force_sliding_window(spark):
    texts = generate_edge_case_texts()
    expected = [
        sorted(
            find_base_rule_spans(text or "") + find_entropy_spans(text or ""),
            key=lambda span: span[1],
        )
        for text in texts
    ]
    assert {kind for spans in expected for kind, _, _ in spans} == {
        *BASE_RULES,
        "entropy_hex",
        "entropy_base64",
        "entropy_lower",
        "entropy_upper",
    }
    assert scan_texts(spark, texts, allow_list=()) == expected


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits + "+/", 22),
        (string.ascii_lowercase + string.digits, 24),
        (string.ascii_lowercase + string.digits, 32),
        (string.ascii_uppercase + "234567", 32),
    ],
    ids=["base64", "short lower case", "lower case", "base32"],
)
def test_detects_short_and_small_alphabet_keys(spark, alphabet, length):
    # These keys are synthetic test data.
    rng = Random(11)
    texts = [
        f"use {''.join(rng.choices(alphabet, k=length))}== here" for _ in range(300)
    ]
    assert sum(map(bool, scan_texts(spark, texts))) >= 0.98 * len(texts)


def test_long_words_are_not_flagged(spark):
    assert (
        scan_texts(
            spark,
            ["hydropneumatically", "Rechtsschutzversicherung", "UNCOPYRIGHTABILITY"],
        )
        == [[]] * 3
    )


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    false_positives = [
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
        "31415926535897932384626433",
        "src/main/QuickBrownFoxJumpsOverLazyDog",
    ]
    assert all(scan_texts(spark, false_positives, allow_list=()))
    assert scan_texts(
        spark, [*false_positives, FAKE_SECRET, f"token={FAKE_SECRET}EXAMPLE"]
    ) == [
        [],
        [],
        [("hex", 0, 26)],
        [],
        [("entropy_base64", 0, 31)],
        [("assign", 0, 44)],
    ]


def test_query_handles_edge_cases_and_duplicates_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    rows = [
        (n or None, text, "x") for n, text in enumerate(generate_edge_case_texts())
    ] * 2
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    expected = Counter()
    for doc_id, text, _ in rows:
        spans = find_base_rule_spans(text or "")
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in BASE_RULES),
            digest,
        ] += 1
    result_df = document_secrets(spark, str(tmp_path))
    assert Counter(collect_sorted_rows(result_df.drop("spans"))) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are synthetic test data.
    cases = [
        (f'🧪 Api_Key": "{"z" * 12}"', (1, 0, 0), "assign:2:25"),
        (f"password = {'z' * 11}", (0, 0, 0), ""),
        (f"token=short passwd='{'z' * 12}'", (1, 0, 0), "assign:12:32"),
        (f"secret:AKIA{'Z' * 14}", (1, 1, 0), "assign:0:25,access:7:25"),
        (f"token={'0' * 16}", (1, 0, 1), "assign:0:22,hex:6:22"),
        (f"{'0' * 15}apikey={'z' * 12}", (1, 0, 1), "hex:0:16,assign:15:34"),
    ]
    docs_df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(cases)], "doc_id bigint, text string"
    )
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    assert sorted(collect_sorted_rows(document_secrets(spark, str(tmp_path)))) == [
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    ]


def test_replaces_existing_secrets_column_and_handles_empty_input(spark):
    result_df = scan_secrets(spark.createDataFrame([], "secrets int, text string"))
    assert (result_df.columns, result_df.count()) == (["secrets", "text"], 0)
