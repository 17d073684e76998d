"""Test column expressions with table-driven cases."""

import pytest
from pyspark.sql.functions import lit

from stocktake.functions.kpi import rotation_class, stock_level
from stocktake.functions.numbers import (
    clamp_non_negative,
    repair_number,
    round_half_even,
    round_half_up,
    to_num,
)
from stocktake.functions.text import (
    month_ordinal,
    normalize_code,
    normalize_month,
    normalize_uom,
    strip,
    words,
)


@pytest.fixture
def check(spark):
    def assert_outputs_match(
        column_fn, cases: dict, input_type: str = "string"
    ) -> None:
        input_df = spark.createDataFrame(zip(cases), f"given {input_type}")
        assert dict(input_df.select("given", column_fn("given")).collect()) == cases

    return assert_outputs_match


def test_to_num_parses_only_finite_ascii_decimals(check):
    valid_cases = {
        "12": 12,
        "-1.5": -1.5,
        ".5": 0.5,
        "5.": 5,
        "+3": 3,
        "1E+3": 1000,
        "\v 7\t\n": 7,
        "1e-999": 0,
        "0" * 400: 0,
    }
    invalid_inputs = "1,5 1d 1f 0x1p3 1_000 NaN inf Infinity 1e999 . 1e ٣".split()
    check(
        to_num,
        valid_cases | dict.fromkeys([*invalid_inputs, "9" * 400, "\xa01", "", None]),
    )


def test_clamping_keeps_unknown_quantities_null(check):
    check(clamp_non_negative, {"-5": 0, "3": 3, "n.d.": None, None: None})


def test_repair_number_normalizes_only_unambiguous_quantities(check):
    repairable_cases = {
        "12,5": "12.5",
        "1.234,5": "1234.5",
        "0,125": "0.125",
        "1 000": "1000",
        " 12 kg": "12",
        "(3)": "-3",
        "−4": "-4",
    }
    ambiguous_inputs = ["1.234", "1,234", "1.250 kg", "12 pz"]
    invalid_inputs = ["1,234.5", "1,2,3", "1 2", "12%", "esaurito", "", None]
    check(
        lambda text: repair_number(text, lit("KG")),
        repairable_cases | dict.fromkeys(ambiguous_inputs + invalid_inputs),
    )


def test_normalize_code_keeps_only_ascii_letters_and_digits(check):
    cases = {
        " ab-1 ": "AB1",
        "AB1\n": "AB1",
        "straße": "STRASSE",
        "ﬁlo": "FILO",
        "cè3": "C3",
        "---": "",
        "NANO": "NANO",
    }
    check(normalize_code, cases | dict.fromkeys(["n.a.n", "NAN", None]))


def test_normalize_uom_defaults_to_kg_and_preserves_other_units(check):
    default_cases = dict.fromkeys(
        ["kg", "Pagina ", "pages", "nan", "\xa0", "", None], "KG"
    )
    check(
        normalize_uom,
        default_cases | {"\tpz\xa0": "PZ", "kg.": "KG.", "unità": "UNITÀ"},
    )


def test_strip_removes_only_unicode_whitespace(check):
    check(
        strip,
        {
            "\u3000\x85 a\n b  ": "a\n b",
            "\u200ba": "\u200ba",
            " \t": "",
            "🧪": "🧪",
            None: None,
        },
    )


def test_words_extracts_distinct_alphanumeric_tokens(check):
    check(
        words,
        {
            "Vite M6, vite-zincata Ø12 m³": ["vite", "m6", "zincata", "ø12", "m"],
            "- ": [],
        },
    )


def test_month_matching_ignores_case_and_surrounding_whitespace(check):
    check(normalize_month, {" aprile\t": "APRILE", None: None})
    check(
        month_ordinal,
        {"GENNAIO": 1, " aprile\xa0": 3, "MARZO": None, "APR": None, None: None},
    )
    check(
        lambda month: month_ordinal(month, {"2026-03": 15}),
        {"2026-03 ": 15, "GENNAIO": None},
    )
    check(lambda month: month_ordinal(month, {}), {"GENNAIO": None})


def test_rounding_uses_scaled_double_value(check):
    check(
        lambda value: round_half_even(value, 2),
        {3.125: 3.12, 3.375: 3.38, 1.015: 1.01},
        "double",
    )
    check(
        lambda value: round_half_up(value, 2),
        {3.125: 3.13, -3.125: -3.13, 1.015: 1.01, -1e-9: 0},
        "double",
    )


def test_optimal_stock_bounds_are_inclusive(check):
    def classify_stock(stock):
        return stock_level(stock, lit(10.0), 0.5, 1.5)

    check(
        classify_stock,
        {
            4.999: "SOTTO-SCORTA",
            5.0: "SCORTA OTTIMALE",
            15.0: "SCORTA OTTIMALE",
            15.001: "OVERSTOCK",
        },
        "double",
    )


def test_rotation_thresholds_have_no_tolerance(check):
    cases = {
        0.0: "NULLA",
        1e-11: "BASSA",
        0.2: "BASSA",
        0.2001: "MEDIA",
        1.0: "MEDIA",
        1.0001: "ALTA",
        -0.1: "MEDIA",
    }
    check(rotation_class, cases, "double")
