"""Detect credentials in text, using only built-in expressions and no shuffle.

Three regex patterns match well-known credential formats. In addition, a sliding window scans every long run of one
character class and reports spans whose Shannon entropy is too high for natural language. The window's character
counts and entropy are updated incrementally. Runs that match the allow-list skip the entropy check, but the
allow-list never suppresses a pattern match.

Each row is scanned independently and in full, so ids, duplicate rows and other columns have no effect. A null text
has no secrets. Output columns replace input columns of the same name, and empty input returns an empty result.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stocktake.functions.columns import ColumnLike, column, typed_literal
from stocktake.llm.expressions import let, running_sum


class SecretPattern(NamedTuple):
    kind: str
    regex: str
    group: int
    """The capture group that must have at least ``min_length`` characters. The span covers the whole match."""
    min_length: int


class CharacterClass(NamedTuple):
    kind: str
    alphabet: str
    window: int
    min_bits: float
    """The minimum entropy, in bits per character, at which a window is flagged."""


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}+", 0, 16),
)
# Random windows average 3.35, 4.04, 3.61 and (in base32) 3.57 bits. Thresholds are about two standard deviations lower.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.67
    ),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 16, 3.25),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 16, 3.2),
)
ALLOW_LIST = (
    # Numbers and UUIDs.
    r"^[0-9_-]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Identifiers and paths that are made of words.
    r"^(?:[/_+-]++(?:[0-9]++|[a-z]{1,2}+(?![A-Za-z0-9]))?+|[A-Za-z][a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9]))++$",
    # Published checksums, placeholders and alphabets.
    r"^sha(?:1|256|384|512)-",
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",
)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Sums of n log n use fixed-point integers to avoid floating-point drift over a long run.
_FIXED_POINT_SCALE = 1_000_000


def find_secret_spans(
    text: ColumnLike,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``kind, start, end`` spans, with zero-based, end-exclusive code point offsets.

    Spans of different kinds may overlap. They are sorted by start, then in the order in which the kinds are given.
    """
    non_null_text = coalesce(column(text), lit(""))
    rule_spans = [
        *(_find_pattern_spans(non_null_text, pattern) for pattern in patterns),
        *(
            _find_entropy_spans(non_null_text, character_class, allow_list)
            for character_class in classes
        ),
    ]
    kinds = lit([rule.kind for rule in (*patterns, *classes)])
    sorted_spans = sort_array(
        concat(
            *(_tag_spans_with_rule(spans, idx) for idx, spans in enumerate(rule_spans))
        )
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def scan_secrets(
    docs: DataFrame, text_col: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add a ``secrets`` column with the result of ``find_secret_spans`` for each row's text."""
    return docs.withColumn(
        "secrets", find_secret_spans(text_col, allow_list=allow_list)
    )


def _find_pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    matches = _find_regex_matches(text, pattern.regex, pattern.group)
    return F.filter(matches, lambda match: length(match["value"]) >= pattern.min_length)


def _find_entropy_spans(
    text: Column, character_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    class_regex = (
        "["
        + "".join(
            f"\\x{{{ord(character):x}}}" for character in character_class.alphabet
        )
        + "]"
    )
    runs = _find_regex_matches(
        text, f"(?<!{class_regex}){class_regex}{{{character_class.window},}}+", 0
    )
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run["value"].rlike(
                "|".join(f"(?:{entry})" for entry in allow_list)
            ),
        )
    return flatten(
        transform(runs, lambda run: _merge_high_entropy_windows(run, character_class))
    )


def _merge_high_entropy_windows(run: Column, character_class: CharacterClass) -> Column:
    """Merge a run's overlapping or adjacent high-entropy windows into spans.

    A window of w characters with counts n has entropy log w - mass / w, where mass is the sum of n log n.
    """
    _, alphabet, window, min_bits = character_class
    n_log_n = typed_literal(
        [round(_FIXED_POINT_SCALE * n * math.log2(n or 1)) for n in range(window + 2)],
        "array<bigint>",
    )
    max_mass = _FIXED_POINT_SCALE * window * (math.log2(window) - min_bits)

    def build_state(
        counts: Column, mass: Column, closed: Column, current: Column
    ) -> Column:
        return struct(
            counts.alias("counts"),
            mass.alias("mass"),
            closed.alias("closed"),
            current.alias("current"),
        )

    def slide_window(symbols: Column, acc: Column, position: Column) -> Column:
        counts, current = acc["counts"], acc["current"]
        incoming = symbols[position]
        outgoing = get(symbols, position - window)
        mass_added = n_log_n[counts[incoming] + 1] - n_log_n[counts[incoming]]
        mass_removed = coalesce(
            n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] - 1], lit(0)
        )
        mass = acc["mass"] + when(incoming == outgoing, 0).otherwise(
            mass_added - mass_removed
        )
        new_counts = transform(
            counts,
            lambda n, symbol: n
            + (symbol == incoming).cast("int")
            - symbol.eqNullSafe(outgoing).cast("int"),
        )
        end = run["start"] + position + 1
        is_high_entropy = (position >= window - 1) & (mass <= max_mass)
        return (
            when(
                ~is_high_entropy, build_state(new_counts, mass, acc["closed"], current)
            )
            .when(
                get(current, 0)["end"] >= end - window,
                build_state(
                    new_counts,
                    mass,
                    acc["closed"],
                    array(_span_struct(current[0]["start"], end)),
                ),
            )
            .otherwise(
                build_state(
                    new_counts,
                    mass,
                    concat(acc["closed"], current),
                    array(_span_struct(end - window, end)),
                )
            )
        )

    empty_spans = array().cast(_SPANS_TYPE)
    initial_state = build_state(
        array_repeat(lit(0), len(alphabet)),
        lit(0).cast("bigint"),
        empty_spans,
        empty_spans,
    )
    return let(
        transform(
            split(run["value"], ""),
            lambda character: F.position(character, lit(alphabet)) - 1,
        ),
        lambda symbols: aggregate(
            sequence(lit(0), size(symbols) - 1),
            initial_state,
            lambda acc, position: slide_window(symbols, acc, position),
            lambda acc: concat(acc["closed"], acc["current"]),
        ),
    )


def _find_regex_matches(text: Column, regex: str, group: int) -> Column:
    """Return each leftmost match's ``start, end`` and the capture group's ``value``.

    Spark does not expose match offsets, so they are computed from a running sum of gap and match lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        values = regexp_extract_all(text, lit(regex), group) if group else matches
        ends = running_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            ends, matches, lambda end, match: _span_struct(end - length(match), end)
        )
        spans_with_values = zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )
        return when(size(matches) > 0, spans_with_values).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), add_offsets)


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _tag_spans_with_rule(spans: Column, rule_idx: int) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(rule_idx).alias("rule"),
            span["end"].alias("end"),
        ),
    )
