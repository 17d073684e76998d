"""Normalization of material codes, units of measure, months and free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from stocktake.functions.columns import ColumnLike, column, typed_literal
from stocktake.settings import REPORT_MONTHS, Months

# The default for a missing unit, and the placeholder values treated as missing.
DEFAULT_UNIT = "KG"
UNIT_PLACEHOLDERS = ("PAGINA", "PAGES", "", "NAN")

# Material codes treated as missing: the normalized forms of '---', 'n.a.' and '(null)'.
CODE_PLACEHOLDERS = ("", "NA", "NULL")


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_extract(column(text), r"(?sU)\S(?:.*\S)?", 0)


def fold(text: ColumnLike) -> Column:
    """Lowercase and strip text for matching headers and descriptions."""
    return strip(lower(column(text)))


def words(text: ColumnLike) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    return array_distinct(
        regexp_extract_all(lower(column(text)), lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def normalize_code(code: ColumnLike) -> Column:
    """Uppercase a code and keep only A-Z and 0-9. ``NAN`` becomes null; an empty result stays an empty string."""
    code = column(code)
    normalized = nullif(regexp_replace(upper(code), "[^A-Z0-9]+", ""), lit("NAN"))
    # Fast path: most codes are already normalized, and checking is cheaper than rewriting them.
    return when(code.rlike(r"\A(?!NAN\z)[A-Z0-9]*+\z"), code.cast("string")).otherwise(
        normalized
    )


def null_if_placeholder(code: ColumnLike) -> Column:
    """Replace a normalized code with null if it is a placeholder."""
    return when(~column(code).isin(*CODE_PLACEHOLDERS), column(code))


def stated_uom(
    uom: ColumnLike, placeholders: Sequence[str] = UNIT_PLACEHOLDERS
) -> Column:
    """Uppercase and strip the unit of measure. Return null if it is missing or a placeholder."""
    unit = strip(upper(column(uom)))
    return when(~unit.isin(*placeholders), unit)


def normalize_uom(
    uom: ColumnLike,
    placeholders: Sequence[str] = UNIT_PLACEHOLDERS,
    default: str = DEFAULT_UNIT,
) -> Column:
    """Normalize the unit of measure, using ``default`` if it is missing. Units are not converted or validated."""
    return coalesce(
        when(column(uom) != default, stated_uom(uom, placeholders)), lit(default)
    )


def normalize_month(month: ColumnLike) -> Column:
    """Uppercase and strip a month label."""
    return strip(upper(column(month)))


def month_ordinal(month: ColumnLike, months: Months = REPORT_MONTHS) -> Column:
    """Return a month label's ordinal, ignoring case and surrounding whitespace, or null if it is not in ``months``."""

    def lookup_ordinal(label: Column, ordinals: Months) -> Column:
        return try_element_at(
            typed_literal(dict(ordinals), "map<string, bigint>"), label
        )

    # Fast path: nearly all labels are already normalized, so try a direct lookup first.
    normalized_months = {
        name: ordinal
        for name, ordinal in months.items()
        if name == name.upper().strip()
    }
    return coalesce(
        lookup_ordinal(column(month), normalized_months),
        lookup_ordinal(normalize_month(month), months),
    )


def month_name(ordinal: ColumnLike, months: Months = REPORT_MONTHS) -> Column:
    """Return the month name for an ordinal, or null if it is not in ``months``."""
    name_by_ordinal = map_from_arrays(
        typed_literal([*months.values()], "array<bigint>"),
        typed_literal([*months], "array<string>"),
    )
    return try_element_at(name_by_ordinal, column(ordinal))
