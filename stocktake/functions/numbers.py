"""Parsing, clamping and rounding of quantities. None of these expressions raise in ANSI mode."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    signum,
    try_divide,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from stocktake.functions.columns import ColumnLike, column
from stocktake.functions.text import strip

# An ASCII decimal with optional sign, point and exponent. Stricter than Spark's cast, which accepts '1d' and '0x1p3'.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path for the common format, which cannot overflow a double and so needs no check after the cast.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,300}+(?:\.\d++)?\z"
_UNIT_SUFFIX_PATTERN = r"(?<=\d)\h*(\p{L}++)\.?\z"
# A single dot or comma before three digits could be either a thousands separator or a decimal separator.
_AMBIGUOUS_NUMBER_PATTERN = r"\A\D*+[1-9]\d{0,2}[.,]\d{3}\D*+\z"
# Applied in order: unit suffix, Unicode minus, accounting parentheses, thousands separators, decimal comma.
_REPAIR_RULES = (
    (_UNIT_SUFFIX_PATTERN, ""),
    (r"\A\u2212", "-"),
    (r"\A\((\d[\d.,]*)\)\z", "-$1"),
    (r"(?<=\d)(?:\.(?=\d{3}(?:\.\d{3})*+,)|[\h_](?=\d{3}(?!\d)))", ""),
    (r"(?<=\d),(?=\d++\z)", "."),
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Replace NaN with null in a column of ``df``. Non-floating-point columns are returned unchanged."""
    if isinstance(df.schema[col_name].dataType, (FloatType, DoubleType)):
        return nanvl(column(col_name), lit(None))
    return column(col_name)


def to_num(text: ColumnLike) -> Column:
    """Parse text as a finite double, or return null. Accepts '.5', '5.' and '1e3'; rejects '1,5' and 'NaN'."""
    number_str = column(text).cast("string")
    value = number_str.try_cast("double")
    return when(number_str.rlike(_PLAIN_NUMBER_PATTERN), value).when(
        number_str.rlike(_NUMBER_PATTERN), finite_or_null(value)
    )


def repair_number(text: ColumnLike, unit: Column) -> Column:
    """Normalize a manually entered quantity such as '1.234,5', '12 kg' or '(3)' to a plain numeric string.

    Return null if the value is invalid, is ambiguous ('1.250', '1,250') or has a suffix other than the row's uppercase
    ``unit``. Otherwise a comma is the decimal separator, and dots and spaces between digit groups separate thousands.
    """
    repaired = stripped = strip(text)
    for pattern, replacement in _REPAIR_RULES:
        repaired = regexp_replace(repaired, pattern, replacement)
    is_unambiguous = ~stripped.rlike(_AMBIGUOUS_NUMBER_PATTERN) & upper(
        regexp_extract(stripped, _UNIT_SUFFIX_PATTERN, 1)
    ).isin("", unit)
    return when(
        is_unambiguous, nullif(regexp_extract(repaired, _NUMBER_PATTERN, 0), lit(""))
    )


def parse_numeric_column(df: DataFrame, col_name: str) -> Column:
    """Parse a column of ``df`` like ``to_num``, skipping the string conversion if it is already numeric."""
    if isinstance(df.schema[col_name].dataType, NumericType):
        return finite_or_null(column(col_name).cast("double"))
    return to_num(col_name)


def clamp_non_negative(text: ColumnLike) -> Column:
    """Parse with ``to_num`` and clamp negative values to 0. Return null for unparseable values."""
    value = to_num(text)
    return when(value < 0, 0.0).otherwise(value)


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return zeroifnull(F.sum(when(condition, column(value))))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(
        column(denominator) > 0, column(numerator) / column(denominator)
    ).otherwise(0.0)


def round_half_even(value: ColumnLike, decimals: int) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back: 3.125 rounds to 3.12."""
    scale = 10.0**decimals
    return rint(column(value) * scale) / scale


def round_half_up(value: ColumnLike, decimals: int) -> Column:
    """Round like ``round_half_even``, but with ties away from zero. Avoids the per-value decimal of ``F.round``."""
    scale = 10.0**decimals
    scaled = column(value) * scale
    rounded = when(
        F.abs(scaled - rint(scaled)) == 0.5, scaled + signum(scaled) / 2
    ).otherwise(rint(scaled))
    # Small negative values round to -0.0; adding 0.0 normalizes that to 0.0.
    return rounded / scale + 0.0


def percentage(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is 0."""
    return round_half_even(try_divide(column(part), column(total)) * 100, 2)
