"""Column profiles and the data dictionary. The number of scans does not grow with the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from stocktake.functions.columns import column, typed_literal, create_literal_df
from stocktake.functions.numbers import percentage, sum_if, to_num, nan_to_null
from stocktake.functions.order import get_order_columns, row_order_key
from stocktake.operators.ranking import get_top_k_rows
from stocktake.schema import INVENTORY_COLUMNS
from stocktake.settings import (
    COLUMN_CATALOGUE,
    REPORT_MONTHS,
    Catalogue,
    ColumnNote,
    Months,
)

EXAMPLE_COUNT = 5
EXAMPLE_WIDTH = 25
TOP_COUNT = 10
LIST_SEPARATOR = ", "

_TYPE_LABELS = {
    "integer": IntegralType,
    "float": FractionalType,
    "boolean": BooleanType,
    "datetime": (TimestampNTZType, TimestampType, DateType),
}
_NUMERIC_LABELS = ("integer", "float", "boolean")
_VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}


def type_label(data_type: DataType) -> str:
    """Return the data dictionary label for a Spark type, defaulting to ``string``."""
    return next(
        (
            label
            for label, types in _TYPE_LABELS.items()
            if isinstance(data_type, types)
        ),
        "string",
    )


def reorder_columns(
    df: DataFrame, preferred: Sequence[str] = INVENTORY_COLUMNS
) -> DataFrame:
    """Put the ``preferred`` columns first; the others keep their order."""
    rank = {name: index for index, name in enumerate(preferred)}
    return df.select(
        *map(column, sorted(df.columns, key=lambda name: rank.get(name, len(rank))))
    )


def get_data_columns(df: DataFrame) -> list[str]:
    """Return the columns to profile in data dictionary order, excluding the row order columns."""
    return [
        name
        for name in reorder_columns(df).columns
        if name not in get_order_columns(df)
    ]


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``position, colonna, tipo, null_n, null_pct, min, max`` per column in one scan. NaN counts as null.

    ``min`` and ``max`` are only computed for numeric and boolean columns.
    """
    labels = [type_label(df.schema[name].dataType) for name in columns]
    values = [nan_to_null(df, name) for name in columns]
    null_double = lit(None).cast("double")
    numbers = [
        value.cast("double") if label in _NUMERIC_LABELS else null_double
        for value, label in zip(values, labels)
    ]
    stat_arrays = {
        "colonna": typed_literal(list(columns), "array<string>"),
        "tipo": typed_literal(labels, "array<string>"),
        "filled": F.array(*map(count, values)),
        "min": F.array(*map(F.min, numbers)),
        "max": F.array(*map(F.max, numbers)),
    }
    totals = df.agg(
        count("*").alias("rows"),
        *(array.alias(name) for name, array in stat_arrays.items()),
    )
    summaries = totals.select("rows", posexplode(arrays_zip(*stat_arrays)))
    null_count = col("rows") - col("col.filled")
    return summaries.select(
        (col("pos") + 1).alias("position"),
        "col.colonna",
        "col.tipo",
        null_count.alias("null_n"),
        percentage(null_count, "rows").alias("null_pct"),
        "col.min",
        "col.max",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct non-null value, with its earliest row order key in ``first``.

    Values are stored in ``text_value``, ``number_value`` or ``time_value`` to avoid casting every number
    to a string. The shuffle key includes the value, so each column is distributed across all tasks.
    """
    cells = df.select(
        row_order_key(df).alias("place"),
        inline(F.array(*(_typed_value_struct(df, name) for name in columns))),
    )
    non_null_cells = cells.dropna("all", subset=list(_VALUE_COLUMN_TYPES))
    return non_null_cells.groupBy("colonna", *_VALUE_COLUMN_TYPES).agg(
        F.min("place").alias("first")
    )


def column_cardinality(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``cardinalita`` from its ``distinct_values``; 0 if it has no non-null values."""
    column_names_df = create_literal_df(
        values.sparkSession, zip(columns), "colonna string"
    )
    return column_names_df.join(
        _count_distinct_values(values), "colonna", "left"
    ).fillna(0)


def get_column_examples(
    values: DataFrame, k: int = EXAMPLE_COUNT, width: int = EXAMPLE_WIDTH
) -> DataFrame:
    """Return each column's first ``k`` ``distinct_values``. Strings are truncated afterwards, so they may repeat."""
    examples = get_top_k_rows(values, ["first", *_VALUE_COLUMN_TYPES], k, ["colonna"])
    truncated = examples.withColumn("text_value", substring("text_value", 1, width))
    return truncated.select("colonna", "position", "first", *_VALUE_COLUMN_TYPES)


def get_top_values(
    df: DataFrame, columns: Sequence[str], k: int = TOP_COUNT
) -> DataFrame:
    """Return each column's ``k`` most frequent uppercased values, with their count and share of non-null values."""
    uppercased = df.select(
        *(upper(column(name).cast("string")).alias(name) for name in columns)
    )
    counts = _value_counts(uppercased).filter(col("value").isNotNull())
    totals = counts.groupBy("colonna").agg(F.sum("conteggio").alias("filled"))
    top_values = get_top_k_rows(
        counts, [desc("conteggio"), "value"], k, ["colonna"]
    ).join(totals, "colonna", "left")
    return top_values.select(
        "colonna",
        "position",
        "value",
        "conteggio",
        (col("conteggio") / col("filled")).alias("share"),
    )


def get_ordered_month_domain(
    df: DataFrame, name: str = "mese_rif", months: Months = REPORT_MONTHS
) -> DataFrame:
    """Return one row listing a column's months in calendar order. Values are uppercased but not trimmed."""
    label = upper(column(name).cast("string")).alias("label")
    distinct_months = df.select(label).filter(col("label").isin(*months)).distinct()
    sorted_months = array_intersect(
        typed_literal(sorted(months, key=months.get), "array<string>"),
        collect_set("label"),
    )
    return distinct_months.agg(
        lit(name).alias("colonna"),
        array_join(sorted_months, LIST_SEPARATOR).alias("valori_ordine"),
    )


def annotate_columns(
    profile: DataFrame, catalogue: Catalogue = COLUMN_CATALOGUE
) -> DataFrame:
    """Add the catalogue notes for each ``colonna`` (empty if missing) and a blank ``note`` for manual entry."""
    notes = typed_literal(
        {name: note._asdict() for name, note in catalogue.items()},
        "map<string, map<string, string>>",
    )
    column_note = try_element_at(notes, "colonna")
    annotations = {
        field: coalesce(column_note[field], lit("")) for field in ColumnNote._fields
    }
    return profile.withColumns({**annotations, "note": lit("")})


def data_dictionary(
    df: DataFrame,
    catalogue: Catalogue = COLUMN_CATALOGUE,
    months: Months = REPORT_MONTHS,
) -> DataFrame:
    """Build the profile, examples and notes for each column in ``get_data_columns(df)``."""
    columns = get_data_columns(df)
    values = distinct_values(df, columns)
    examples = (
        get_column_examples(values)
        .groupBy("colonna")
        .agg(_concat_by_position(_format_example(df, columns)).alias("esempi"))
    )
    stats_dfs = [_count_distinct_values(values), examples]
    if "uom" in columns:
        top_units = get_top_values(df, ["uom"])
        stats_dfs.append(
            top_units.agg(
                lit("uom").alias("colonna"),
                _concat_by_position(col("value")).alias("valori_top10"),
            )
        )
    if "mese_rif" in columns:
        stats_dfs.append(get_ordered_month_domain(df, "mese_rif", months))

    profile = annotate_columns(summarize_columns(df, columns), catalogue)
    for stats_df in stats_dfs:
        profile = profile.join(stats_df, "colonna", "left")
    domains = (
        col(name) if name in profile.columns else lit(None).cast("string").alias(name)
        for name in ("valori_top10", "valori_ordine")
    )
    return profile.fillna({"cardinalita": 0, "esempi": ""}).select(
        *(
            "position",
            "colonna",
            "descrizione",
            "tipo",
            "unita",
            "cardinalita",
            "null_n",
            "null_pct",
        ),
        *("esempi", "regole", "note", "min", "max", *domains),
    )


def profile_text_columns(
    df: DataFrame, columns: Sequence[str] = INVENTORY_COLUMNS
) -> DataFrame:
    """Profile cardinality, nulls, lengths and numeric range of raw text columns, parsing each distinct value once."""
    counts = _value_counts(df.select(*columns)).withColumns(
        {"number": to_num("value"), "length": length("value")}
    )
    null_count = sum_if(isnull("value"), "conteggio")
    profile = counts.groupBy("colonna").agg(
        count("value").alias("cardinalita"),
        null_count.alias("null_n"),
        percentage(null_count, F.sum("conteggio")).alias("null_pct"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        sum_if(isnotnull("number"), "conteggio").alias("numbers"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
    )
    column_names_df = create_literal_df(df.sparkSession, zip(columns), "colonna string")
    return column_names_df.join(profile, "colonna", "left").fillna(
        0, ["cardinalita", "null_n", "numbers"]
    )


def _count_distinct_values(values: DataFrame) -> DataFrame:
    return values.groupBy("colonna").agg(count("first").alias("cardinalita"))


def _value_counts(df: DataFrame) -> DataFrame:
    return (
        df.unpivot([], None, "colonna", "value")
        .groupBy("colonna", "value")
        .agg(count("*").alias("conteggio"))
    )


def _typed_value_struct(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    value = nan_to_null(df, name)
    label = type_label(data_type)
    uses_field = {
        # A double cannot represent every long or decimal exactly, so these are also stored as strings.
        "text_value": label == "string"
        or isinstance(data_type, (LongType, DecimalType)),
        "number_value": label in _NUMERIC_LABELS,
        "time_value": label == "datetime",
    }
    fields = (
        (value if uses_field[field] else lit(None)).cast(dtype).alias(field)
        for field, dtype in _VALUE_COLUMN_TYPES.items()
    )
    return struct(lit(name).alias("colonna"), *fields)


def _format_example(df: DataFrame, columns: Sequence[str]) -> Column:
    """Format an example value as a string according to its source column's type."""
    labels = typed_literal(
        {name: type_label(df.schema[name].dataType) for name in columns},
        "map<string, string>",
    )
    label = labels[col("colonna")]
    number = col("number_value")
    formatted_number = (
        when(label == "integer", number.try_cast("bigint").cast("string"))
        .when(label == "boolean", (number == 1).cast("string"))
        .otherwise(number.cast("string"))
    )
    return substring(
        coalesce("text_value", formatted_number, col("time_value").cast("string")),
        1,
        EXAMPLE_WIDTH,
    )


def _concat_by_position(text: Column) -> Column:
    """Return an aggregate that concatenates a small group's strings in ``position`` order."""
    sorted_entries = sort_array(collect_list(struct("position", text.alias("text"))))
    return array_join(sorted_entries["text"], LIST_SEPARATOR)
