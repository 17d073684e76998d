"""Helpers for referencing columns and embedding small config values as literals in the query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType

ColumnLike = Column | str


def column(name: ColumnLike) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def typed_literal(value: object, data_type: DataType | str) -> Column:
    """Convert a nested Python value to a single typed literal. Empty lists and dicts keep their type."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, scanning it starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(row_type)))
    )
