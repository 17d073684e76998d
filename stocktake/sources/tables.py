"""Read input and settings tables from a data directory, where each is stored as ``<name>.parquet``."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_distinct

from stocktake.errors import InputError
from stocktake.settings import Catalogue, ColumnNote, Months, Settings, Synonyms
from stocktake.sources.storage import Location, escape_glob

# ``stored_inventory`` is omitted: its schema is inferred to preserve any user-added columns.
SCHEMAS = {
    "stock_lines": (
        "src_idx bigint, row_idx bigint, code string, description string, uom string, "
        "stock string, real string, outgoing string, mese_rif string, entered_at timestamp_ntz"
    ),
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "load_manifest": "src_idx bigint, file string, mese_rif string",
    "sheets": "sheet_id bigint, folder string, file string, mese_rif string",
    "sheet_cells": "sheet_id bigint, row_idx bigint, col_idx bigint, kind string, value string",
    "report_months": "mese_rif string, mese_n bigint",
    "header_synonyms": "candidate string, target string, priority bigint",
    "column_catalogue": "colonna string, descrizione string, unita string, regole string",
}

# Settings are embedded as literals in query plans, so their row count is checked on read.
MAX_SETTINGS_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    return spark.read.load(
        escape_glob(table_path(data_dir, name)), "parquet", SCHEMAS.get(name)
    )


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if it has too few partitions for the cluster; otherwise return it unchanged.

    Use before transformations that cost more per row than a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``src_idx, file, mese_rif`` manifest from Parquet, or from a ``.csv`` file with that header.

    The manifest is validated first, since a duplicate ``src_idx`` would make deduplication non-deterministic.
    """
    if not Location(spark, path).exists():
        raise InputError(f"No manifest at {path}")
    reader = spark.read.schema(SCHEMAS["load_manifest"])
    if path.endswith(".csv"):
        manifest_df = reader.csv(
            escape_glob(path),
            header=True,
            enforceSchema=False,
            escape='"',
            mode="FAILFAST",
        )
    else:
        manifest_df = reader.parquet(escape_glob(path))
    counts_df = manifest_df.agg(
        count("*"), count_distinct("src_idx"), count_distinct("file"), count("mese_rif")
    )
    if len(set(counts_df.first())) > 1:
        raise InputError(
            f"Each entry of {path} needs a month, and a position and a file of its own"
        )
    return manifest_df


def read_months(spark: SparkSession, data_dir: str) -> Months:
    """Read the report calendar from ``data_dir``."""
    rows = _collect_settings_rows(spark, data_dir, "report_months")
    return {
        row.mese_rif: row.mese_n for row in sorted(rows, key=lambda row: row.mese_n)
    }


def read_synonyms(spark: SparkSession, data_dir: str) -> Synonyms:
    """Read the header synonyms from ``data_dir``, in priority order."""
    rows = _collect_settings_rows(spark, data_dir, "header_synonyms")
    synonyms = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.target, row.priority, row.candidate)):
        synonyms[row.target].append(row.candidate)
    return dict(synonyms)


def read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read the column catalogue from ``data_dir``."""
    rows = _collect_settings_rows(spark, data_dir, "column_catalogue")
    return {
        row.colonna: ColumnNote(row.descrizione, row.unita, row.regole) for row in rows
    }


def read_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Read all three settings tables, using the default classification thresholds."""
    return Settings(
        read_months(spark, data_dir),
        read_synonyms(spark, data_dir),
        read_catalogue(spark, data_dir),
    )


def _collect_settings_rows(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    rows = read_table(spark, data_dir, name).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise InputError(
            f"{name} has more than {MAX_SETTINGS_ROWS} rows, too many for a table of settings"
        )
    return rows
