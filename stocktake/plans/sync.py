"""Sync job: incrementally load corrected, added and withdrawn workbooks without re-parsing unchanged ones.

Parsed workbooks are cached alongside the dataset with their file digests. The cache retains the rows dropped by
deduplication, so they can be restored if the row that took precedence is removed. Duplicates never span months,
so only the months affected by changed entries are cleaned and rewritten.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    struct,
    when,
)

from stocktake.operators.cleaning import clean_inventory
from stocktake.operators.headers import standardize_blocks
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.files import file_uri, with_digests
from stocktake.sources.published import Table, month_label
from stocktake.sources.scratch import materialize
from stocktake.sources.sheet import summarize_files
from stocktake.sources.workbooks import scan_manifest, add_period_columns

ADDED = "added"
REPLACED = "replaced"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"
_ENTRY = ("digest", "src_idx", "mese_rif")


def run_sync(
    input_dir: str,
    manifest: DataFrame,
    dataset_path: str,
    synonyms: Synonyms = HEADER_SYNONYMS,
) -> DataFrame:
    """Update the dataset to match a full load of the manifest, and return each ``file`` with its ``action``.

    If only an entry's month or position changes, it is reported as ``unchanged`` and its rows are updated to match.
    Raises ``UnusableFilesError`` before writing anything if a file in the manifest is missing or unreadable.
    """
    spark = manifest.sparkSession
    dataset = Table(spark, dataset_path)
    workbook_cache = Table(spark, f"{dataset_path}/decoded_workbooks")
    last_sync = workbook_cache.current()
    entries_df = materialize(
        with_digests(
            manifest.withColumn("uri", file_uri(spark, input_dir, "file"))
        ).select("file", *_ENTRY),
        "digests",
    )
    changes_df = materialize(
        _diff_manifests(
            (
                summarize_files(workbook_cache.read())
                if last_sync
                else entries_df.limit(0)
            ),
            entries_df,
        ),
        "changes",
    )
    action = col("action")
    blocks_df = scan_manifest(
        changes_df.filter(action.isin(ADDED, REPLACED)).select("file", "new.*"),
        input_dir,
    )

    months = _get_affected_months(changes_df.filter(~col("old").eqNullSafe(col("new"))))
    if last_sync:
        unchanged_df = changes_df.filter(action == UNCHANGED).select(
            "file", "new.src_idx", "new.mese_rif"
        )
        cached_df = workbook_cache.read(months).drop("src_idx", "mese_rif")
        blocks_df = blocks_df.unionByName(
            add_period_columns(cached_df, unchanged_df, skip_unlisted=True)
        )

    # The dataset is stale after a failure between the two writes, a write by another job or a change of synonyms.
    in_sync = last_sync is not None and dataset.has_stamp(
        _compute_dataset_stamp(last_sync.stamp, synonyms)
    )
    if months or not in_sync:
        stamp = workbook_cache.write_months(
            blocks_df, keep_others=True, stamp=uuid.uuid4().hex, emptied=months
        ).stamp
        inventory_df = clean_inventory(
            standardize_blocks(
                workbook_cache.read(months if in_sync else None), synonyms
            )
        )
        dataset.write_months(
            inventory_df,
            keep_others=in_sync,
            stamp=_compute_dataset_stamp(stamp, synonyms),
            emptied=months,
        )
    return changes_df.select("file", "action")


def _diff_manifests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``file, old, new, action``, comparing each file's previously loaded entry with its current one."""
    join_inputs = (
        df.select("file", struct(*_ENTRY).alias(name))
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    action = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), WITHDRAWN)
        .when(col("old.digest") == col("new.digest"), UNCHANGED)
        .otherwise(REPLACED)
    )
    return DataFrame.join(*join_inputs, "file", "full").withColumn("action", action)


def _get_affected_months(changes_df: DataFrame) -> list[str]:
    entries_df = changes_df.select(
        explode(array_compact(array("old", "new"))).alias("entry")
    )
    return [
        label
        for (label,) in entries_df.select(month_label(col("entry.mese_rif")))
        .distinct()
        .collect()
    ]


def _compute_dataset_stamp(cache_stamp: str, synonyms: Synonyms) -> str:
    sorted_synonyms = sorted(
        (target, list(names)) for target, names in synonyms.items()
    )
    return uuid.uuid5(uuid.UUID(cache_stamp), repr(sorted_synonyms)).hex
