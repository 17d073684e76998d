"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stocktake.errors import InputError
from stocktake.operators.headers import standardize_blocks
from stocktake.operators.merge import clean_delivery
from stocktake.plans import maintenance
from stocktake.plans.comparison import run_comparison
from stocktake.plans.dictionary import run_dictionary
from stocktake.plans.gaps import run_gap_filling
from stocktake.plans.kpi import run_kpis
from stocktake.plans.preclean import run_preclean
from stocktake.plans.quality import run_quality
from stocktake.plans.quarantine import quarantine_workbooks
from stocktake.plans.refresh import build_refresh_summary, run_refresh
from stocktake.plans.reports import run_export
from stocktake.plans.sync import run_sync
from stocktake.queries.catalog import all_queries
from stocktake.session import get_session
from stocktake.settings import Settings, Thresholds
from stocktake.sources.files import list_files
from stocktake.sources.published import Table, sink_result_tables
from stocktake.sources.tables import SCHEMAS, read_manifest, read_settings
from stocktake.sources.workbooks import scan_manifest
from stocktake.streaming.alerts import start_stock_alerts
from stocktake.streaming.daily_quality import start_daily_quality
from stocktake.streaming.ingest import read_quarantined_files, start_workbook_ingest
from stocktake.streaming.inventory import start_clean_inventory
from stocktake.streaming.monthly_kpis import start_monthly_kpis
from stocktake.streaming.runner import read_parquet_stream

# Help text for the CLI options, which are derived from each command's keyword-only parameters.
OPTIONS = {
    "raw": "folder of raw workbooks",
    "clean": "folder of pre-cleaned workbooks",
    "folder": "folder of delivered files",
    "manifest": "Parquet or .csv table of src_idx, file, mese_rif",
    "dataset": "the stored dataset",
    "output": "folder in which the results are published",
    "results": "folder in which a refresh has published its results",
    "run_id": "name of this refresh; give it again to resume",
    "month": "the month to replace",
    "interval": "keep running with a batch this often, such as '5 minutes'; default: catch up and stop",
    "name": "one of those that the command 'queries' lists",
    "data": "folder of <table>.parquet, which also supplies the settings",
    "file_format": "parquet, csv or json",
    "table": "folder of a published table",
}
_CLEANED_ROWS_SCHEMA = (
    "code string, stock double, real double, outgoing double, mese_rif string"
)


class Commands:
    """CLI command handlers. Each public method is exposed as a subcommand."""

    def __init__(
        self, spark: SparkSession, settings: Settings, batch_bytes: int | None = None
    ):
        self._spark = spark
        self._settings = settings
        self._batch_bytes = batch_bytes

    def preclean(self, *, raw: str, clean: str, output: str) -> None:
        """Write a pre-cleaned copy of each raw workbook not yet in the clean directory."""
        sink_result_tables(
            {
                "precleaned_files": run_preclean(
                    self._spark, raw, clean, self._settings.synonyms
                )
            },
            output,
        )

    def validate(self, *, folder: str, output: str) -> None:
        """Classify the files in a directory as loadable or unusable."""
        files_df = list_files(self._spark, {"input": folder}).withColumnRenamed(
            "name", "path"
        )
        quarantine_workbooks(files_df, output, self._settings.synonyms)[
            "file_status"
        ].groupBy("status").count().show()

    def quality(self, *, clean: str, manifest: str, output: str) -> None:
        """Load and clean the workbooks in the manifest, then publish the dataset and its quality report."""
        run_quality(
            clean, read_manifest(self._spark, manifest), output, self._settings
        )["qa_summary"].show()

    def kpi(self, *, dataset: str, output: str) -> None:
        """Publish turnover, days inventory outstanding and material classifications."""
        run_kpis(self._spark, dataset, output, self._settings)["headline"].show()

    def dictionary(self, *, dataset: str, output: str) -> None:
        """Publish the data dictionary."""
        run_dictionary(self._spark, dataset, output, self._settings)

    def comparison(self, *, raw: str, clean: str, output: str) -> None:
        """Compare the raw and the pre-cleaned workbooks file by file."""
        run_comparison(self._spark, raw, clean, output)

    def refresh(
        self, *, raw: str, clean: str, manifest: str, output: str, run_id: str
    ) -> None:
        """Run or resume the quality, KPI, dictionary and comparison jobs."""
        run_refresh(
            raw,
            clean,
            read_manifest(self._spark, manifest),
            output,
            run_id,
            self._settings,
        )
        build_refresh_summary(self._spark, output).show(vertical=True)

    def export(self, *, results: str, output: str) -> None:
        """Export the published reports as CSV files with stable names."""
        run_export(self._spark, results, output)

    def sync(self, *, clean: str, manifest: str, dataset: str) -> None:
        """Sync the dataset with modified, added or removed workbooks."""
        changes_df = run_sync(
            clean,
            read_manifest(self._spark, manifest),
            dataset,
            self._settings.synonyms,
        )
        changes_df.groupBy("action").count().show()

    def fill_gaps(self, *, clean: str, manifest: str, output: str) -> None:
        """Impute missing codes and quantities, then publish the dataset and a log of all gaps."""
        run_gap_filling(self._lines(clean, manifest), output)

    def append(self, *, clean: str, manifest: str, dataset: str) -> None:
        """Append months not yet in the dataset from the workbooks in the manifest."""
        maintenance.append_new_months(self._delivery(clean, manifest), dataset)

    def reload(self, *, clean: str, manifest: str, dataset: str, month: str) -> None:
        """Overwrite one month of the dataset from the workbooks in the manifest."""
        maintenance.reload_month(self._delivery(clean, manifest), dataset, month)

    def upsert(self, *, clean: str, manifest: str, dataset: str) -> None:
        """Upsert rows from the workbooks in the manifest into the dataset by key."""
        maintenance.upsert_inventory(self._delivery(clean, manifest), dataset)

    def stream_workbooks(
        self, *, clean: str, manifest: str, output: str, interval: str | None = None
    ) -> None:
        """Ingest the workbooks in the manifest as they arrive, then show any quarantined files."""
        manifest_df = read_manifest(self._spark, manifest)
        start_workbook_ingest(
            clean, manifest_df, output, self._settings.synonyms, interval
        ).awaitTermination()
        read_quarantined_files(self._spark, output).show(truncate=False)

    def stream_inventory(
        self, *, folder: str, output: str, interval: str | None = None
    ) -> None:
        """Update the cleaned dataset from a Parquet stream of raw rows."""
        start_clean_inventory(
            self._arriving_lines(folder), output, interval
        ).awaitTermination()

    def stream_quality(
        self, *, folder: str, output: str, interval: str | None = None
    ) -> None:
        """Update quality metrics per entry date from a Parquet stream of raw rows."""
        start_daily_quality(
            self._arriving_lines(folder), output, interval
        ).awaitTermination()

    def stream_kpis(
        self, *, folder: str, output: str, interval: str | None = None
    ) -> None:
        """Update the monthly KPIs from a Parquet stream of raw rows."""
        start_monthly_kpis(
            self._arriving_lines(folder), output, self._settings.months, interval
        ).awaitTermination()

    def stream_alerts(
        self, *, folder: str, output: str, interval: str | None = None
    ) -> None:
        """Update stock alerts from a Parquet stream of cleaned rows."""
        stream_df = read_parquet_stream(
            self._spark, folder, _CLEANED_ROWS_SCHEMA, self._batch_bytes
        )
        settings = self._settings
        start_stock_alerts(
            stream_df, output, settings.months, settings.thresholds, interval
        ).awaitTermination()

    def queries(self) -> None:
        """List the predefined queries."""
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")

    def query(
        self,
        *,
        name: str,
        data: str,
        output: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Run a predefined query on a data directory, and publish the result or show its first rows."""
        if name not in all_queries():
            raise InputError(f"There is no query named {name}")
        result_df = all_queries()[name](self._spark, data)
        if output:
            sink_result_tables({name: result_df}, output, formats={name: file_format})
        else:
            result_df.show(truncate=40)

    def show(self, *, table: str) -> None:
        """Show the first rows of a published table."""
        Table(self._spark, table).read().show(truncate=40)

    def superseded(self, *, table: str) -> None:
        """List the directories that a published table no longer needs."""
        for folder in Table(self._spark, table).superseded():
            print(folder)

    def _lines(self, clean_dir: str, manifest_path: str) -> DataFrame:
        return standardize_blocks(
            scan_manifest(read_manifest(self._spark, manifest_path), clean_dir),
            self._settings.synonyms,
        )

    def _delivery(self, clean_dir: str, manifest_path: str) -> DataFrame:
        return clean_delivery(self._lines(clean_dir, manifest_path))

    def _arriving_lines(self, input_dir: str) -> DataFrame:
        return read_parquet_stream(
            self._spark, input_dir, SCHEMAS["stock_lines"], self._batch_bytes
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocktake").setLevel(logging.INFO)
    spark = get_session()
    try:
        settings = read_settings(spark, args.settings) if args.settings else Settings()
        thresholds = Thresholds(
            **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
        )
        commands = Commands(
            spark, replace(settings, thresholds=thresholds), args.batch_bytes
        )
        args.command(
            commands,
            **{
                param.name: getattr(args, param.name)
                for param in _get_keyword_only_params(args.command)
            },
        )
    except (InputError, AnalysisException) as error:
        print(f"stocktake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stocktake",
        description="Warehouse inventory ETL, data quality and KPIs on Spark.",
    )
    parser.add_argument(
        "--settings",
        help="data folder with report_months, header_synonyms and column_catalogue",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="most input that a stream of rows takes in one batch",
    )
    for field in fields(Thresholds):
        parser.add_argument(
            _to_cli_flag(field.name),
            type=float,
            default=field.default,
            help="class bound (%(default)s)",
        )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(command=method)
        for param in _get_keyword_only_params(method):
            option_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                _to_cli_flag(param.name), help=OPTIONS[param.name], **option_kwargs
            )
    return parser


def _get_keyword_only_params(method: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(method).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
