"""Jobs that quarantine invalid input, so that it neither fails a load nor is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktake.operators.deliveries import validate_workbooks
from stocktake.operators.rules import validate_lines
from stocktake.settings import HEADER_SYNONYMS, REPORT_MONTHS, Months, Synonyms
from stocktake.sources.published import sink_result_tables
from stocktake.sources.scratch import materialize


def quarantine_workbooks(
    files: DataFrame, output_dir: str, synonyms: Synonyms = HEADER_SYNONYMS
) -> dict[str, DataFrame]:
    """Publish each file's validation result as ``file_status``, and invalid workbooks as ``quarantined_files``."""
    published = sink_result_tables(
        {"file_status": validate_workbooks(files, synonyms)}, output_dir
    )
    invalid_files = published["file_status"].filter(
        ~col("status").isin("ok", "ignored")
    )
    return published | sink_result_tables(
        {"quarantined_files": invalid_files}, output_dir
    )


def quarantine_lines(
    df: DataFrame, output_dir: str, months: Months = REPORT_MONTHS
) -> dict[str, DataFrame]:
    """Publish each distinct row either in ``accepted_lines`` or, with its rule violations, in ``quarantined_lines``."""
    validated = materialize(validate_lines(df, months), "screened-lines")
    is_valid = col("broken") == ""
    tables = {
        "accepted_lines": validated.filter(is_valid).drop("broken"),
        "quarantined_lines": validated.filter(~is_valid),
    }
    return sink_result_tables(tables, output_dir)
