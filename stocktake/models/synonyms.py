"""Suggest header synonyms by mapping unrecognised headers to canonical columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stocktake.concurrency import run_concurrently
from stocktake.functions.text import fold, words
from stocktake.models import naive_bayes
from stocktake.models.holdout import Evaluation
from stocktake.operators.audit import BALANCE_TOLERANCE
from stocktake.operators.headers import EXACT
from stocktake.operators.sheets import (
    filter_header_cells,
    build_sheet_headers,
    sheet_rows,
)
from stocktake.settings import HEADER_SYNONYMS, Synonyms
from stocktake.sources.scratch import materialize

# Label for columns outside the canonical schema, such as notes or prices.
OTHER_LABEL = "other"
# Minimum fraction of a column's cells that must have a feature for it to apply to the column.
_FEATURE_SHARE_THRESHOLD = 0.5
# Metrics come from a separate model trained with one fold of the sheets held out.
_NUM_FOLDS = 5

_COLUMN_KEYS = ["sheet_id", "col_idx"]


def suggest_synonyms(
    sheets: DataFrame,
    cells: DataFrame,
    synonyms: Synonyms = HEADER_SYNONYMS,
    min_share: float = 0.5,
) -> Evaluation:
    """Propose a target for each header not in ``synonyms`` if more than ``min_share`` of its columns vote for it.

    Exactly matched columns are the training examples for the targets, and the unmatched columns of fully matched
    sheets are those for ``OTHER_LABEL``. ``gaps_filled`` counts the sheets where the proposed target is currently
    unmapped, and ``corrections`` those where an inexact match maps a different column to it.

    Metrics are computed on held-out sheets with their header tokens removed, to simulate unknown headers.
    """
    column_features = _label_columns(sheets, cells, synonyms).join(
        _extract_column_features(cells), _COLUMN_KEYS
    )
    header_tokens = transform(
        words("candidate"), lambda word: concat(lit("header:"), word)
    )
    columns = materialize(
        column_features.withColumn("tokens", concat("traits", header_tokens)), "columns"
    )
    labelled = columns.filter(isnotnull("label"))
    unlabelled = columns.filter(isnull("label"))
    is_test = pmod(xxhash64("sheet_id"), lit(_NUM_FOLDS)) == 0
    models = run_concurrently(
        columns.sparkSession,
        {
            "full": lambda: naive_bayes.train(labelled),
            "trial": lambda: naive_bayes.train(labelled.filter(~is_test)),
        },
    )

    test_df = labelled.filter(is_test).withColumns(
        {"tokens": col("traits"), "truth": col("label")}
    )
    scores = naive_bayes.classify(
        models["trial"], test_df, [*_COLUMN_KEYS, "truth"]
    ).agg(
        count("*").alias("columns"),
        avg((col("guess") == col("truth")).cast("double")).alias("accuracy"),
    )
    predictions = naive_bayes.classify(models["full"], unlabelled, _COLUMN_KEYS).join(
        unlabelled, _COLUMN_KEYS
    )
    return Evaluation(_build_proposals(predictions, synonyms, min_share), scores)


def _label_columns(
    sheets: DataFrame, cells: DataFrame, synonyms: Synonyms
) -> DataFrame:
    """Return each column that has a header, with its sheet's ``matches`` and a ``label`` (null if ambiguous)."""
    columns = build_sheet_headers(sheets, filter_header_cells(cells), synonyms).select(
        "sheet_id", "matches", inline("header")
    )
    column_matches = F.filter(
        "matches", lambda match: match["col_idx"] == col("col_idx")
    )
    exact_target = get(
        F.filter(column_matches, lambda match: match["match_kind"] == EXACT), 0
    )["target"]
    is_fully_matched = size(array_distinct(array_compact("matches.col_idx"))) == size(
        "matches"
    )
    label = coalesce(
        exact_target, when(is_fully_matched & (size(column_matches) == 0), OTHER_LABEL)
    )
    return columns.select(
        *_COLUMN_KEYS, fold("value").alias("candidate"), label.alias("label"), "matches"
    )


def _extract_column_features(cells: DataFrame) -> DataFrame:
    """Return the features shared by most of a column's cells as ``traits``. Only a few dozen features exist."""
    # Row numbers and barcodes would otherwise be misclassified as quantities.
    is_serial = (col("value") == col("row_idx").cast("string")) | col("value").rlike(
        r"\A[0-9]{10,}\z"
    )
    rows = sheet_rows(
        cells.withColumn("kind", when(is_serial, "serial").otherwise(col("kind")))
    )
    rows = rows.withColumn(
        "numbers", F.filter("cells", lambda cell: cell["kind"] == "number")
    )
    rows = rows.withColumn(
        "amounts", transform("numbers.value", lambda value: value.try_cast("double"))
    )
    cells_with_context = rows.select(
        "sheet_id",
        col("numbers.col_idx").alias("number_columns"),
        "amounts",
        inline("cells"),
    )
    feature_counts = (
        cells_with_context.select(
            *_COLUMN_KEYS, explode(_extract_cell_features()).alias("trait")
        )
        .groupBy(*_COLUMN_KEYS, "trait")
        .count()
    )
    column_stats = feature_counts.groupBy(*_COLUMN_KEYS).agg(
        collect_list(struct("trait", "count")).alias("tally"),
        F.sum(when(col("trait").startswith("kind:"), col("count"))).alias("filled"),
    )
    frequent_features = F.filter(
        "tally",
        lambda entry: entry["count"] >= col("filled") * _FEATURE_SHARE_THRESHOLD,
    )
    return column_stats.select(
        *_COLUMN_KEYS, frequent_features["trait"].alias("traits")
    )


def _extract_cell_features() -> Column:
    """Build a cell's feature tokens. Numeric cells use row context, since the three measures have similar values.

    ``role`` is the cell's position among three adjacent numbers where the first is the sum of the other two.
    """
    value = col("value")
    number_idx = (array_position("number_columns", col("col_idx")) - 1).cast("int")

    def match_balance_role(role: int) -> Column:
        first, second, third = (
            get("amounts", number_idx + (offset - role)) for offset in range(3)
        )
        return when(F.abs(first - second - third) <= BALANCE_TOLERANCE, role)

    def build_feature_tokens(**features: Column) -> Column:
        return array(
            *(concat_ws(":", lit(name), feature) for name, feature in features.items())
        )

    numeric_features = build_feature_tokens(
        kind=col("kind"),
        place=least(number_idx, lit(3)),
        role=coalesce(*map(match_balance_role, range(3))),
        largest=get("amounts", number_idx) == array_max("amounts"),
    )
    char_class_flags = array(
        *(value.rlike(pattern) for pattern in (r"\p{L}", "[0-9]", r"\S\s+\S"))
    )
    text_features = build_feature_tokens(
        kind=col("kind"),
        shape=char_class_flags.cast("string"),
        length=least(floor(log2(length(value) + 1)), lit(5)),
    )
    return when(col("kind") == "number", numeric_features).otherwise(text_features)


def _build_proposals(
    predictions: DataFrame, synonyms: Synonyms, min_share: float
) -> DataFrame:
    """Aggregate votes by header. Per sheet and target, the top-scoring column votes unless an exact match exists."""
    current_match = get(
        F.filter("matches", lambda match: match["target"] == col("guess")), 0
    )
    # Window partitions are small: bounded by one sheet's columns here, and by the number of targets below.
    rank = row_number().over(
        Window.partitionBy("sheet_id", "guess").orderBy(desc("score"), "col_idx")
    )
    column_votes = predictions.withColumns(
        {
            "target": when(
                (current_match["match_kind"] != EXACT) & (rank == 1), col("guess")
            ),
            "fed_by": current_match["col_idx"],
        }
    )
    vote_counts = column_votes.groupBy("candidate", "target").agg(
        count("*").alias("n_columns"),
        count_if(isnull("fed_by")).alias("gaps_filled"),
        count_if(col("fed_by") != col("col_idx")).alias("corrections"),
    )
    proposals = vote_counts.withColumn(
        "confidence",
        col("n_columns") / F.sum("n_columns").over(Window.partitionBy("candidate")),
    )
    is_new = ~col("candidate").isin(
        "", *(name for names in synonyms.values() for name in names)
    )
    return proposals.filter(
        is_new & isnotnull("target") & (col("confidence") > min_share)
    )
