"""Pipeline that turns raw documents into training shards.

The data directory contains ``documents`` (doc_id, text, lang, source, ...) and ``benchmark`` (item_id, text). Each
stage consumes the output of the previous one, and all but the last preserve their input columns. Every stage
accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.llm.decontamination import drop_contaminated
from stocktake.llm.expressions import word_count
from stocktake.llm.jaccard_join import deduplicate_by_similarity
from stocktake.llm.language_id import fit_language_model, filter_by_language
from stocktake.llm.mixing import mix_sources
from stocktake.llm.queries import NUM_SHARDS
from stocktake.llm.sharding import assign_shards
from stocktake.session import get_session
from stocktake.sources.scratch import materialize
from stocktake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus labels and drop documents that match no known language.

    Documents whose text is null or has no letters are also dropped. Unlabeled documents can still pass the filter.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id per group. Rows with a null id are kept."""
    return deduplicate_by_similarity(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; those with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources to the default mixture weights, by word count. Repeated rows keep their id."""
    return mix_sources(docs, word_count(col("text")), copy_col=None)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` based on its id and a unique ``slot`` within it, overwriting any existing values."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharded_df = run(get_session(), args.data).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
