"""Predefined queries over a data directory with the tables ``documents, benchmark, embeddings`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from stocktake.llm.decontamination import flag_contaminated
from stocktake.llm.expressions import word_count
from stocktake.llm.jaccard_join import find_similar_groups
from stocktake.llm.language_id import fit_language_model, identify_languages
from stocktake.llm.main_text import extract_main_text
from stocktake.llm.mixing import plan_mix
from stocktake.llm.neighbours import build_index, search
from stocktake.llm.secret_scan import PATTERNS, scan_secrets
from stocktake.llm.sharding import assign_shards, shard_for_key
from stocktake.sources.scratch import materialize
from stocktake.sources.tables import read_table

NUM_SHARDS = 24


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")), calibrate=False)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, and its shard after one more shard is added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + 8).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, using 5-word shingles and a Jaccard index of at least 0.75."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest of the pattern matches, plus all spans."""
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it holds benchmark items, verbatim or with other parameters, and which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    item_ids = array_join(col("item_ids").cast("array<string>"), ",")
    return flagged_df.select(
        "doc_id",
        "contaminated",
        item_ids.alias("items"),
        "matched_tokens",
        "changed_slots",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size")), "sizes"
    )
    return plan_mix(doc_sizes, "size").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
    )
