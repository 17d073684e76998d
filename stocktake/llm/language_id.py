"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts have in
common; it is normalised to 1 for identical texts (Ionescu, Popescu and Cahill, 2016). The Nystroem approximation
expresses each language's one-vs-rest function in terms of kernel values against a small set of landmark texts.
Training then reduces to summing small matrices, and scoring to one matrix multiplication per batch of texts.

Texts are lowercased and never truncated. ASCII digits, punctuation and whitespace act only as word separators.
N-grams are hashed into ``NGRAM_BUCKETS`` buckets, which bounds model size and per-text memory in a multiplication.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    isnotnull,
    pandas_udf,
)

from stocktake.functions.columns import column, typed_literal
from stocktake.llm.expressions import hash_to_uniform
from stocktake.llm.frames import pack_rows, unpack_rows, limit_arrow_batch_size
from stocktake.llm.hashing import sorted_distinct
from stocktake.operators.ranking import get_top_k_rows
from stocktake.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_BUCKETS = 1 << 18

_TEXTS_PER_MATMUL = 64
_NGRAMS_PER_MATMUL = 1 << 11
# Each training task sends one landmarks x landmarks matrix to the driver.
_MAX_TRAINING_TASKS = 32
# Text that mixes known languages scores low for each, but the landmarks cover at least this fraction of its n-grams.
_KNOWN_SHARE_THRESHOLD = 0.85


@dataclass(frozen=True)
class NgramMatrix:
    """A matrix with one row per n-gram in the landmark vocabulary."""

    longest: int
    row_of_slot: np.ndarray
    values: np.ndarray

    def times(self, texts: Sequence[str]) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by this matrix."""
        return self.measure(texts)[0]

    def measure(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the product from ``times`` along with each text's total and in-vocabulary n-gram counts."""
        product = np.zeros((len(texts), self.values.shape[1]))
        ngram_counts, known_counts = np.zeros((2, len(texts)))
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            batch = slice(start, start + _TEXTS_PER_MATMUL)
            ngram_sets = [
                get_ngram_buckets(text, self.longest) for text in texts[batch]
            ]
            product[batch], ngram_counts[batch], known_counts[batch] = (
                self._measure_batch(ngram_sets)
            )
        return product, ngram_counts, known_counts

    def _measure_batch(
        self, ngram_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Out-of-vocabulary n-grams map to the last column.
        presence = np.zeros((len(ngram_sets), len(self.values) + 1), bool)
        for row, ngrams in zip(presence, ngram_sets):
            row[self.row_of_slot[ngrams]] = True
        ngram_counts = np.array([len(ngrams) for ngrams in ngram_sets])
        known_counts = np.array([np.count_nonzero(row[:-1]) for row in presence])
        return (
            _chunked_matmul(presence[:, :-1], self.values)
            / np.sqrt(ngram_counts)[:, None],
            ngram_counts,
            known_counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: NgramMatrix | None
    """Landmark presence vectors multiplied by the regression coefficients, with one column per language."""
    bars: np.ndarray | None = None
    """Minimum expected score for text in a known language, indexed by ``_length_band``."""


def get_ngram_buckets(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the distinct hash buckets of a text's n-grams, for n from 1 to ``max_ngram_length``."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    keep_mask = np.append(True, is_word_char[1:] | is_word_char[:-1])
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))[keep_mask]
    state = np.zeros(len(code_points), np.uint32)
    ngram_hashes = []
    for offset in range(min(max_ngram_length, len(code_points))):
        state = (state[: len(code_points) - offset] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        state ^= state >> 14
        ngram_hashes.append(state)
    return sorted_distinct(np.concatenate(ngram_hashes) & np.uint32(NGRAM_BUCKETS - 1))


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_ngram_length: int = 4,
    landmarks: int = 256,
    ridge: float = 0.03,
    sample_rows: int = 16_000,
    calibrate: bool = True,
) -> LanguageModel:
    """Fit a model on the distinct labelled texts that contain at least one letter.

    Up to roughly ``sample_rows`` rows are sampled by text hash. The sample and the ``landmarks`` are allocated
    equally across languages. If no rows qualify, the returned model has no languages.

    ``calibrate`` adds a pass to compute the score thresholds ``filter_by_language`` uses to reject unknown languages.
    """
    limit_arrow_batch_size(docs)
    labelled = docs.select(
        column(text_col).alias("text"), column(label_col).cast("string").alias("label")
    )
    labelled = labelled.where(isnotnull("label") & _has_letter(col("text")))
    label_counts = dict(
        labelled.groupBy("label").agg(approx_count_distinct("text")).take(landmarks + 1)
    )
    if len(label_counts) > landmarks:
        raise ValueError(f"More than {landmarks} languages need more landmarks")
    if not label_counts:
        return LanguageModel((), None)

    languages = tuple(sorted(label_counts))
    fractions = typed_literal(
        {
            lang: sample_rows / len(label_counts) / count
            for lang, count in label_counts.items()
        },
        "map<string, double>",
    )
    sample_key = hash_to_uniform(col("text"))
    num_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS
    )
    sample = materialize(
        labelled.where(sample_key < fractions[col("label")])
        .distinct()
        .repartition(num_partitions),
        "labelled-sample",
    )

    landmark_docs = get_top_k_rows(
        sample, [sample_key, "text"], landmarks // len(languages), ["label"]
    )
    presence = _build_landmark_matrix(landmark_docs, max_ngram_length)
    scale = 1 / np.sqrt(presence.values.sum(axis=0))
    landmark_kernel = _chunked_matmul(presence.values.T, presence.values) * np.outer(
        scale, scale
    )
    gram_matrix, rhs = _build_normal_equations(
        sample.coalesce(num_partitions), presence, scale, languages
    )
    system_matrix = gram_matrix + ridge * landmark_kernel
    coefficients = np.linalg.lstsq(system_matrix, rhs, rcond=1e-12)[0]
    weights = presence.values @ (scale[:, None] * coefficients).astype(np.float32)
    thresholds = (
        _calibrate_score_thresholds(
            *_compute_leave_one_out_scores(
                sample, presence, scale, languages, system_matrix, coefficients
            )
        )
        if calibrate
        else None
    )
    return LanguageModel(
        languages,
        NgramMatrix(max_ngram_length, presence.row_of_slot, weights.astype(np.float64)),
        thresholds,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, where the score is the top regression output clipped to [0, 1].

    Rows are scored independently. Ties resolve to the language that sorts first. Text in an unknown script
    scores near 0. Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if
    the model has no languages.
    """
    scored = _predict_languages(docs, model, text_col)
    return unpack_rows(
        scored, lang_pred=col("prediction.lang_pred"), score=col("prediction.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.1,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose text is in a ``wanted`` language (default: any language in the model).

    Text is rejected as unknown if it scores below ``min_score``, or if it both scores below the model's threshold for
    its length and has many out-of-vocabulary n-grams. A language closely related to a known one may be mistaken for it.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter(column(text_col)))
    is_wanted = col("prediction.lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_known = (col("prediction.score") >= min_score) & col("prediction.familiar")
    return unpack_rows(
        _predict_languages(docs, model, text_col).where(is_wanted & is_known)
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Return packed rows with a ``prediction`` struct column."""
    limit_arrow_batch_size(docs)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.weights and vars(model.weights)
    )
    languages = np.array(model.languages, object)
    thresholds = model.bars

    @pandas_udf("lang_pred string, score double, familiar boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        in_distribution = np.ones(len(texts), bool)
        if len(languages):
            has_letter = np.array(
                [
                    isinstance(text, str) and any(map(str.isalpha, text))
                    for text in texts
                ],
                bool,
            )
            outputs, ngram_counts, known_counts = NgramMatrix(
                **broadcast_weights.value
            ).measure(texts[has_letter].tolist())
            outputs = outputs.round(6)
            labels[has_letter], scores[has_letter] = languages[
                outputs.argmax(axis=1)
            ], outputs.max(axis=1).clip(0, 1)
            if thresholds is not None:
                meets_threshold = (
                    scores[has_letter] >= thresholds[_length_band(ngram_counts)]
                )
                in_distribution[has_letter] = meets_threshold | (
                    known_counts >= _KNOWN_SHARE_THRESHOLD * ngram_counts
                )
        return pd.DataFrame(
            {"lang_pred": labels, "score": scores, "familiar": in_distribution}
        )

    # Wrap the UDF in explode so that a downstream filter on the prediction does not evaluate it twice.
    return pack_rows(docs, prediction=explode(array(predict(column(text_col)))))


def _build_landmark_matrix(
    landmark_docs: DataFrame, max_ngram_length: int
) -> NgramMatrix:
    """Build the landmarks' n-gram presence matrix. Only bucket ids reach the driver, regardless of text length."""

    @pandas_udf("binary")
    def encode_buckets(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: get_ngram_buckets(text, max_ngram_length).tobytes()
        )

    ngram_sets = [
        np.frombuffer(ngrams, np.uint32)
        for (ngrams,) in sorted(landmark_docs.select(encode_buckets("text")).collect())
    ]
    vocabulary = sorted_distinct(np.concatenate(ngram_sets))
    bucket_to_row = np.full(NGRAM_BUCKETS, len(vocabulary), np.intp)
    bucket_to_row[vocabulary] = np.arange(len(vocabulary))
    values = np.zeros((len(vocabulary), len(ngram_sets)), bool)
    for landmark, ngrams in enumerate(ngram_sets):
        values[bucket_to_row[ngrams], landmark] = True
    return NgramMatrix(max_ngram_length, bucket_to_row, values)


def _build_normal_equations(
    sample: DataFrame,
    presence: NgramMatrix,
    scale: np.ndarray,
    languages: Sequence[str],
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds one-hot language labels."""
    broadcast_presence = sample.sparkSession.sparkContext.broadcast(vars(presence))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in batches:
            kernel = (
                NgramMatrix(**broadcast_presence.value).times(batch["text"].to_pylist())
                * scale
            )
            one_hot_labels = [
                [label == lang for lang in languages]
                for label in batch["label"].to_pylist()
            ]
            total += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    total = sum(
        np.frombuffer(partial_sum)
        for (partial_sum,) in sample.mapInArrow(
            aggregate_partition, "total binary"
        ).collect()
    )
    broadcast_presence.destroy()
    return np.hsplit(total.reshape(len(scale), -1), [len(scale)])


def _compute_leave_one_out_scores(
    sample: DataFrame,
    presence: NgramMatrix,
    scale: np.ndarray,
    languages: Sequence[str],
    system_matrix: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return the n-gram count and leave-one-out score of each text in the sample."""
    broadcast_presence = sample.sparkSession.sparkContext.broadcast(vars(presence))
    inverse = np.linalg.pinv(system_matrix, rcond=1e-12, hermitian=True)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product, ngram_counts, _ = NgramMatrix(**broadcast_presence.value).measure(
                batch["text"].to_pylist()
            )
            kernel = product * scale
            one_hot_labels = [
                [label == lang for lang in languages]
                for label in batch["label"].to_pylist()
            ]
            leverage = ((kernel @ inverse) * kernel).sum(axis=1, keepdims=True)
            outputs = (kernel @ coefficients - leverage * one_hot_labels) / np.maximum(
                1 - leverage, 1e-9
            )
            yield pa.record_batch(
                {"size": ngram_counts, "score": outputs.max(axis=1).clip(0, 1)}
            )

    rows = sample.mapInArrow(score_partition, "size double, score double").collect()
    broadcast_presence.destroy()
    return np.reshape(rows, (-1, 2)).T


def _calibrate_score_thresholds(
    ngram_counts: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute each length band's threshold as half the 10th percentile of its held-out scores.

    Empty bands use the nearest band's threshold, scaled down to match the kernel's decay over that length difference.
    """
    bands = _length_band(ngram_counts)
    observed_bands = np.unique(bands)
    thresholds = np.array(
        [np.quantile(scores[bands == band], 0.1) / 2 for band in observed_bands]
    )
    distances = np.abs(np.arange(NGRAM_BUCKETS.bit_length())[:, None] - observed_bands)
    return (
        thresholds[distances.argmin(axis=1)] / np.sqrt(2) ** distances.min(axis=1)
    ).round(6)


def _length_band(ngram_counts: np.ndarray) -> np.ndarray:
    return np.log2(ngram_counts).astype(int)


def _chunked_matmul(presence: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``presence @ values`` in chunks, skipping unused n-grams. Counts are exact in single precision."""
    active_ngrams = np.flatnonzero(presence.any(axis=0))
    dtype = np.result_type(values, np.float32)
    product = np.zeros((len(presence), values.shape[1]))
    for start in range(0, len(active_ngrams), _NGRAMS_PER_MATMUL):
        ngrams = active_ngrams[start : start + _NGRAMS_PER_MATMUL]
        product += presence.take(ngrams, axis=1).astype(dtype) @ values[ngrams].astype(
            dtype
        )
    return product


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
