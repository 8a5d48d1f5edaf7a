"""Language identification: classify each text as the language whose PPM model encodes it in the fewest bits.

Training counts byte n-grams per language over a bounded sample of labelled rows. The immutable context trees are
broadcast, and scoring is a column expression that reads each text in full and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    log2,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starmart.llm.arrays import RaggedArray, factorize
from starmart.llm.ppm import MAX_ORDER, ContextTree, byte_ngrams
from starmart.llm.tasks import iter_chunks, map_batches, materialise, prepare_session

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

# Sampling granularity: the number of hash buckets per halving of the expected sample size.
_SAMPLE_BUCKETS_PER_HALVING = 16


@dataclass(frozen=True)
class LanguageModels:
    """One context tree of depth ``order`` per language, with ``languages`` in sorted order."""

    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    order: int

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return exact code lengths in bits by text (rows) and language (columns), scoring each distinct n-gram once."""
        ngrams, codes = factorize(byte_ngrams(texts, self.order))
        sort_order = np.argsort(ngrams)
        bits = np.zeros((len(texts), len(self.trees)))
        ngram_bits = np.empty(len(ngrams))
        non_empty = texts.sizes > 0
        codes = codes.astype(np.intp)
        for lang_index, tree in enumerate(self.trees):
            ngram_bits[sort_order] = tree.code_lengths(ngrams[sort_order])
            bits[non_empty, lang_index] = np.add.reduceat(
                ngram_bits[codes], texts.offsets[:-1][non_empty]
            )
        return bits


def train_language_models(
    labelled: DataFrame, order: int = 3, max_bytes: int = 16 << 20
) -> LanguageModels:
    """Train one model per language from ``text`` and ``lang``, ignoring other columns and rows missing either.

    The ``max_bytes`` training budget is split evenly across languages, and whole texts are sampled by hash. A language
    always keeps its first sampled text, even if that exceeds its share. The budget bounds model size, since a model
    has at most one node per byte and level. Texts are deduplicated. With no labelled text, the result has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches):
            for language in chunk["lang"].unique():
                texts = RaggedArray.of_bytes(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                ngrams, counts = np.unique(
                    byte_ngrams(texts, order), return_counts=True
                )
                yield [pa.repeat(language, len(ngrams)), ngrams.view(np.int64), counts]

    rows = labelled.select(
        col("lang").cast("string").alias("lang"),
        col("text").cast("string").alias("text"),
    )
    sample = _sample_training_texts(
        rows.filter(col("lang").isNotNull() & (col("text") != "")), max_bytes
    )
    partial_counts = map_batches(sample, count_ngrams, "lang string, gram long, n long")
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    tables = (totals.filter(pc.field("lang") == language) for language in languages)
    ngram_counts = (
        (table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())
        for table in tables
    )
    return LanguageModels(
        languages,
        tuple(ContextTree.of_counts(*arrays, order) for arrays in ngram_counts),
        order,
    )


def _sample_training_texts(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Hash texts into log-scale buckets (``step``) and keep each language's lowest buckets that fit its budget."""
    uniform_hash = (shiftrightunsigned(xxhash64("text"), 11) + 1) / 2.0**53
    bucketed = rows.withColumn(
        "step", floor(log2(uniform_hash) * _SAMPLE_BUCKETS_PER_HALVING)
    )
    bucket_sizes = materialise(
        bucketed.groupBy("lang", "step").agg(F.sum(octet_length("text")).alias("bytes"))
    )
    lang_budget = max_bytes / max(bucket_sizes.select("lang").distinct().count(), 1)
    window = Window.partitionBy("lang").orderBy("step")
    fits_budget = (F.sum("bytes").over(window) <= lang_budget) | (
        row_number().over(window) == 1
    )
    # Materialise so Spark knows the table's size and broadcasts it instead of shuffling the texts.
    cutoffs = materialise(
        bucket_sizes.withColumn("fits", fits_budget)
        .filter("fits")
        .groupBy("lang")
        .agg(F.max("step").alias("last"))
    )
    return (
        bucketed.join(cutoffs, "lang")
        .filter(col("step") <= col("last"))
        .select("lang", "text")
        .distinct()
    )


def predict_language(
    spark: SparkSession, models: LanguageModels, text: Column
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (its posterior under a uniform prior) and ``bits_per_byte``.

    Text that is null or contains no letters gets ``und``, a score of 0 and a null code length, as does all text if
    ``models`` has no languages. Ties go to the first language in sort order.
    """
    prepare_session(spark)
    broadcast_models = spark.sparkContext.broadcast(models)

    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict(broadcast_models.value, chunk["text"]) for chunk in chunks]
        )

    return arrow_udf(predict, PREDICTION_SCHEMA)(text.cast("string"))


def _predict(models: LanguageModels, column: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(column)
    has_letter = (
        pc.match_substring_regex(column, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_classifiable = has_letter & bool(models.languages)
    bits = models.code_lengths(texts) if models.languages else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    return pa.StructArray.from_arrays(
        [
            pa.array([UNDETERMINED, *models.languages]).take(
                is_classifiable * (bits.argmin(axis=1) + 1)
            ),
            is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits / np.maximum(texts.sizes, 1), mask=~is_classifiable),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for each row, based only on its full text.

    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    prediction = predict_language(docs.sparkSession, models, col("text"))
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows of ``docs`` that are confidently classified as a known language, preserving all columns.

    A row is dropped if its text is null or contains no letters, or if its predicted language scores below
    ``min_score`` or needs more than ``max_bits_per_byte`` (by default, the size of the uncompressed text). If
    ``models`` has no languages, the thresholds cannot be applied and every text containing a letter is kept.
    """
    if not models.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, models, col("text"))
    return docs.filter(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )
