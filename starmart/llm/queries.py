"""Queries that run each operator with its production settings on a full table from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha1

from starmart.llm.chat import rotate_perspectives
from starmart.llm.language_id import identify_languages, train_language_models
from starmart.llm.line_dedup import deduplicate_lines
from starmart.llm.mixing import MixConfig, compute_mixture
from starmart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.tasks import CHUNK_BYTES
from starmart.llm.token_counts import prefix_token_counts, total_tokens
from starmart.llm.token_shards import read_token_shards, write_token_shards
from starmart.llm.tokens import tokenizer_path
from starmart.llm.warc import get_header_field, parse_page_id, build_response_records
from starmart.llm.web_archive import read_archive, write_archive
from starmart.session import work_folder
from starmart.storage.files import HadoopFileSystem

_ROW_GROUP_BYTES = 128 << 20

TRAINING_MIX = MixConfig(weights=(3, 1, 2), total_epochs=1.5, max_epochs=2)
SHARD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# DuckDB SQL equivalent of archived_pages.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT page_id, payload, strlen(payload) AS payload_bytes,
           CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``. A single small file, which Spark cannot split, is repartitioned across cores."""
    path = f"{source_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and 2 * CHUNK_BYTES
        <= (size := HadoopFileSystem(spark, path).size(path))
        <= _ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(size // CHUNK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return df


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the words that the training mixture samples from each document.

    Source weights cycle through 3, 1, 2. The total budget is 1.5 epochs of the corpus, capped at 2 epochs per source.
    """
    return compute_mixture(read_table(spark, source_dir, "documents"), TRAINING_MIX)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also occur in an earlier, overlapping document."""
    return deduplicate_lines(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% Jaccard similarity on 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token shards and return a summary of the stored tokens for each document."""
    return store_and_list_tokens(
        read_table(spark, source_dir, "documents"), work_folder(spark)
    )


def store_and_list_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write ``docs`` as token shards to ``output_dir``, then read back each document's offset, length and checksum."""
    write_token_shards(
        docs, output_dir, tokenizer_path(SHARD_TOKENIZER), END_OF_DOCUMENT
    )
    stored_tokens = read_token_shards(docs.sparkSession, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts and rule results. ``base_failed`` flags very short or very repetitive documents."""
    quality_results = apply_quality_rules(read_table(spark, source_dir, "documents"))
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return quality_results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each conversation from every participant's perspective, with token ids and loss masks."""
    return rotate_perspectives(
        read_table(spark, source_dir, "conversations"), tokenizer_path(BYTE_TOKENIZER)
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    token_counts = prefix_token_counts(
        read_table(spark, source_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    n_tokens = total_tokens(col("prefix_tokens"))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training to measure accuracy."""
    docs = read_table(spark, source_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive, then read it back and summarise each record."""
    archive_dir = work_folder(spark)
    write_archive(
        build_response_records(read_table(spark, source_dir, "pages")), archive_dir
    )
    header = col("deduplicated_header")
    return read_archive(spark, archive_dir).select(
        parse_page_id(get_header_field(header, "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        get_header_field(header, "WARC-Type").alias("record_type"),
        parse_page_id(get_header_field(header, "WARC-Refers-To")).alias("refers_to"),
    )
