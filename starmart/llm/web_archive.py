"""A content-addressed WARC archive that stores each payload once, keyed by SHA-256, separately from the headers.

An archive is a folder with two Parquet tables. ``payloads`` has ``address`` and ``payload``. ``headers`` has one row
per record, with its raw ``header``, its payload's ``address`` and, for duplicate responses, the ``revisit`` header
that replaces it in a deduplicated WARC. Headers are written last, so their presence marks the archive as complete.

Payloads are deduplicated map-side before the shuffle, and adaptive query execution can split skewed partitions in the
joins on ``address``, so even a payload shared by a third of all pages does not become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from starmart.llm.tasks import materialise
from starmart.llm.warc import get_header_field, serialise_record, build_revisit_header
from starmart.operators.joins import lookup

PAYLOADS_SCHEMA = "address binary, payload binary"
HEADERS_SCHEMA = "page_id long, header binary, address binary, revisit binary"


def address_of(payload: Column) -> Column:
    """Return the content address of a payload: its 32-byte SHA-256 digest."""
    return unhex(sha2(payload, 256))


def write_archive(
    records: DataFrame, folder: str, min_revisit_bytes: int = 1000
) -> None:
    """Write records with ``page_id``, ``header`` and ``payload`` to an archive in a new ``folder``.

    Payloads are deduplicated by content rather than by digest, and the write fails on a hash collision. Among
    responses with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id`` is the
    original and the others become revisits of it.

    Every row is stored, and a null header or payload is treated as empty. Rows tied for the largest id all remain
    responses. A row with a null id is never chosen as the original. Other columns are ignored, and empty input
    produces an empty archive.
    """
    header, payload = (coalesce(col(name), lit(b"")) for name in ("header", "payload"))
    distinct_df = records.select(payload.alias("payload")).distinct()
    address = address_of(payload).alias("address")
    payloads_df = materialise(
        distinct_df.select(address, "payload"), f"{folder}/payloads"
    )
    if not payloads_df.groupBy("address").count().filter(col("count") > 1).isEmpty():
        raise ValueError("Two different payloads have the same digest.")

    is_mergeable = (length(payload) >= min_revisit_bytes) & (
        get_header_field(header, "WARC-Type") == "response"
    )
    headers_df = materialise(
        records.select(
            "page_id", header.alias("header"), address, is_mergeable.alias("mergeable")
        )
    )
    originals_df = (
        headers_df.filter(col("mergeable") & col("page_id").isNotNull())
        .groupBy("address")
        .agg(F.max(struct("page_id", "header")).alias("original"))
    )
    original = col("original")
    is_duplicate = (
        col("mergeable")
        & original.isNotNull()
        & ~col("page_id").eqNullSafe(original["page_id"])
    )
    revisit = when(
        is_duplicate, build_revisit_header(col("header"), original["header"])
    ).alias("revisit")
    joined_df = lookup(headers_df, originals_df, ["address"])
    materialise(
        joined_df.select("page_id", "header", "address", revisit), f"{folder}/headers"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Join headers to their payloads and return one row per stored record.

    ``page_id``, ``header``, ``payload`` and ``record`` match the original byte for byte. ``deduplicated_header`` and
    ``deduplicated_record`` hold the form used in a WARC where duplicates are revisits. Every payload is verified
    against its digest, and a corrupt or missing payload fails the read.
    """
    headers_df = spark.read.schema(HEADERS_SCHEMA).parquet(f"{folder}/headers")
    payloads_df = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    verified_df = payloads_df.filter(address_of(col("payload")) == col("address"))
    payload_error = raise_error(
        concat(lit("This payload is damaged or missing: "), F.hex("address"))
    )
    joined_df = headers_df.join(verified_df, "address", "left").withColumn(
        "payload", coalesce("payload", payload_error)
    )
    record = serialise_record(col("header"), col("payload"))
    return joined_df.select(
        "page_id",
        "header",
        "payload",
        record.alias("record"),
        coalesce("revisit", "header").alias("deduplicated_header"),
        coalesce(serialise_record(col("revisit"), lit(b"")), record).alias(
            "deduplicated_record"
        ),
    )
