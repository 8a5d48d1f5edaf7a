"""Represent WARC 1.1 records as rows, and read and write standard ``.warc`` files for use with other tools.

A record consists of a ``header`` (the raw bytes of the WARC fields and any HTTP header), a ``payload`` and a blank
line. Headers are decoded as Latin-1, which maps bytes to characters one to one.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    substr,
    substring,
    substring_index,
)

from starmart.llm.tasks import CHUNK_BYTES, resolve_file_system, map_batches

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LATIN_1 = "ISO-8859-1"
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def build_response_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build a response record (``page_id``, ``header``, ``payload``) from each ``page_id``, ``url`` and ``html`` row.

    The payload is the full HTML in UTF-8, or empty if it is null. Whitespace and control characters in a URL are
    replaced with ``%20``, and a missing URL defaults to ``about:blank``. The record id is ``<urn:page:ID>``, with
    ``unknown`` for a null id. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = regexp_replace(
        nullif(col("url").cast("string"), lit("")), r"[\x00-\x20\x7F]", "%20"
    )
    page_id = col("page_id").cast("long")
    http_header = _format_header_block(
        lit("HTTP/1.1 200 OK"),
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": length(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_string(
            "<urn:page:%s>", coalesce(page_id.cast("string"), lit("unknown"))
        ),
        "WARC-Date": fetched_at,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header).cast("long") + length(payload),
    }
    header = concat(_format_header_block(lit("WARC/1.1"), fields), http_header).cast(
        "binary"
    )
    return pages.select(
        page_id.alias("page_id"), header.alias("header"), payload.alias("payload")
    )


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the WARC field ``name``, or null if it is missing or empty."""
    value = regexp_extract(
        _extract_warc_header(header), rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1
    )
    return nullif(value, lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id created by :func:`build_response_records`. Other ids return null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def build_revisit_header(header: Column, original_header: Column) -> Column:
    """Convert a response header into a revisit header that refers to the record with ``original_header``."""
    http_header = substr(
        decode(header, _LATIN_1),
        length(_extract_warc_header(header)) + len(BLANK_LINE) + 1,
    )
    stale_fields_pattern = (
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*"
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": get_header_field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": get_header_field(
            original_header, "WARC-Target-URI"
        ),
        "WARC-Refers-To-Date": get_header_field(original_header, "WARC-Date"),
        "Content-Length": length(http_header),
    }
    return encode(
        concat(
            _format_header_block(
                regexp_replace(_extract_warc_header(header), stale_fields_pattern, ""),
                fields,
            ),
            http_header,
        ),
        _LATIN_1,
    )


def serialise_record(header: Column, payload: Column) -> Column:
    """Concatenate the header, payload and terminating blank line into a complete record."""
    return concat(header, payload, lit(BLANK_LINE.encode()))


def _extract_warc_header(header: Column) -> Column:
    return substring_index(decode(header, _LATIN_1), BLANK_LINE, 1)


def _format_header_block(prefix: Column, fields: dict[str, Column | str]) -> Column:
    """Format a header block as ``prefix``, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", prefix, *lines), lit(BLANK_LINE))


def write_warc_files(
    records: DataFrame, folder: str, column: str = "record", compression: str = "gzip"
) -> None:
    """Write serialised records to a new folder, one WARC file per task. Spark names and commits them as text files."""
    unterminated_record = substring(
        col(column), 1, length(column) - len(BLANK_LINE)
    ).cast("string")
    records.select(unterminated_record).write.text(
        folder, compression=compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``header`` and ``payload`` for every record in the plain or gzipped WARC files at ``path``.

    Files are streamed, one per task. ``page_id`` is null for records from other tools. A corrupt file fails the read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            file_system, file_path = resolve_file_system(uri)
            with io.BufferedReader(
                file_system.open_input_stream(file_path, compression=None)
            ) as stream:
                buffer, buffered_bytes = [], 0
                for record in parse_records(
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2)[:2] == b"\x1f\x8b"
                    else stream
                ):
                    if buffered_bytes > CHUNK_BYTES:
                        yield map(list, zip(*buffer))
                        buffer, buffered_bytes = [], 0
                    buffer.append(record)
                    buffered_bytes += sum(map(len, record))
                if buffer:
                    yield map(list, zip(*buffer))

    files_df = spark.read.format("binaryFile").load(path).select("path")
    records_df = map_batches(
        files_df.repartition(max(files_df.count(), 1)),
        read_partition,
        "header binary, payload binary",
    )
    return records_df.select(
        parse_page_id(get_header_field(col("header"), "WARC-Record-ID")).alias(
            "page_id"
        ),
        "*",
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    separator = BLANK_LINE.encode()
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError("A WARC record does not start with its version.")
        while not warc_header.endswith(separator) and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(separator)) != separator:
            raise ValueError("A WARC record is cut short or has a wrong length.")
        payload_start = (
            block.find(separator) + len(separator)
            if _HTTP_CONTENT.search(warc_header) and separator in block
            else 0
        )
        yield warc_header + block[:payload_start], block[payload_start:]
