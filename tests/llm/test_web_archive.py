"""Byte-exact round-trip tests for the content-addressed archive and WARC files. All pages are synthetic."""

from __future__ import annotations

import gzip
import io
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring

from starmart.llm import web_archive
from starmart.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from starmart.llm.warc import (
    build_response_records,
    parse_records,
    read_warc_files,
    write_warc_files,
)
from starmart.llm.web_archive import read_archive, write_archive
from tests.llm.support import with_clashing_columns
from tests.support import make_arrow_table, make_df, sort_rows, collect_sorted_rows

COLUMNS = "page_id BIGINT, url STRING, html STRING"
LARGE, SMALL = "é" * 500, "é" * 499 + "."
PAGES = [
    (1, "http://a.example/ü", LARGE),
    (7, "http://b.example/\r\nWARC-Type: forged", LARGE),
    (7, "http://b.example/\r\nWARC-Type: forged", LARGE),
    (-3, None, LARGE),
    (None, "", LARGE),
    (4, "http://c.example/", SMALL),
    (5, "http://c.example/", SMALL),
    (8, "http://d.example/", None),
    (9, "http://d.example/", ""),
    (
        2**63 - 1,
        "http://e.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 50_000,
    ),
]


@pytest.fixture
def records(spark: SparkSession) -> DataFrame:
    return build_response_records(
        with_clashing_columns(make_df(spark, COLUMNS, PAGES).coalesce(2))
    )


@pytest.mark.parametrize("pages", [PAGES, [], None], ids=["odd", "empty", "sample"])
def test_archived_pages_matches_sql_spec(
    spark: SparkSession, tmp_path: Path, sample_dir: str, pages: list | None
) -> None:
    source_dir = sample_dir if pages is None else str(tmp_path)
    pq.write_table(make_arrow_table(COLUMNS, pages or []), tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/pages.parquet").create_view("pages")
        assert collect_sorted_rows(archived_pages(spark, source_dir)) == sort_rows(
            connection.sql(ARCHIVED_PAGES_SQL).fetchall()
        )


def test_records_round_trip_through_archive_and_warc_files(
    records: DataFrame, tmp_path: Path
) -> None:
    spark = records.sparkSession
    archive_dir = str(tmp_path / "archive")
    write_archive(with_clashing_columns(records), archive_dir)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 4

    write_warc_files(read_archive(spark, archive_dir), str(tmp_path / "the originals"))
    assert collect_sorted_rows(
        read_warc_files(spark, str(tmp_path / "the originals"))
    ) == collect_sorted_rows(records)

    write_warc_files(
        read_archive(spark, archive_dir),
        str(tmp_path / "slim"),
        "deduplicated_record",
        "none",
    )
    parsed = list(
        parse_records(
            io.BytesIO(b"".join(map(Path.read_bytes, tmp_path.glob("slim/part-*"))))
        )
    )
    revisits = [
        (header, payload)
        for header, payload in parsed
        if b"\r\nWARC-Type: revisit\r\n" in header
    ]
    assert len(parsed) == len(PAGES)
    assert [
        (b"WARC-Refers-To: <urn:page:7>" in header, payload)
        for header, payload in revisits
    ] == [(True, b"")] * 3


def test_external_records_with_binary_payloads_round_trip(
    spark: SparkSession, tmp_path: Path
) -> None:
    record = b"WARC/1.0\r\nwarc-type:resource\r\nX-Note: \xe9\r\ncontent-length: 4\r\n\r\n\xff\x00\r\n\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record) * 2)
    write_archive(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    archive_df = read_archive(spark, str(tmp_path / "archive"))
    assert (
        collect_sorted_rows(archive_df, "page_id", "payload", "record")
        == [(None, b"\xff\x00\r\n", record)] * 2
    )
    with pytest.raises(ValueError, match="cut short"):
        list(parse_records(io.BytesIO(record[:-1])))


def test_read_fails_on_corrupt_payload(records: DataFrame, tmp_path: Path) -> None:
    spark = records.sparkSession
    write_archive(records, str(tmp_path / "sound"))
    spark.read.parquet(str(tmp_path / "sound/headers")).write.parquet(
        str(tmp_path / "damaged/headers")
    )
    payloads_df = spark.read.parquet(str(tmp_path / "sound/payloads"))
    payloads_df.withColumn("payload", lit(b"rot")).write.parquet(
        str(tmp_path / "damaged/payloads")
    )
    with pytest.raises(PySparkException, match="damaged or missing"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


def test_write_fails_on_digest_collision(
    records: DataFrame, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(
        web_archive, "address_of", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="same digest"):
        write_archive(records, str(tmp_path / "archive"))
