"""Tests for web archive round trips, WARC format compliance and index block pruning."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rollcall.definitions import definition
from rollcall.llm import queries
from rollcall.llm.capture_index import url_key
from rollcall.llm.warc import WebArchive
from rollcall.session import literal_frame, overriding
from tests.comparison import assert_same_rows, records, run_sql
from tests.llm.samples import collect_multiset, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
SHARED, TOO_SMALL = "é" * 50, "x" * 99

# Synthetic pages with their expected record type and referenced page ID. Some stress the parser.
CASES = [
    (7, "http://a.example/", SHARED, "revisit", 3),
    (3, "http://b.example/", SHARED, "response", None),
    (3, "http://b.example/", SHARED, "response", None),
    (None, "http://c.example/", SHARED, "revisit", 3),
    (0, None, None, "response", None),
    (1, "", "", "response", None),
    (4, "http://a.example/#again", TOO_SMALL, "response", None),
    (5, "no url\r\nWARC-Type: revisit", TOO_SMALL, "response", None),
    (
        6,
        "http://é.example/" + "p" * 9000,
        "\r\n\r\nWARC/1.1\r\n" * 400_000,
        "response",
        None,
    ),
    *((n, "http://hot.example/", str(n), "response", None) for n in range(100, 140)),
    *((n, f"http://s{n}.example/", str(n), "response", None) for n in range(200, 260)),
]


def make_urls_df(spark, *urls):
    return literal_frame(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "an archive[1]"
    pages = with_conflicting_columns(
        literal_frame(spark, [case[:3] for case in CASES], PAGES_SCHEMA)
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        WebArchive(spark, str(path)).write(pages, NOON, file_bytes=2000, block_lines=4)
    return path


def test_warc_round_trip_matches_reference_sql(spark, corpus):
    actual = records(queries.warc_round_trip(spark, corpus.folder))
    assert_same_rows(actual, run_sql(corpus.folder, definition("warc_round_trip")))


def test_fetch_returns_each_page_once_with_full_payload(spark, folder):
    fetched_df = WebArchive(spark, str(folder)).fetch(
        make_urls_df(spark, *(case[1] for case in CASES))
    )
    decoded_df = fetched_df.withColumn("html", F.col("payload").cast("string"))
    expected = Counter((n, url, html or "", *rest) for n, url, html, *rest in CASES)
    assert (
        collect_multiset(
            decoded_df, "page_id", "url", "html", "record_type", "refers_to"
        )
        == expected
    )


def test_lookup_prunes_index_blocks_by_key(spark, folder):
    archive = WebArchive(spark, str(folder))
    lookup_urls = make_urls_df(spark, "HTTPS://S230.example/", "http://zzz.zzz/")
    assert archive.index.blocks_to_read(lookup_urls).count() == 1
    assert collect_multiset(archive.fetch(lookup_urls), "page_id") == {(230,): 1}
    hot_key_blocks = archive.index.blocks_to_read(
        make_urls_df(spark, "http://hot.example/")
    )
    assert 10 <= hot_key_blocks.count() <= 15
    assert len(collect_multiset(hot_key_blocks, "blocks")) > 1


def test_files_stream_as_standard_warc_records(folder):
    headers = []
    for file in (folder / "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers.append(
                    dict(line.decode().rstrip().split(": ", 1) for line in lines)
                )
                block = stream.read(int(headers[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                digest = hashlib.sha256(block.partition(b"\r\n\r\n")[2]).hexdigest()
                has_payload = headers[-1]["WARC-Payload-Digest"] == f"sha256:{digest}"
                assert has_payload == (headers[-1]["WARC-Type"] == "response")
    assert [header["WARC-Date"] for header in headers] == [
        "2024-01-01T12:00:00Z"
    ] * len(CASES)
    referenced_ids = {
        header["WARC-Refers-To"] for header in headers if "WARC-Refers-To" in header
    }
    assert referenced_ids == {
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "3"
    }


def test_url_key_starts_with_reversed_host(spark):
    keys = make_urls_df(spark, "https://me@WWW.Example.com:81/A b?c#d").select(
        url_key(F.col("url"))
    )
    assert keys.first()[0] == b"com,example,www:81)/A%20b?c"


def test_write_does_not_overwrite_existing_archive(spark, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        WebArchive(spark, str(folder)).write(
            literal_frame(spark, [], PAGES_SCHEMA), NOON
        )


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(literal_frame(spark, [], PAGES_SCHEMA), NOON)
    assert archive.fetch(make_urls_df(spark, "http://a.example/")).isEmpty()
