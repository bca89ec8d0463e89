"""Store web pages as WARC 1.1 files (ISO 28500), with payload deduplication and a URL index.

Each record is a separate gzip member, so any WARC reader can stream a file and the index can
point directly to a record.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import Batches, iter_rows, split_batches_by_cost
from rollcall.llm.capture_index import CaptureIndex
from rollcall.llm.files import StagedFile, RangeReader
from rollcall.llm.frames import broadcast_if_small, text_bytes
from rollcall.session import materialize
from rollcall.sources.folder import Folder, literal_path

# The WARC standard's profile URI for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_WRITE_RESULT_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("digest", pa.string()),
        ("payload_bytes", pa.int64()),
        *_LOCATION_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*_PAGE_FIELDS, ("refers_to", pa.int64()), ("payload", pa.binary())]
)
_CAPTURE_SCHEMA = (
    "url string, page_id long, payload_bytes long, file string, offset long, length long, "
    "original struct<file: string, offset: long, length: long>"
)

_COMPRESSION_LEVEL = 3
_RECORDS_PER_FILE = 100_000
_PAYLOAD_BYTES_PER_BATCH = 4 << 20
_READ_AHEAD_BYTES = 1 << 16


class WebArchive:
    """A folder with the WARC files under ``warc``, a table of ``captures``, and their ``index``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).path
        self.index = CaptureIndex(spark, f"{self._folder}/index", _CAPTURE_SCHEMA)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        block_lines: int = 512,
    ) -> None:
        """Write a record for every ``(page_id, url, html)`` row into a new archive, and index it.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the
        smallest id (nulls last) become response records, and the rest become revisit records. Null
        html is written as an empty payload. A null or empty URL is written as ``about:blank``, but
        indexed by its original value. Payloads are never truncated, other columns are ignored, and
        empty input produces an empty archive.
        """
        write_partition = partial(
            _write_files,
            folder=f"{self._folder}/warc",
            date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            file_bytes=file_bytes,
        )
        schema = from_arrow_schema(_WRITE_RESULT_SCHEMA)
        captures_path = f"{self._folder}/captures"
        _with_original_refs(pages, min_revisit_bytes).mapInArrow(
            write_partition, schema
        ).write.parquet(captures_path)
        captures = pages.sparkSession.read.schema(schema).parquet(
            literal_path(captures_path)
        )
        self.index.write(_resolve_revisits(captures), block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Look up all captures of each ``url`` in the index and read their records by byte range.

        Returns ``page_id``, ``url``, ``record_type``, the page that a revisit ``refers_to``, and
        the full ``payload``, which for a revisit comes from that page's record.
        """
        offset_bucket = F.floor(F.col("offset") / _READ_AHEAD_BYTES)
        read_partition = partial(_read_capture_batches, folder=f"{self._folder}/warc")
        # Index rows are far smaller than their records, so don't size the partitions from them.
        n_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.index.lookup(urls)
            .repartition(n_partitions, "file", offset_bucket)
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        )


def _with_original_refs(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the payloads, adding the id and URL of the ``original`` to each duplicated one.

    Originals are found by shuffling digests rather than payloads.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", text_bytes("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    originals = (
        payloads.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return payloads.join(
        broadcast_if_small(materialize(originals, "originals")), "digest", "left"
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add to each revisit capture the location of a response record containing its payload."""
    revisit_digests = (
        captures.where("record_type = 'revisit'").select("digest").distinct()
    )
    responses = captures.where("record_type = 'response'").join(
        revisit_digests, "digest", "left_semi"
    )
    first_location = F.min(F.struct("file", "offset", "length")).alias("original")
    locations = materialize(
        responses.groupBy("digest").agg(first_location), "original-places"
    )
    return (
        captures.join(broadcast_if_small(locations), "digest", "left")
        .withColumn(
            "original", F.when(F.col("record_type") == "revisit", F.col("original"))
        )
        .drop("digest", "record_type")
    )


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int) -> Batches:
    pages = iter_rows(batches)
    for first_page in pages:
        yield _write_file(chain([first_page], pages), folder, date, file_bytes)


def _write_file(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> pa.RecordBatch:
    """Write pages to one file, up to its size or record limit, and return their captures."""
    file, captures = StagedFile(folder), []
    for page in pages:
        original = page["original"]
        refers_to = (
            original if original and original["page_id"] != page["page_id"] else None
        )
        member = gzip.compress(
            _format_record(page, refers_to, date), _COMPRESSION_LEVEL, mtime=0
        )
        page["record_type"] = "revisit" if refers_to else "response"
        page["payload_bytes"] = len(page.pop("payload"))
        captures.append(page | {"offset": file.append(member), "length": len(member)})
        if file.size >= file_bytes or len(captures) >= _RECORDS_PER_FILE:
            break
    file_name = file.publish(f"part-{TaskContext.get().partitionId():05d}", ".warc.gz")
    return pa.RecordBatch.from_pylist(
        [capture | {"file": file_name} for capture in captures], _WRITE_RESULT_SCHEMA
    )


def _format_record(page: dict, refers_to: dict | None, date: str) -> bytes:
    payload, digest = page["payload"], page["digest"]
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if refers_to else payload)
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(refers_to, digest),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or "about:blank"
    )


def _read_capture_batches(batches: Batches, folder: str) -> Batches:
    with closing(RangeReader(folder, _READ_AHEAD_BYTES)) as reader:
        for batch in split_batches_by_cost(
            batches, lambda rows: rows["payload_bytes"], _PAYLOAD_BYTES_PER_BATCH
        ):
            records = [_read_capture(reader, capture) for capture in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_capture(reader: RangeReader, capture: dict) -> dict:
    fields, payload = _read_record(reader, capture)
    if fields["WARC-Type"] == "revisit":
        original_fields, payload = _read_record(reader, capture["original"])
        if original_fields["WARC-Payload-Digest"] != fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"the index names a wrong original for {fields['WARC-Record-ID']}"
            )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": capture["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _read_record(reader: RangeReader, location: dict) -> tuple[dict[str, str], bytes]:
    """Return the WARC header fields and HTTP payload of the record at ``location``."""
    record = gzip.decompress(
        reader.read(location["file"], location["offset"], location["length"])
    )
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
