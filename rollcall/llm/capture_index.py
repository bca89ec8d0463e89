"""A two-level index from URLs to the locations of their records in web archives.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
adjacent. They are stored as ``key {json}`` lines in gzip blocks. Each part of the index has a
sparse directory with one line per block. A lookup binary-searches the parts, then a directory, and
finally the matching block, which it fetches with a byte-range read.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from contextlib import closing
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.arrays import Batches, iter_rows
from rollcall.llm.files import StagedFile, RangeReader
from rollcall.sources.folder import Folder, literal_path

_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)(:[^/?#]*)?)?([^#]*)"
)
_MAX_KEY_CHARS = 256
_PART_SCHEMA = "first_key binary, last_key binary, blocks string, directory string"
_ROWS_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Return a URL's sort key, e.g. ``com,example,www)/a?b`` for ``https://www.Example.com/a?b#c``.

    Null is treated as empty, and a non-URL string has an empty host. Spaces and control characters
    become ``%20``. Keys over 256 characters are truncated and suffixed with a hash to keep
    directories small.
    """
    host, port, path_query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    reversed_host = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    raw_key = F.concat(reversed_host, port, F.lit(")"), path_query)
    key = F.regexp_replace(raw_key, r"[\x00-\x20]", "%20")
    truncated_key = F.concat(
        F.left(key, F.lit(_MAX_KEY_CHARS)), F.lit("#"), F.sha2(key, 256)
    )
    return (
        F.when(F.length(key) > _MAX_KEY_CHARS, truncated_key)
        .otherwise(key)
        .cast("binary")
    )


class CaptureIndex:
    """A capture index stored in a folder. ``schema`` describes a capture and must include ``url``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path).path
        self._schema = schema

    def write(self, captures: DataFrame, block_lines: int = 512) -> None:
        """Index all captures. Captures of a single URL may span multiple blocks and parts."""
        entry = F.to_json(F.struct("*")).cast("binary")
        lines = captures.select(
            url_key(F.col("url")).alias("key"), entry.alias("entry")
        )
        (
            lines.repartitionByRange("key", "entry")
            .sortWithinPartitions("key", "entry")
            .mapInArrow(
                partial(_write_part, folder=self._folder, block_lines=block_lines),
                _PART_SCHEMA,
            )
            .repartition(1)
            .write.parquet(f"{self._folder}/parts")
        )

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return all captures whose key matches a requested ``url``. Requests are deduplicated."""
        block_ranges = self.blocks_to_read(urls).repartition("blocks", "offset")
        entries = block_ranges.sortWithinPartitions("blocks", "offset").mapInArrow(
            partial(_read_blocks, folder=self._folder), "entry binary"
        )
        capture = F.from_json(
            F.col("entry").cast("string"), self._schema, {"mode": "FAILFAST"}
        )
        return entries.select(F.inline(F.array(capture)))

    def blocks_to_read(self, urls: DataFrame) -> DataFrame:
        """Return the byte ranges of the blocks that may contain each distinct ``key``."""
        # Small enough to collect: two short keys for each task that wrote the index.
        parts_df = self._spark.read.schema(_PART_SCHEMA).parquet(
            literal_path(f"{self._folder}/parts")
        )
        parts = sorted(map(tuple, parts_df.collect()))
        keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
        return keys.orderBy("key").mapInArrow(
            partial(_find_blocks, folder=self._folder, parts=parts),
            "key binary, blocks string, offset long, length long",
        )


def _write_part(batches: Batches, folder: str, block_lines: int) -> Batches:
    blocks_file, spans = None, []
    for rows in batched(iter_rows(batches), block_lines):
        blocks_file = blocks_file or StagedFile(folder)
        text = b"".join(b"%s %s\n" % (row["key"], row["entry"]) for row in rows)
        block = gzip.compress(text, compresslevel=6, mtime=0)
        spans.append(
            (rows[0]["key"], rows[-1]["key"], blocks_file.append(block), len(block))
        )
    if blocks_file:
        directory_file = StagedFile(folder)
        directory_file.append(b"".join(b"%s %s %d %d\n" % span for span in spans))
        part = {
            "first_key": spans[0][0],
            "last_key": spans[-1][1],
            "blocks": blocks_file.publish("blocks", ".cdxj.gz"),
            "directory": directory_file.publish("directory", ".idx"),
        }
        yield pa.RecordBatch.from_pylist([part])


def _find_covering_spans(spans: list, key: bytes) -> list:
    """Binary-search sorted ``(first key, last key, ...)`` spans for those that contain the key."""
    start = bisect_left(spans, key, key=itemgetter(1))
    return spans[start : bisect_right(spans, key, key=itemgetter(0))]


def _find_blocks(batches: Batches, folder: str, parts: list[tuple]) -> Batches:
    with closing(RangeReader(folder)) as reader:

        @lru_cache(maxsize=2)
        def read_directory(name: str) -> list[list[bytes]]:
            return [line.split() for line in reader.read(name).splitlines()]

        block_ranges = (
            {
                "key": row["key"],
                "blocks": blocks_name,
                "offset": int(offset),
                "length": int(length),
            }
            for row in iter_rows(batches)
            for _, _, blocks_name, directory_name in _find_covering_spans(
                parts, row["key"]
            )
            for _, _, offset, length in _find_covering_spans(
                read_directory(directory_name), row["key"]
            )
        )
        for rows in batched(block_ranges, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows)


def _read_blocks(batches: Batches, folder: str) -> Batches:
    with closing(RangeReader(folder)) as reader:
        for block_range, requests in groupby(
            iter_rows(batches), itemgetter("blocks", "offset", "length")
        ):
            lines = gzip.decompress(reader.read(*block_range)).splitlines()
            keys, entries = zip(*(line.split(b" ", 1) for line in lines), strict=True)
            matches = [
                entry
                for row in requests
                for entry in entries[
                    bisect_left(keys, row["key"]) : bisect_right(keys, row["key"])
                ]
            ]
            yield pa.record_batch({"entry": pa.array(matches, pa.binary())})
