"""On-disk token id storage: one Zstandard frame per document, with a shared dictionary.

Compressing documents separately lets a reader fetch one with a single range read, and the shared
dictionary recovers most of the compression ratio that short documents would otherwise lose. A store
is a folder containing the dictionary, the token files and a ``manifest`` table that orders the
files. The token file layout is:

    frames | offset index, one entry per document | footer

Ids are little-endian and take two bytes if the vocabulary fits, otherwise four. The footer holds
the SHA-256 of the dictionary, so a file is never decoded with the wrong one.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from zstandard import (
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
    ZstdError,
    train_dictionary,
)

from rollcall.llm.arrays import Batches, iter_rows, expand_ranges, split_text_batches
from rollcall.llm.files import StagedFile, RangeReader
from rollcall.llm.frames import ROW_KEY, select_keyed_texts, limit_arrow_batch_size
from rollcall.llm.token_ids import Encoding, TokenPacker
from rollcall.session import on_all_cores
from rollcall.sources.folder import Folder, literal_path

_MAGIC = b"TOKZST01"
# Document count, bytes per id, dictionary SHA-256 and magic bytes.
_FOOTER_FORMAT = "<QB32s8s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("unnamed", "?"),
        ("offset", "<i8"),
        ("length", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FRAME_SCHEMA = "doc_id long, text_key long, part int, n_tokens long, frame binary"
_FILE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("part", "number", "first_id", "last_id", "n_tokens", "index_at"), pa.int64()
    )
    | dict.fromkeys(("file", "dictionary"), pa.string())
)

_NULL_ID = -(2**63)
_SHORT_TEXT_BYTES = 8192
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 20
_DOCUMENTS_PER_FILE = 1 << 19
_SCAN_BYTES = 4 << 20
_MAX_PARTS = 1 << 16
_IDS_PER_PART = 64
# Each task starts with a cold word cache, so several input splits per task improve the hit rate.
_SPLITS_PER_TASK = 4


class TokenStore:
    """Reads and writes the token files in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path).path

    def write(
        self,
        docs: DataFrame,
        encoding: Encoding,
        sample_documents: int = 2000,
        dictionary_bytes: int = 110 << 10,
        file_bytes: int = 256 << 20,
    ) -> None:
        """Encode each ``text`` in full and write a new store, sorted by ascending ``doc_id``.

        A null or empty text is stored as just the end-of-document id. Null ids sort first, the text
        hash breaks ties, and duplicate rows are all stored. Other columns are ignored, and empty
        input gives an empty store. The dictionary is trained on at most ``sample_documents`` short
        documents, sampled by hash. Only compressed frames are shuffled.
        """
        texts_df = on_all_cores(select_keyed_texts(docs))
        n_splits = texts_df.rdd.getNumPartitions()
        n_docs = docs.count()
        bounds = _compute_id_bounds(
            docs, n_docs, parts=min(max(n_splits, 1), _MAX_PARTS)
        )
        dictionary = _train_zstd_dictionary(
            _sample_short_documents(docs, encoding, sample_documents, n_docs),
            dictionary_bytes,
        )
        dictionary_file = StagedFile(self._folder)
        dictionary_file.append(dictionary)
        write_fn = partial(
            _write_files,
            folder=self._folder,
            dictionary=dictionary_file.publish("dictionary", ".zdict"),
            footer=(encoding.id_bytes, hashlib.sha256(dictionary).digest(), _MAGIC),
            file_bytes=file_bytes,
        )
        compress_fn = partial(
            _compress_batches, encoding=encoding, dictionary=dictionary, bounds=bounds
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        files_df = (
            texts_df.coalesce(
                n_cores * max(n_splits // (n_cores * _SPLITS_PER_TASK), 1)
            )
            .mapInArrow(compress_fn, _FRAME_SCHEMA)
            .repartitionById(len(bounds) + 1, "part")
            .sortWithinPartitions(*ROW_KEY)
            .mapInArrow(write_fn, from_arrow_schema(_FILE_SCHEMA))
        )
        # This unpartitioned window only processes one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("part", "number"))
        manifest_df = files_df.withColumn("start", running_total - F.col("n_tokens"))
        with limit_arrow_batch_size(self._spark, _TEXT_BYTES_PER_BATCH):
            manifest_df.write.parquet(self._manifest_path())

    def manifest(self) -> DataFrame:
        """Return one row per token file, with its global token offset as ``start``."""
        schema = from_arrow_schema(_FILE_SCHEMA).add("start", "long")
        return self._spark.read.schema(schema).parquet(
            literal_path(self._manifest_path())
        )

    def read(self) -> DataFrame:
        """Read every document's ``doc_id``, ``n_tokens``, ``ids`` and token offset ``start``.

        ``ids`` is binary: little-endian unsigned 32-bit integers, the format trainers expect.
        """
        files_df = self.manifest()
        return self._decode(
            files_df.repartition(max(files_df.count(), 1), "file"), _SCAN_BYTES
        )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Like ``read``, but read only the frames of the given ``doc_id`` values."""
        files = self.manifest().orderBy("part", "number").toArrow()
        requested_df = doc_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
        schema = from_arrow_schema(files.schema).add("wanted", "long")
        routed_df = requested_df.mapInArrow(
            partial(_route_ids_to_files, files=files), schema
        )
        return self._decode(
            routed_df.repartition("file").sortWithinPartitions("file"), read_ahead=0
        )

    def _decode(self, requests: DataFrame, read_ahead: int) -> DataFrame:
        read_fn = partial(_read_files, folder=self._folder, read_ahead=read_ahead)
        return requests.mapInArrow(
            read_fn, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _manifest_path(self) -> str:
        return f"{self._folder}/manifest"


def _compute_id_bounds(docs: DataFrame, n_docs: int, parts: int) -> np.ndarray:
    """Compute id boundaries that split the documents into partitions of roughly equal row count.

    Spark's range partitioning would also find them, but would encode every text twice to do so.
    """
    ids_df = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)))
    sample = ids_df.sample(
        min(_IDS_PER_PART * parts / max(n_docs, 1), 1.0), seed=0
    ).toArrow()
    sorted_ids = np.sort(sample[0].to_numpy()) if len(sample) else np.zeros(1, np.int64)
    return sorted_ids[np.arange(1, parts) * len(sorted_ids) // parts]


def _sample_short_documents(
    docs: DataFrame, encoding: Encoding, sample_size: int, n_docs: int
) -> list[bytes]:
    """Return the packed ids of up to ``sample_size`` short documents with the smallest hashes."""

    def encode_batches(batches: Batches) -> Batches:
        packer = TokenPacker(encoding)
        return (
            pa.record_batch({"ids": packer(batch["text"])})
            for batch in split_text_batches(batches)
        )

    row_hash = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 2)
    is_candidate = row_hash <= math.ceil(
        2**62 * min(2 * sample_size / max(n_docs, 1), 1)
    )
    short_df = select_keyed_texts(docs).where(
        is_candidate & (F.octet_length("text") <= _SHORT_TEXT_BYTES)
    )
    sample_df = (
        short_df.orderBy(row_hash)
        .limit(sample_size)
        .mapInArrow(encode_batches, "ids binary")
    )
    return sample_df.toArrow()["ids"].to_pylist()


def _train_zstd_dictionary(samples: list[bytes], dictionary_bytes: int) -> bytes:
    try:
        return train_dictionary(dictionary_bytes, samples, k=256, d=6).as_bytes()
    except ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can be any bytes.
        return _MAGIC + b"".join(samples)[:dictionary_bytes]


def _compress_batches(
    batches: Batches, encoding: Encoding, dictionary: bytes, bounds: np.ndarray
) -> Batches:
    packer = TokenPacker(encoding)
    compressor = ZstdCompressor(
        dict_data=ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        packed = packer(batch["text"])
        yield (
            batch.select(ROW_KEY)
            .append_column(
                "part", pa.array(_assign_partitions(batch, bounds), pa.int32())
            )
            .append_column(
                "n_tokens", pa.array([len(ids) // encoding.id_bytes for ids in packed])
            )
            .append_column(
                "frame", pa.array(map(compressor.compress, packed), pa.binary())
            )
        )


def _assign_partitions(keys: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return each row's partition. A skewed id spanning partitions is split by text hash."""
    ids = keys["doc_id"].fill_null(_NULL_ID).to_numpy()
    min_part = bounds.searchsorted(ids)
    max_part = bounds.searchsorted(ids, "right")
    # Null ids use the minimum id as a sentinel. Rows that really have that id must not sort first.
    min_part = np.where(
        (ids == _NULL_ID) & np.asarray(keys["doc_id"].is_valid()), max_part, min_part
    )
    hash_prefix = (keys["text_key"].to_numpy() >> 32) + 2**31
    return min_part + (hash_prefix * (max_part - min_part + 1) >> 32)


def _write_files(
    batches: Batches, folder: str, dictionary: str, footer: tuple, file_bytes: int
) -> Batches:
    rows = iter_rows(batches)
    for file_number, first_row in enumerate(rows):
        file = StagedFile(folder)
        index = np.fromiter(
            _append_frames(chain([first_row], rows), file, file_bytes),
            _INDEX_ENTRY_DTYPE,
        )
        manifest_entry = {
            "part": first_row["part"],
            "number": file_number,
            "first_id": index["doc_id"][0],
            "last_id": index["doc_id"][-1],
            "n_tokens": index["n_tokens"].sum(dtype=np.int64),
            "index_at": file.append(
                index.tobytes() + struct.pack(_FOOTER_FORMAT, len(index), *footer)
            ),
            "file": file.publish(
                f"part-{first_row['part']:06d}-{file_number:04d}", ".tokens"
            ),
            "dictionary": dictionary,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry], _FILE_SCHEMA)


def _append_frames(
    rows: Iterator[dict], file: StagedFile, file_bytes: int
) -> Iterator[tuple]:
    """Append frames from ``rows`` until the file is full, yielding an index entry for each."""
    for count, row in enumerate(rows, 1):
        is_null_id = row["doc_id"] is None
        frame = row["frame"]
        doc_id = _NULL_ID if is_null_id else row["doc_id"]
        yield doc_id, is_null_id, file.append(frame), len(frame), row["n_tokens"]
        if file.size >= file_bytes or count >= _DOCUMENTS_PER_FILE:
            return


def _route_ids_to_files(batches: Batches, files: pa.Table) -> Batches:
    """Pair each requested id with the files whose id range contains it."""
    first_ids = files["first_id"].to_numpy()
    last_ids = files["last_id"].to_numpy()
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        row_idx, file_idx = expand_ranges(
            last_ids.searchsorted(ids), first_ids.searchsorted(ids, "right")
        )
        yield from files.take(file_idx).append_column(
            "wanted", pa.array(ids[row_idx])
        ).to_batches()


def _read_files(batches: Batches, folder: str, read_ahead: int) -> Batches:
    with closing(RangeReader(folder, read_ahead)) as reader:
        for _, requests in groupby(iter_rows(batches), itemgetter("file")):
            entry = next(requests)
            requested_ids = [
                request.get("wanted") for request in chain([entry], requests)
            ]
            yield from _read_file(
                reader, entry, requested_ids if "wanted" in entry else None
            )


def _read_file(
    reader: RangeReader, entry: dict, requested_ids: list[int] | None
) -> Batches:
    filename = entry["file"]
    dictionary = reader.read(entry["dictionary"])
    tail = reader.read(filename, entry["index_at"])
    footer = tail[-struct.calcsize(_FOOTER_FORMAT) :]
    n_docs, id_bytes, dictionary_hash, magic = struct.unpack(_FOOTER_FORMAT, footer)
    if magic != _MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
        raise ValueError(
            f"{filename} was not written with the dictionary {entry['dictionary']}"
        )
    decompressor = ZstdDecompressor(dict_data=ZstdCompressionDict(dictionary))

    def read_ids(offset: int, length: int) -> bytes:
        packed = decompressor.decompress(reader.read(filename, offset, length))
        return np.frombuffer(packed, f"<u{id_bytes}").astype("<u4").tobytes()

    index = np.frombuffer(tail, _INDEX_ENTRY_DTYPE, n_docs)
    token_counts = index["n_tokens"].astype(np.int64)
    starts = entry["start"] + np.cumsum(token_counts) - token_counts
    selected = (
        np.flatnonzero(np.isin(index["doc_id"], requested_ids))
        if requested_ids
        else np.arange(n_docs)
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(token_counts[selected]) // _TOKENS_PER_BATCH))
        + 1
    )
    for row_idx in np.split(selected, split_points):
        byte_ranges = index[["offset", "length"]][row_idx].tolist()
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][row_idx], mask=index["unnamed"][row_idx]
                ),
                "start": starts[row_idx],
                "n_tokens": token_counts[row_idx],
                "ids": pa.array(
                    [read_ids(*byte_range) for byte_range in byte_ranges], pa.binary()
                ),
            }
        )
