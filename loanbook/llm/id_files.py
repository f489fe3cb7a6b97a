"""Token ids as binary files: one concatenated id array per file, with Elias-Fano document boundaries.

Layout of a file, little-endian: the ids (2 or 4 bytes each), the Elias-Fano code of the documents'
ends in that array, the Elias-Fano code of their doc_ids, and a trailer with the sizes of the parts.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import byte_bpe
from loanbook.llm.elias_fano import EliasFano
from loanbook.llm.ragged import ranges, text_batches
from loanbook.llm.scratch import store_of

_TRAILER = "<8sqqqqq"
_MAGIC = b"TOKENID1"
_READ_IDS = 1 << 21


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each document followed by ``end_id``, and the new counts."""
    out = np.full(len(ids) + len(counts), end_id, ids.dtype)
    out[ranges(np.cumsum(counts) - counts + np.arange(len(counts)), counts)] = ids
    return out, counts + 1


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order; returns the list of files.

    ``folder`` must be a path that every executor can write (``file:``, ``hdfs:``, ``s3:`` ...).  The
    list has one row per file: path, start (ids in all files before it), n_ids and n_docs; it is also
    kept as Parquet in ``folder``/files.  Files of failed attempts are never listed.  Each document
    ends with ``end_id``; a null or empty text is that id alone.  Rows with a null doc_id come first;
    rows that share a doc_id stand side by side in no set order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(tokenizer)
        width = np.dtype("<u2" if max(encoder.n_ids, end_id + 1) <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        store, root = store_of(folder)
        store.create_dir(root, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        lengths, names, unnamed = [], [], 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for rows, data, offsets in text_batches(batches):
                ids, counts = with_end_ids(*encoder.encode(data, offsets), end_id)
                out.write(ids.astype(width).tobytes())
                lengths.append(counts)
                unnamed += rows.column("doc_id").null_count
                names.append(rows.column("doc_id").drop_null().to_numpy(zero_copy_only=False))
            counts = np.concatenate([np.zeros(0, np.int64), *lengths])
            ends = EliasFano.encode(np.cumsum(counts)).to_bytes()
            doc_ids = EliasFano.encode(np.concatenate([np.zeros(0, np.int64), *names])).to_bytes()
            out.write(ends + doc_ids + struct.pack(_TRAILER, _MAGIC, width.itemsize, int(counts.sum()), len(ends), len(doc_ids), unnamed))
        yield pa.record_batch([[part], [f"{folder}/{name}"], [int(counts.sum())], [len(counts)]], ["part", "path", "n_ids", "n_docs"])

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, "part long, path string, n_ids long, n_docs long").collect())  # one row a file
    starts = accumulate((f.n_ids for f in files), initial=0)
    listing = spark.createDataFrame([(f.path, start, f.n_ids, f.n_docs) for f, start in zip(files, starts)], "path string, start long, n_ids long, n_docs long")
    listing.coalesce(1).write.parquet(f"{folder}/files")
    return listing


class IdFile:
    """One file opened for reading: any document's ids by its place, without loading the rest."""

    def __init__(self, path: str):
        store, name = store_of(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        magic, width, self.n_ids, ends, doc_ids, self.unnamed = struct.unpack(_TRAILER, self._file.read_at(48, size - 48))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token id file")
        self._width = np.dtype(f"<u{width}")
        self.ends = EliasFano.from_bytes(self._file.read_at(ends, self.n_ids * width))
        self._doc_ids = EliasFano.from_bytes(self._file.read_at(doc_ids, self.n_ids * width + ends))

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        nameless = max(0, min(last, self.unnamed) - first)
        return [None] * nameless + self._doc_ids.select(np.arange(first + nameless, last) - self.unnamed).tolist()

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents first to last - 1 begin, and where the last of them ends."""
        ends = self.ends.select(np.arange(max(0, first - 1), last))
        return ends if first else np.concatenate([[0], ends])

    def ids(self, start: int, stop: int) -> np.ndarray:
        w = self._width.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * w, start * w), self._width)

    def close(self) -> None:
        self._file.close()


def read_ids(spark: SparkSession, listing: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document, from the files: doc_id, start over all files, n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian 32-bit numbers.  ``with_ids`` adds the ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, before in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            source, first = IdFile(file), 0
            while first < source.ends.n:
                last = min(source.ends.n, first + 4096)
                bounds = source.bounds(first, last)
                last = first + max(1, int(np.searchsorted(bounds, bounds[0] + _READ_IDS, "right")) - 1)
                bounds = bounds[: last - first + 1]
                ids = source.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
                cuts = (bounds - bounds[0]).tolist()
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
                columns = [pa.array(source.doc_ids(first, last), pa.int64()), bounds[:-1] + before, np.diff(bounds), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids.astype(np.int32)))
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])
                first = last
            source.close()

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    n = max(1, min(listing.count(), spark.sparkContext.defaultParallelism * 8))
    return listing.select("path", "start").repartition(n).mapInArrow(read, schema)
