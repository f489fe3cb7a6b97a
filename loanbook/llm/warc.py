"""Web pages as WARC archives that can be read record by record.

``write_archives`` writes records as a plain crawler does: one gzip stream over the whole file, which
can only be read from its start.  ``normalise`` inflates each such stream once and rewrites every
record as a gzip member of its own, with an index of offsets beside it.  ``read_pages`` then fetches
single records by that index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.scratch import store_of

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add digest (hex SHA-1 of the payload) and refers_to, the page that holds an equal payload.

    Of equal payloads of at least ``min_bytes`` the page with the largest page_id keeps it and the
    others refer to it; shorter ones all keep theirs.  Only keys and digests are compared.
    """
    payload = F.coalesce("html", F.lit(""))
    keys = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= min_bytes)
    originals = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(originals, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()
    return pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest")).join(revisits, ["page_id", "digest"], "left")


def _record(page: dict, date: str) -> list[bytes]:
    """Header, HTTP header and, unless it is a revisit, the payload."""
    payload = page["html"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    name = "" if page["page_id"] is None else page["page_id"]
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        f"Content-Length: {len(http) + len(payload) * (not revisit)}",
    ]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return ["\r\n".join(head).encode() + b"\r\n\r\n", http, b"" if revisit else payload, b"\r\n\r\n"]


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 1000) -> DataFrame:
    """Write one archive per partition, each a single gzip stream; returns their paths (lazily).

    ``pages`` has page_id, url and html.  A null html is an empty payload and a null url is left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        store.create_dir(root, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    out.write(b"".join(_record(batch.slice(row, 1).to_pylist()[0], date)))
        yield pa.record_batch([[f"{folder}/{name}"]], ["path"])

    return with_originals(pages, min_bytes).mapInArrow(write, "path string")


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an inflated stream into whole records; holds one record at a time."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            length = next(int(line[15:]) for line in bytes(held[:end]).split(b"\r\n") if line.lower().startswith(b"content-length:"))
            whole = end + 4 + length + 4
            if len(held) < whole:
                break
            yield bytes(held[:whole])
            del held[:whole]
    if held:
        raise ValueError("the archive ends within a record")


def _inflated(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of one or several gzip members, a bounded piece at a time."""
    inflate = zlib.decompressobj(31)
    while raw := stream.read(size):
        while raw:
            yield inflate.decompress(raw, size)
            raw = inflate.unconsumed_tail or inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
    if rest := inflate.flush():
        yield rest


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record; returns path and index path (lazily).

    A line of the index holds a record's offset and compressed length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, at = store_of(source)
            target, root = store_of(folder)
            target.create_dir(root, recursive=True)
            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            with store.open_input_stream(at, compression=None) as stream, target.open_output_stream(f"{root}/{name}", compression=None) as out, target.open_output_stream(f"{root}/{name}.index", compression=None) as index:
                for record in split_records(_inflated(stream)):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    index.write(f"{offset} {len(member)}\n".encode())
                    offset += len(member)
            yield pa.record_batch([[f"{folder}/{name}"], [f"{folder}/{name}.index"]], ["path", "index"])

    return archives.select("path").mapInArrow(rewrite, "path string, index string")


def parse_record(record: bytes) -> dict:
    """One page from its record; a payload that doesn't match its digest raises ValueError."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
        "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"), "payload": payload,
    }


def read_pages(spark: SparkSession, archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record, each fetched by its offset in the index."""

    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    if with_payload:
        columns, schema = columns | {"payload": pa.binary()}, schema + ", payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema(columns.items())
        for archive in (row for batch in batches for row in batch.to_pylist()):
            store, index = store_of(archive["index"])
            with store.open_input_file(store_of(archive["path"])[1]) as data, store.open_input_stream(index, compression=None) as lines:
                held, size = [], 0
                for line in lines.read().splitlines():
                    offset, length = map(int, line.split())
                    page = parse_record(gzip.decompress(data.read_at(length, offset)))
                    held.append({name: page[name] for name in columns})
                    size += len(page["payload"]) * with_payload + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, fields)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, fields)

    return archives.mapInArrow(read, schema)
