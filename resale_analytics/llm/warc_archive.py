"""WARC archives compressed with a dictionary built from the records themselves.

A file starts with a skippable Zstandard frame that holds the dictionary.  Each record follows as
a frame of its own, so one record can be read without the others.  Of pages with equal content one
is stored whole; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.tables import read_table, written
from resale_analytics.session import fresh_output_dir

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Start of the frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Bytes of records that train a file's dictionary, its size, and the payload bytes of a full file.
SAMPLE_BYTES, DICTIONARY_BYTES, FILE_BYTES = 8 << 20, 64 << 10, 64 << 20
LEVEL = 3
#: Tasks that read archives, at most; each then reads several files in turn.
READ_TASKS = 20_000


def with_originals(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """Id and content of the pages that repeat another one, with the id of that page (``refers_to``)."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    large = written(pages.select(F.col(id_col).alias("page_id"), F.sha2(payload, 256).alias("content"), F.octet_length(payload).alias("n"))
                    .filter(F.col("n") >= REVISIT_BYTES), "page_digests")
    originals = written(large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
                        .filter("copies > 1"), "repeated_pages")
    return large.join(originals, "content").filter("page_id <> refers_to").select(F.col("page_id").alias("_page"), F.col("content").alias("_content"), "refers_to").distinct()


def record_urn(page_id: int | None, sha1: str) -> str:
    """Names the record of a page; pages that share an id have names of their own if their content differs."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record that holds an HTTP response; a revisit names its original, keeps the
    payload's digest and length, and has the HTTP header only."""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_urn(page_id, sha1)),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", "".join((url or "").splitlines())),
               ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
               ("X-Page-Id", "" if page_id is None else str(page_id)), ("X-Payload-Length", str(len(payload)))]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Refers-To", record_urn(refers_to, sha1)), ("X-Refers-To-Page-Id", str(refers_to)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record.  A stored payload must have the digest that its header names."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response" and payload_digest(headers) != hashlib.sha1(payload).hexdigest():
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, payload


def payload_digest(headers: dict[str, str]) -> str:
    """SHA-1 of a record's payload in lower-case hex."""
    return base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()


def dictionary_of(records: list[bytes]) -> bytes:
    """A dictionary trained on the records, or their last bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_file(fs: pa.fs.FileSystem, path: str, records: Iterator[bytes], sample: list[bytes]) -> int:
    """Writes a file and returns its number of records."""
    dictionary, n = dictionary_of(sample), 0
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
    with fs.open_output_stream(path) as out:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        for r in records:
            out.write(packer.compress(r))
            n += 1
    return n


def read_file(fs: pa.fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a file, one record in memory at a time."""
    with fs.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} has no dictionary frame")
        dictionary = zstandard.ZstdCompressionDict(source.read(size))
        unpacker, rest = zstandard.ZstdDecompressor(dict_data=dictionary), b""
        frame, parts = unpacker.decompressobj(), []
        while rest or (rest := source.read(1 << 20)):
            parts.append(frame.decompress(rest))
            rest = b""
            if frame.eof:
                yield parse_record(b"".join(parts))
                rest, frame, parts = frame.unused_data, unpacker.decompressobj(), []


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes ``pages`` as archives below ``folder`` and returns the list of files, ``(path, records)``.

    The list names only the files of tasks that succeeded; a task that ran twice leaves a file
    that nothing refers to.  Null payloads count as empty, null urls are left empty, and repeated
    rows get records of their own.  An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pa.fs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            name, sample, taken = f"{uuid.uuid4().hex}.warc.zst", [], 0
            for r in held[::max(1, size // SAMPLE_BYTES)]:
                if taken < SAMPLE_BYTES:
                    sample.append(r)
                    taken += len(r)
            n = write_file(fs, f"{base}/{name}", iter(held), sample)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                page_id, url, payload, sha1, refers_to = row
                held.append(record(page_id, url, payload, sha1, refers_to))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"), F.sha2(payload, 256).alias("content"))
    originals = with_originals(pages, id_col, payload_col)
    rows = rows.join(originals, (rows["page_id"] == originals["_page"]) & (rows["content"] == originals["_content"]), "left")
    return written(rows.drop("_page", "_content", "content").mapInArrow(write, "path string, records long"), "archive_files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the listed files: page, url, type, digest, length, original and payload."""
    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        number = lambda x: int(x) if x else None
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            fs, at = pa.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            for h, payload in read_file(fs, at):
                length = len(payload) if h["WARC-Type"] == "response" else int(h["X-Payload-Length"])
                rows.append((number(h["X-Page-Id"]), h["WARC-Target-URI"], h["WARC-Type"], payload_digest(h), length,
                             number(h.get("X-Refers-To-Page-Id")), payload if payloads else None))
                size += len(payload)
                if size > 8 << 20 or len(rows) >= 5000:
                    yield out(rows)
                    rows, size = [], 0
            if rows:
                yield out(rows)

    tasks = max(1, min(files.count(), READ_TASKS))  # a number keeps Spark from merging the short list into one task
    return files.select("path").repartitionByRange(tasks, "path").mapInArrow(read, schema)


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every row of ``pages`` and lists the records as read back from the files."""
    files = write_archives(read_table(spark, base_dir, "pages"), fresh_output_dir(spark, "archives"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
