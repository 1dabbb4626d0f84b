"""WARC archives: write them, make whole-file gzip archives seekable, and read single records.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a file once, writes every record as a gzip member of its own and puts an
index of offsets beside it; from then on any record is one seek and one small read. In the same pass
it can turn records whose payload another record also has into ``revisit`` records without payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.files import as_uri, one_task_each
from agroclimate.session import materialize, run_dir, run_timestamp
from agroclimate.sources.tables import read_table

CHUNK = 1 << 20
MIN_REVISIT_BYTES = 0
PAGE_OF_RECORD = re.compile(r"<urn:page:(-?\d*):")

Headers = dict[str, str]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(headers: Headers) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _http(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def _read_headers(file: BinaryIO) -> Headers | None:
    """The header fields of the next record, or None at the end of the archive."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers: Headers = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip()] = value.strip()
    return headers


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``pages`` (page_id, url, html) as one WARC file in a single gzip stream.

    Returns (file, record_id, page_id, payload_bytes, payload_digest), a row per record. A null html is an
    empty payload, a null url leaves its field out; line breaks in a url are escaped. A task
    that runs again writes a new file, and only files that are returned count.
    """
    date = run_timestamp().strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, n = uuid.uuid4().hex, 0
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as out, \
                gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                    page_id, payload = page_id.as_py(), (html.as_py() or "").encode()
                    record_id, digest = f"<urn:page:{'' if page_id is None else page_id}:{name}:{n}>", payload_digest(payload)
                    http, n = _http(len(payload)), n + 1
                    address = {"WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url.as_py())} if url.is_valid else {}
                    stream.write(_head({"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, **address,
                                        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
                                        "Content-Length": str(len(http) + len(payload))}) + http)
                    stream.write(payload)
                    stream.write(b"\r\n\r\n")
                    rows.append({"file": name, "record_id": record_id, "page_id": page_id, "payload_bytes": len(payload),
                                 "payload_digest": digest})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return materialize(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        write, "file string, record_id string, page_id long, payload_bytes long, payload_digest string"), "archived-records")


def revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(file, revisits) for every file: its records whose payload a later page has too, mapped to that page's record.

    Of the records with equal payloads of ``min_bytes`` or more, the one with the largest page_id keeps the
    payload. Repeated page ids are told apart by their records.
    """
    newest = (records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max(F.struct("page_id", "record_id")).alias("newest"), F.count("*").alias("n"))
              .where("n > 1").select("payload_digest", F.col("newest.record_id").alias("refers_to")))
    again = records.where(F.col("payload_bytes") >= min_bytes).join(newest, "payload_digest").where("record_id <> refers_to")
    files = records.select("file").distinct()
    return files.join(again.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("record_id", "refers_to")))
                                                .alias("revisits")), "file", "left")


def _copy(source: BinaryIO, size: int, write) -> None:
    while size:
        chunk = source.read(min(size, CHUNK))
        if not chunk:
            raise EOFError("the archive ends inside a record")
        write(chunk)
        size -= len(chunk)


def normalise_stream(source: BinaryIO, target: BinaryIO, again: dict[str, str]) -> Iterator[dict]:
    """Inflate ``source`` once, write each record to ``target`` as its own gzip member and yield its index entry.

    ``again`` maps the ids of records that become revisits to the record they refer to; of those only the HTTP
    header is kept. Records pass through in chunks, so their size does not matter.
    """
    records, offset = gzip.GzipFile(fileobj=source, mode="rb"), 0
    while (headers := _read_headers(records)) is not None:
        member, written = zlib.compressobj(6, zlib.DEFLATED, 31), 0

        def write(data: bytes) -> None:
            nonlocal written
            packed = member.compress(data)
            written += len(packed)
            target.write(packed)

        size, record_id = int(headers["Content-Length"]), headers["WARC-Record-ID"]
        if record_id in again:
            http = b""
            while not http.endswith(b"\r\n\r\n"):
                http += records.readline()
            _copy(records, size - len(http), lambda data: None)
            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": again[record_id], "Content-Length": str(len(http)),
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            write(_head(headers) + http)
        else:
            write(_head(headers))
            _copy(records, size, write)
        write(b"\r\n\r\n")
        end = member.flush()
        target.write(end)
        yield {"record_id": record_id, "type": headers["WARC-Type"], "offset": offset, "length": written + len(end)}
        offset += written + len(end)


def normalise(files: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise the archives ``files`` (file, revisits) of folder ``source`` into folder ``target``.

    Each archive is one task, since its stream has one start. Beside ``<name>.warc.gz`` stands
    ``<name>.index.jsonl`` with id, type, offset and length of each record. Returns (file, name, records).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), (to_store, to_path) = fs.FileSystem.from_uri(source), fs.FileSystem.from_uri(target)
        to_store.create_dir(to_path)
        for batch in batches:
            for file, again in zip(batch.column("file").to_pylist(), batch.column("revisits").to_pylist()):
                name, n = uuid.uuid4().hex, 0
                with store.open_input_file(f"{path}/{file}.warc.gz") as old, \
                        to_store.open_output_stream(f"{to_path}/{name}.warc.gz", compression=None) as new, \
                        to_store.open_output_stream(f"{to_path}/{name}.index.jsonl", compression=None) as index:
                    for n, entry in enumerate(normalise_stream(old, new, dict(again or ())), 1):
                        index.write(json.dumps(entry).encode() + b"\n")
                yield pa.record_batch([pa.array([file]), pa.array([name]), pa.array([n])], ["file", "name", "records"])

    return materialize(one_task_each(materialize(files, "revisits")).mapInArrow(run, "file string, name string, records long"), "normalised-archives")


def read_record(archive: BinaryIO, offset: int, length: int) -> tuple[Headers, bytes]:
    """Headers and block of one record, read by its place alone."""
    archive.seek(offset)
    record = zlib.decompress(archive.read(length), 31)
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return headers, block[:int(headers["Content-Length"])]


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url) of every record, found through the indexes.

    Size and digest of a response are those of the payload read; a revisit states those of the payload it
    refers to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    page_of = lambda record: int(found) if record and (found := PAGE_OF_RECORD.match(record)[1]) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            with store.open_input_file(f"{path}/{name}.index.jsonl") as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            rows = []
            with store.open_input_file(f"{path}/{name}.warc.gz") as archive:
                for entry in entries:
                    headers, block = read_record(archive, entry["offset"], entry["length"])
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    size, digest = len(payload), payload_digest(payload)
                    if kind == "revisit":
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append({"page_id": page_of(headers["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                                 "record_type": kind, "refers_to": page_of(headers.get("WARC-Refers-To")),
                                 "url": headers.get("WARC-Target-URI")})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return one_task_each(archives.select("name")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe every page as read back from them."""
    folder = as_uri(run_dir(spark, "warc"))
    records = write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    archives = normalise(revisits(records), f"{folder}/streams", f"{folder}/archives")
    return read_pages(archives, f"{folder}/archives")
