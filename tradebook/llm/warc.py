"""Web archives with one Zstandard frame per record and a dictionary in front.

Each archive starts with a skippable frame that holds a dictionary trained on the archive's own
records; every record is a frame of its own, so single records can be read at random. Payloads
seen before are stored as revisits that name the record holding the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records the dictionary is trained on, at most and in bytes; it only affects the file size.
TRAINING_RECORDS, TRAINING_BYTES = 1000, 4 << 20
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 256 << 10
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISITED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")

RECORD_FIELDS = ("page_id long, target_uri string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")


def _file_system(path: str):
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _record(page_id, url, payload: bytes, refers_to, is_revisit: bool, date: str) -> bytes:
    """One record; `page_id` and `refers_to` become URNs."""
    name = "" if page_id is None else page_id
    address = quote(url or f"urn:page:{name}", safe=":/?#[]@!$&'()*+,;=%~-._")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if is_revisit else http + payload
    fields = [f"WARC-Type: {'revisit' if is_revisit else 'response'}",
              f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
              f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if is_revisit:
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def write_archive(records: list[bytes]) -> bytes:
    """The bytes of one archive. Too few records for a dictionary go without one."""
    samples, size = [], 0
    for record in records[:TRAINING_RECORDS]:
        samples.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    out, dictionary = io.BytesIO(), None
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples,
                                                k=256, d=8)
        frame = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame)
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))
    return out.getvalue()


def read_archive(file) -> Iterator[dict]:
    """The records of an open archive, in order. Stored payloads are checked by their digest."""
    start, dictionary = file.read(8), None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", start)[1]))
    else:
        file.seek(0)
    for frame in _frames(file, zstandard.ZstdDecompressor(dict_data=dictionary)):
        block = io.BytesIO(frame)
        block.readline()
        fields = _headers(block)
        block.readline()
        http = _headers(block)
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        payload = None
        if fields["warc-type"] == "response":
            payload = block.read().removesuffix(b"\r\n\r\n")
            if hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield {"page_id": _page(fields["warc-record-id"]),
               "target_uri": fields["warc-target-uri"], "record_type": fields["warc-type"],
               "refers_to": _page(fields.get("warc-refers-to")), "payload_digest": digest.hex(),
               "payload_bytes": int(http["content-length"]), "payload": payload}


def _frames(file, decompressor: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    rest = b""
    while rest or (rest := file.read(READ_BYTES)):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(rest)]
        while not frame.eof:
            if not (rest := file.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(rest))
        rest = frame.unused_data
        yield b"".join(parts)


def _headers(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()).strip():
        name, value = HEADER.fullmatch(line).groups()
        fields[name.decode().lower()] = value.decode()
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   least_revisited: int = LEAST_REVISITED) -> DataFrame:
    """Archive every page and return the paths of the archives written.

    The payload is the html in UTF-8, null as empty. Of equal payloads of at least
    `least_revisited` bytes the one with the largest page_id is stored and the others revisit it;
    rows that repeat that page_id are all stored. A page without an id is always stored.
    `folder` must be reachable by every executor, as a path or URI. Files get names of their own,
    and only those of finished tasks are returned, so a task that runs twice does no harm.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = (rows.filter(F.octet_length("payload") >= least_revisited)
              .groupBy("digest").agg(F.max("page_id").alias("holder"),
                                     F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1 and holder is not null").drop("copies"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "holder")

    def finish(records: list[bytes]) -> pa.RecordBatch:
        system, place = _file_system(f"{folder}/{uuid.uuid4().hex}.warc.zst")
        system.create_dir(place.rpartition("/")[0])
        with system.open_output_stream(place, compression=None) as out:
            out.write(write_archive(records))
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{place.rpartition('/')[2]}"]})

    def run(batches):
        records, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, payload, holder = row
                revisit = None not in (page_id, holder) and page_id != holder
                records.append(_record(page_id, url, payload, holder, revisit, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield finish(records)
                    records, size = [], 0
        if records:
            yield finish(records)

    return stored(rows.mapInArrow(run, "path string"), "archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives named in column path: columns as in RECORD_FIELDS.

    A revisit has no payload of its own, but the length and SHA-1 of the full one.
    """
    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = _file_system(path)
                with system.open_input_file(place) as file:
                    records, size = [], 0
                    for record in read_archive(file):
                        records.append(record)
                        size += len(record["payload"] or b"")
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(records, schema)
                            records, size = [], 0
                    yield pa.RecordBatch.from_pylist(records, schema)

    number, text = pa.int64(), pa.string()
    schema = pa.schema([("page_id", number), ("target_uri", text), ("record_type", text),
                        ("refers_to", number), ("payload_digest", text),
                        ("payload_bytes", number), ("payload", pa.binary())])
    # One task per archive: the table of paths is far too small to be split by size.
    return paths.select("path").repartition(max(paths.count(), 1)).mapInArrow(run, RECORD_FIELDS)
