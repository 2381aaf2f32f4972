"""Web archives (WARC) that can be read from any record on.

Archives often come as one gzip stream a file, which can only be read from its
beginning.  The normaliser inflates each file once, writes every record as a gzip
member of its own, and puts an index of the members' offsets beside the new archive.
Readers then deal the index out, so that many tasks read one archive.

Files are read and written in the tasks as streams, by the file systems that Arrow
knows (shared folders, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha1
from json import dumps
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.store import map_arrow, written

_CHUNK = 1 << 20
# What a record may take of memory while it is rewritten; more goes through a file.
_IN_MEMORY = 32 << 20
# Archive bytes that one task reads back, on average.
_READ_BYTES = 32 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "archive string, offset long, length long, record_type string, record_id string, target_uri string, refers_to string"
_HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives name payloads."""
    return b32encode(sha1(payload).digest()).decode()


def place(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a location as Spark names it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri)))


@contextmanager
def replaced_file(uri: str) -> Iterator[IO[bytes]]:
    """A new file that appears under its name once it is whole, so a task that runs again replaces it."""
    fs, path = place(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    own = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(own, compression=None) as out:
        yield out
    fs.move(own, path)


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record; line ends in header values are percent-encoded."""
    plain = {k: re.sub("[\r\n]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in headers.items() if v is not None}
    lines = "".join(f"{k}: {v}\r\n" for k, v in plain.items())
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (lines.encode(), len(block), block)


def _page_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for page_id, url, html, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first")), strict=True):
            payload, revisit = (html or "").encode(), first is not None
            headers = {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": f"<urn:page:{page_id}>",
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                "WARC-Profile": _SAME_PAYLOAD if revisit else None,
                "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None,
                "Content-Type": "application/http; msgtype=response",
            }
            records.append(_record(headers, _HTTP % len(payload) + (b"" if revisit else payload)))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def page_records(pages: DataFrame, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record (``record``, binary) per row of page_id, url and html.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with
    the smallest page_id is a response; the others are revisits that refer to it and
    hold no payload.  A null html is empty, a null url is left out, pages without an
    id are all responses, and repeated rows are repeated records.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text.alias("html"), F.sha2(text, 256).alias("content"))
    sized = plain.where(F.octet_length("html") >= revisit_from).select("page_id", "content")
    shared = sized.groupBy("content").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = sized.join(shared, "content").where("page_id > first").distinct()
    return map_arrow(plain.join(revisits, ["page_id", "content"], "left"), partial(_page_records, date=date), "record binary")


def _headers(stream: IO[bytes]) -> dict[str, str] | None:
    """The next record's headers, null at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a record: {line[:80]!r}")
    lines = [line]
    while (line := stream.readline()).strip():
        lines.append(line)
    if not line:
        raise EOFError
    found: dict[str, str] = {"": b"".join(lines).decode("utf-8", "replace")}
    name = ""
    for line in lines[1:]:
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:  # a value that goes on
            found[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def _rewrite(source: IO[bytes], out: IO[bytes], archive: str) -> Iterator[dict]:
    """Copy every record as a gzip member of its own; yields its line of the index."""
    offset = 0
    while headers := _headers(source):
        with SpooledTemporaryFile(_IN_MEMORY) as member:
            packer = zlib.compressobj(wbits=31)
            member.write(packer.compress(headers[""].encode() + b"\r\n"))
            left = int(headers["content-length"])
            while left:
                part = source.read(min(left, _CHUNK))
                if not part:
                    raise EOFError
                member.write(packer.compress(part))
                left -= len(part)
            member.write(packer.compress(b"\r\n\r\n") + packer.flush())
            length = member.tell()
            member.seek(0)
            while part := member.read(_CHUNK):
                out.write(part)
        yield {"archive": archive, "offset": offset, "length": length} | {k: headers.get(h) for k, h in _HEADERS.items()}
        offset += length


def _normalise(batches: Iterator[pa.RecordBatch], source: str, target: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, own = place(path)
            archive = f"{target}/{own.removeprefix(place(source)[1]).lstrip('/')}"
            records, problem = 0, None
            with fs.open_input_stream(own, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                with replaced_file(archive) as out, replaced_file(f"{archive}.index") as index:
                    try:
                        for line in _rewrite(stream, out, archive):
                            index.write(dumps(line).encode() + b"\n")
                            records += 1
                    except (EOFError, OSError, ValueError, KeyError, zlib.error) as e:
                        problem = f"{type(e).__name__}: {e}"
            yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [records], "problem": pa.array([problem], pa.string())})


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every ``*.warc.gz`` below the folder ``source`` into the folder ``target``.

    Each archive gets a file of the same name, in which every record is a gzip member,
    and beside it ``<name>.index`` with a JSON line per record (see ``read_index``).  Files
    are inflated once, in pieces, so neither they nor their records need fit into memory.

    Returns archive, records, problem: a stream that breaks off or goes on with something
    else than a record keeps all whole records before that place, and the problem is named.
    A folder without archives gives no rows; archives of many members are rewritten alike.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(source)
    normalise = partial(_normalise, source=source, target=target)
    return written(map_arrow(files.select("path"), normalise, "archive string, records long, problem string"), "warc-report")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index lines of all archives below a folder: where each record lies, and what it is."""
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.warc.gz.index").option("recursiveFileLookup", "true").json(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, archive, rows, held = None, None, [], 0
    columns = [c.split(" ")[0] for c in RECORDS.split(", ")]
    as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(columns, zip(*rows, strict=True), strict=True)], names=columns)
    for batch in batches:
        for r in batch.to_pylist():
            if r["archive"] != name:
                if archive:
                    archive.close()
                fs, path = place(r["archive"])
                name, archive = r["archive"], fs.open_input_file(path)
            record = gzip.decompress(archive.read_at(r["length"], r["offset"]))
            head, _, rest = record.partition(b"\r\n\r\n")
            block = rest[:-4]
            http = re.search(rb"(?im)^content-type:\s*application/http", head)
            payload = block.partition(b"\r\n\r\n")[2] if http else block
            rows.append((r["record_id"], r["record_type"], r["target_uri"], r["refers_to"], payload_digest(payload), payload))
            held += len(payload)
            if held > _CHUNK * 8:
                yield as_batch()
                rows, held = [], 0
    if archive:
        archive.close()
    if rows:
        yield as_batch()


def read_records(index: DataFrame) -> DataFrame:
    """The records that index lines point to: record_id, record_type, target_uri, refers_to,
    payload_digest and payload.

    ``payload`` is the body of an HTTP message as it was recorded, or the whole block of other
    records; ``payload_digest`` is computed from it.  Any subset of an index can be read;
    lines are dealt out by place, so one large archive is read by many tasks.
    """
    size = index.agg(F.sum("length").alias("n")).first()["n"] or 0
    order = ["archive", "offset"]
    dealt = index.repartitionByRange(1 + size // _READ_BYTES, *order).sortWithinPartitions(*order)
    return map_arrow(dealt.select("archive", "offset", "length", *_HEADERS), _read, RECORDS)
