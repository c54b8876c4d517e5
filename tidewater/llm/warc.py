"""Web archives: a writer that stores equal payloads once, and a reader that survives damaged files.

Every record is a gzip member of its own.  The reader checks each member and
record; where a check fails it looks for the next place where a valid member
or a version line begins, goes on from there, and reports the bytes between as
a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir
from tidewater.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5_000
RECORD_SCHEMA = ("file string, offset long, length long, problem string, record_type string, record_id string, "
                 "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def build_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A response record, or a revisit of page ``refers_to`` that leaves the payload out."""
    revisit = refers_to is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest page_id of an equal payload, null for that page itself and for short payloads."""
    keyed = pages.withColumn("payload", F.encode(F.coalesce("html", F.lit("")), "UTF-8")).withColumn(
        "digest", F.unhex(F.sha1("payload")))
    ids = keyed.filter(F.length("payload") >= least_bytes).select("page_id", "digest")
    last = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = ids.join(last, "digest").filter("page_id < refers_to").select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct()
    # An id may stand for several payloads: each row is looked up by both.
    same = (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest"))
    return keyed.join(again, same, "left").select(
        "page_id", "url", "payload", "refers_to")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archive files in a new folder.

    A null html is an empty payload.  Of equal payloads of at least
    ``least_bytes`` the one with the largest page_id is stored, the others
    refer to it.  Repeated rows each give a record.  Other columns are ignored.
    """

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, payloads: pd.Series, originals: pd.Series) -> pd.Series:
        out = []
        for page, url, payload, original in zip(ids, urls, payloads, originals):
            data = gzip_member(build_record(page, url, payload, original, date))
            # A member ends with a zero byte unless its data has 16 MB or more; an empty member then adds one.
            out.append((data if data[-1] == 0 else data + gzip_member(b""))[:-1])
        return pd.Series(out)

    text = [F.col(c).cast("string") for c in ("page_id", "url")]
    rows = with_originals(pages.select("page_id", "url", "html"), least_bytes)
    members = rows.select(member(*text, F.col("payload"), F.col("refers_to").cast("string")).cast("string"))
    # Spark's text files put a separator after every row: here the zero byte that ends each member.
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_record(data: bytes, at: int = 0) -> tuple[dict, bytes, int]:
    """Fields, block and end of the record that begins at ``at``; ValueError says which check failed."""
    head = data.find(b"\r\n\r\n", at)
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at) or head < 0:
        raise ValueError("no record header")
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("damaged header line")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    return fields, data[head + 4:end], end + 4


def check_record(fields: dict, block: bytes) -> dict:
    """What a record says of its payload; ValueError if a stored payload contradicts its digest or length."""
    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    said = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", head)
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-type")
    if kind != "revisit":
        if digest and digest != payload_digest(payload) or said and int(said[1]) != len(payload):
            raise ValueError("payload differs from its digest or length")
        digest = digest or payload_digest(payload)
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None,
        "payload_bytes": int(said[1]) if said else len(payload), "payload": None if kind == "revisit" else payload,
    }


def read_at(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records of the member, or the plain record, that begins at ``at``, and where it ends."""
    if data[at:at + 2] != b"\x1f\x8b":
        fields, block, end = parse_record(data, at)
        return [check_record(fields, block)], end
    unpacker, view = zlib.decompressobj(31), memoryview(data)
    try:
        parts, used = [], at
        while not unpacker.eof and used < len(data):
            parts.append(unpacker.decompress(view[used:used + (1 << 16)]))
            used += 1 << 16
    except zlib.error as e:
        raise ValueError("damaged gzip member") from e
    if not unpacker.eof:
        raise ValueError("cut gzip member")
    plain, records, inner = b"".join(parts), [], 0
    while inner < len(plain):
        fields, block, inner = parse_record(plain, inner)
        records.append(check_record(fields, block))
    return records, min(used, len(data)) - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive file in order, and a row with ``problem`` for every gap between them."""
    start = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records, end = read_at(data, at)
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {"offset": at, "length": end - at} | record
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archive files under ``path``; gaps are the rows with a ``problem``.

    A file is read by one task, in memory, so archives should come in files of
    some hundred megabytes at most, as :func:`write_archive` makes them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORD_SCHEMA.split(", ")])
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    if not with_payload:
                        row.pop("payload", None)
                    rows.append(row | {"file": name.as_py()})
                    held += len(row.get("payload") or b"")
                    if held > 1 << 25 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and report each page's payload and record type."""
    path = shared_dir(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archive(spark, path, with_payload=False).filter("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
