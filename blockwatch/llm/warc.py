"""Web archives (WARC 1.0, one gzip member per record): writing pages and reading any part of a file."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.groups import join_groups
from blockwatch.llm.text import or_empty
from blockwatch.sources.tables import new_output_dir, write_table

MAGIC = b"\x1f\x8b\x08"  # gzip, deflate
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
BLOCK = 1 << 20
STORED_BLOCK = 65_535  # the longest piece that deflate stores as it is
RECORD_COLUMNS = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def warc_member(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload.

    Both carry the HTTP header and the digest of the full payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(uri.split())}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            payload = (row["payload"] or "").encode("utf-8")
            member = warc_member(row["id"] or "", row["uri"] or "", payload, row["refers_to"])
            # A member of less than 16 MiB ends with a zero byte, which the writer adds.
            # After a longer one comes an empty member, which ends with a zero as well.
            member = member if member.endswith(b"\0") else member + EMPTY_MEMBER
            yield pa.RecordBatch.from_pydict({"member": pa.array([member[:-1]], pa.binary())})


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    revisit_min_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``pages`` to files in the new folder ``path``.

    Of rows with equal payloads of ``revisit_min_bytes`` or more, the one with the largest id
    becomes a response and the others revisits of it; smaller payloads are always responses.
    The payload is the text in UTF-8; null is an empty payload. A null id or address is
    written as empty text; equal ids are written as often as they come. Other columns are
    not read. An empty table gives files without records.

    Files go through Spark's text writer, so any store that Spark can write will do
    and repeated tasks leave no half files. The record separator is the zero byte
    that ends every member, so a file is exactly the members one after another.
    """
    text = or_empty(F.col(payload_col))
    keyed = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.col(payload_col).alias("payload"),
        F.when(F.octet_length(text) >= revisit_min_bytes, F.sha1(text)).alias("digest"),
    )
    groups = (
        keyed.where("digest is not null").groupBy("digest")
        .agg(F.max("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
    )
    groups = write_table(groups, new_output_dir(pages.sparkSession, "payload-groups"))
    joined = join_groups(keyed, groups, "digest", "copies")
    is_copy = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    records = joined.select(
        F.col("id").cast("string"), "uri", "payload", F.when(is_copy, F.col("first_id").cast("string")).alias("refers_to")
    )
    members = records.mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _read_member(file, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends; None if no whole member is there."""
    inflate, parts, position = zlib.decompressobj(31), [], at
    file.seek(at)
    while not inflate.eof:
        data = file.read(BLOCK if parts else 1 << 14)
        try:
            if not data:
                return None
            parts.append(inflate.decompress(data))
        except zlib.error:
            return None
        position += len(data)
    return b"".join(parts), position - len(inflate.unused_data)


def first_member(file, start: int) -> int | None:
    """Where the first record's member at or after byte ``start`` begins; None if there is none.

    Gzip's magic bytes also occur inside members: by chance, or because a payload is an archive itself, whose members
    stand there unchanged. Compressed data keeps at most ``STORED_BLOCK`` bytes in one piece, though. So a place counts if whole
    members with WARC headers follow one another from there for longer than that, or up to the end of the file.
    """
    at = start
    while at > 0:
        file.seek(at)
        found = file.read(BLOCK)
        hit = found.find(MAGIC)
        if hit < 0:
            if len(found) < len(MAGIC):
                return None
            at += len(found) - len(MAGIC) + 1
            continue
        at = end = at + hit
        while end - at <= STORED_BLOCK:
            member = _read_member(file, end)
            if member is None or not (member[0].startswith(b"WARC/") or not member[0]):
                break
            end = member[1]
        file.seek(end)
        if end - at > STORED_BLOCK or (end > at and not file.read(1)):
            return at
        at = max(end, at + 1)
    return 0


def _records(content: bytes, at: int) -> Iterator[bytes]:
    """The records in the content of the member at ``at``: one as a rule, or several one after another."""
    start = 0
    while content.startswith(b"WARC/", start):
        head, gap, _ = content[start : start + BLOCK].partition(b"\r\n\r\n")
        end = start + len(head) + len(gap) + int(_fields(head, "utf-8")["content-length"])
        if end > len(content):
            raise ValueError(f"damaged WARC record at byte {at}: its block is too short")
        while content.startswith(b"\r\n", end):
            end += 2
        yield content[start:end]
        start = end


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts in bytes ``start`` to ``end`` of an open file.

    Members are read one after another from the first one in the range to the first one behind it, so
    a record that starts in the range is read to its end, and damage anywhere is an error.
    """
    at, stop = first_member(file, start), first_member(file, end)
    while at is not None and (stop is None or at < stop):
        member = _read_member(file, at)
        if member is None:
            file.seek(at)
            if file.read(1):
                raise ValueError(f"damaged WARC record at byte {at}")
            return
        yield from _records(member[0], at)
        at = member[1]


def _fields(head: bytes, charset: str) -> dict[str, str]:
    """Header fields after the first line, by lower-cased name."""
    pairs = (line.partition(":") for line in head.decode(charset).split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_record(record: bytes, keep_payload: bool = True) -> dict:
    """Fields of one record; except for revisits, digest and length come from the payload itself.

    The payload is what follows the HTTP header where the block is an HTTP message, and the whole block otherwise.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head, "utf-8")
    block = block[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    revisit = fields["warc-type"] == "revisit"
    sent = _fields(http, "latin-1")

    def page(name: str) -> str | None:
        return fields.get(name.lower(), "").removeprefix("<urn:page:").removesuffix(">") or None

    return {
        "record_id": page("WARC-Record-ID"),
        "record_type": fields["warc-type"],
        "refers_to": page("WARC-Refers-To"),
        "target_uri": fields.get("warc-target-uri") or None,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
        "payload_bytes": int(sent.get("content-length", 0)) if revisit else len(payload),
        "payload": payload if keep_payload and not revisit else None,
    }


def _in_batches(rows: Iterable[dict], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    batch, held = [], 0
    for row in rows:
        batch.append(row)
        held += 200 + len(row["payload"] or b"")
        if held >= most_bytes:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, held = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def read_warc(spark: SparkSession, path: str, range_bytes: int = 64 << 20, keep_payload: bool = True) -> DataFrame:
    """All records of the gzipped WARC files in ``path``, one row each (``RECORD_COLUMNS``).

    Files are split into ranges of ``range_bytes``, each read by a task of its own, so one
    large file is read in parallel. Revisits carry the digest and length of the full
    payload, but no payload. A folder without records gives an empty table; a record
    that breaks off is an error. Executors open the files through Arrow's file
    systems (local or mounted folders, S3, GCS, HDFS with libhdfs).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", starts.alias("start"))
    tasks = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1
    schema = pa.schema(
        [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
         for n, t in (c.split() for c in RECORD_COLUMNS.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, name = _store_of(part["path"])
                with store.open_input_file(name) as file:
                    records = records_in_range(file, part["start"], min(part["start"] + range_bytes, part["length"]))
                    yield from _in_batches((parse_record(r, keep_payload) for r in records), schema)

    return ranges.repartition(int(tasks)).mapInArrow(read, RECORD_COLUMNS)


def _store_of(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Spark names local files ``file:/folder/name``; Arrow wants a plain path."""
    local = uri.removeprefix("file:")
    if local != uri:
        return arrow_fs.LocalFileSystem(), "/" + local.lstrip("/")
    return arrow_fs.FileSystem.from_uri(uri)
