import base64
import gzip
import hashlib
import io
import os

import pytest

from blockwatch.llm.warc import MAGIC, parse_record, read_warc, records_in_range, warc_member, write_warc


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    html = ["<p>same</p>", "", None, "<p>\0 ü\r\n\r\n WARC/1.0</p>", "own"]
    rows = [(i, f"http://x.example/{i}", html[i % 5] if i % 5 < 4 else f"own {i}", "x") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archive")
    write_warc(pages.repartition(3), path)
    got = {int(r.record_id): r for r in read_warc(spark, path, range_bytes=700).collect()}
    assert len(got) == len(rows)
    for i, url, text, _ in rows:
        first = max(j for j, _, t, _ in rows if (t or "") == (text or ""))
        r = got[i]
        assert (r.target_uri, r.payload_bytes, r.payload_digest) == (url, len((text or "").encode()), sha1(text or ""))
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", str(first)))
        assert r.payload == ((text or "").encode() if i == first else None)
    # Each file is gzip members one after another, readable as a whole.
    whole = b"".join(gzip.decompress((tmp_path / "archive" / f).read_bytes()) for f in os.listdir(path) if f.startswith("part"))
    assert whole.count(b"WARC-Record-ID") == len(rows)


def test_small_payloads_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "w"), revisit_min_bytes=3)
    got = sorted((r.record_id, r.refers_to) for r in read_warc(spark, str(tmp_path / "w")).collect())
    assert got == [("1", None), ("2", None), ("3", "4"), ("4", None)]


def test_every_split_owns_each_record_once():
    # Stored blocks keep the magic bytes of the payload in the file as they are.
    def stored(data):
        return gzip.compress(data, 0, mtime=0)

    members = [stored(gzip.decompress(warc_member(str(i), "u", MAGIC * i + b"\x00" * 5, None))) for i in range(12)]
    members.append(warc_member("long", "u", os.urandom(3 << 20), None))
    data = b"".join(members)
    for size in (97, 1000, 1 << 20, len(data)):
        found = [r for s in range(0, len(data), size) for r in records_in_range(io.BytesIO(data), s, min(s + size, len(data)))] if size > 97 else \
            [r for s in range(0, 6000, size) for r in records_in_range(io.BytesIO(data), s, s + size)]
        wanted = [gzip.decompress(m) for m in members]
        assert found == wanted[: len(found)] and (size == 97 or len(found) == len(wanted))


def test_a_record_that_breaks_off_is_an_error():
    member = warc_member("1", "u", os.urandom(40_000), None)
    with pytest.raises(ValueError, match="damaged"):
        list(records_in_range(io.BytesIO(member[:-9000]), 0, 100))


def test_archives_inside_an_archive_are_payload():
    inner = b"".join(warc_member(f"inner{i}", "u", os.urandom(900), None) for i in range(300))
    # Stored blocks keep the inner members in the file as they are.
    archive = gzip.compress(gzip.decompress(warc_member("archive", "u", inner, None)), 0)
    members = [warc_member("before", "u", b"x", None), archive, warc_member("after", "u", b"y", None)]
    data = b"".join(members)
    assert data.count(MAGIC) > 200
    for size in (20_011, 100_000):
        found = [r for s in range(0, len(data), size) for r in records_in_range(io.BytesIO(data), s, min(s + size, len(data)))]
        assert [parse_record(r)["record_id"] for r in found] == ["before", "archive", "after"]


def test_all_records_of_one_member_are_read():
    records = [gzip.decompress(warc_member(str(i), "u", b"\r\n\r\nWARC/1.0" * i, None)) for i in range(5)]
    data = gzip.compress(b"".join(records)) + warc_member("5", "u", b"", None)
    found = list(records_in_range(io.BytesIO(data), 0, len(data)))
    assert found[:5] == records and [parse_record(r)["record_id"] for r in found] == list("012345")


def test_damage_is_an_error_in_some_range():
    members = [warc_member(str(i), "u", os.urandom(5000), None) for i in range(60)]
    data = bytearray(b"".join(members))
    data[170_000:170_050] = bytes(50)
    with pytest.raises(ValueError, match="damaged"):
        for s in range(0, len(data), 30_000):
            list(records_in_range(io.BytesIO(bytes(data)), s, min(s + 30_000, len(data))))


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_records_without_an_http_header_keep_their_whole_block():
    for kind, media in (("resource", "text/html"), ("conversion", "text/plain"), ("metadata", "application/warc-fields")):
        for text in ("One paragraph.", "First part.\r\n\r\nSecond part."):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:1>\r\ncontent-type:{media}\r\nContent-Length: {len(text)}"
            got = parse_record(f"{head}\r\n\r\n{text}\r\n\r\n".encode())
            assert (got["record_type"], got["payload"], got["payload_bytes"]) == (kind, text.encode(), len(text))
            assert got["payload_digest"] == sha1(text)
