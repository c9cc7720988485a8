"""Archives come back as they were written, each payload stored once; small made-up captures."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from lotflow.llm import web_archive

QUOTED = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWWARC/1.WARC/1.0\r\n\r\n"
PAYLOADS = [b"one", b"one", b"", None, QUOTED, QUOTED + b"\r\n", "é 中".encode(), b"\xff\x00\xfe", b"x" * 3_000_000, b"one", b"\r\n\r\n", b"WARC/1."]


def test_round_trip_with_quoted_archives(spark, tmp_path):
    rows = [(i, None if i == 4 else f"http://a.b/{i}\r\nX: 1", p) for i, p in enumerate(PAYLOADS)] + [(9, "again", b"one"), (None, "no id", b"one"), (None, "no id", b"two")]
    captures = spark.createDataFrame([(*r, 0) for r in rows], "id long, uri string, payload binary, original int").repartition(2)
    path = str(tmp_path / "archives")
    web_archive.write_archives(captures, path)
    records = web_archive.read_archives(spark, path).collect()
    assert len(records) == len(rows)
    largest = {}
    for i, _, p in rows:
        largest[p or b""] = max(largest.get(p or b"", -1), -1 if i is None else i)
    by_id = {}
    for r in records:
        by_id.setdefault(r.record_id, []).append(r)
    for i, uri, payload in rows:
        payload = payload or b""
        is_response = largest[payload] == (-1 if i is None else i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        target = uri and uri.replace("\r", "%0D").replace("\n", "%0A")
        r = next(r for r in by_id[f"urn:capture:{'' if i is None else i}"] if (r.payload_digest, r.target_uri) == (digest, target))
        assert (r.record_type, bytes(r.payload)) == (("response", payload) if is_response else ("revisit", b""))
        assert r.refers_to == (None if is_response else f"urn:capture:{largest[payload]}")
    resolved = web_archive.resolved_records(web_archive.read_archives(spark, path)).where("record_id like '%:_%'").collect()
    for r in resolved:
        if r.record_id != "urn:capture:":
            payload = PAYLOADS[int(r.record_id.split(":")[-1])] or b""
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_archives_of_other_writers(spark, tmp_path):
    record = lambda version, kind, body: b"WARC/%s\r\nWARC-Type: %s\r\ncontent-length: %d\r\nContent-Type: text/plain\r\n\r\n%s\r\n\r\n" % (version, kind, len(body), body)
    whole = record(b"1.0", b"warcinfo", b"software: x") + record(b"1.0", b"resource", b"a\r\n\r\nb")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(whole) + gzip.compress(record(b"1.1", b"resource", b"c" * 100)[:-60]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record(b"1.1", b"resource", b"d")))
    found = web_archive.read_archives(spark, str(tmp_path)).collect()
    assert sorted(bytes(r.payload) for r in found) == [b"a\r\n\r\nb", b"c" * 44, b"d", b"software: x"]


def test_no_captures(spark, tmp_path):
    none = spark.createDataFrame([], "id long, uri string, payload binary")
    web_archive.write_archives(none, str(tmp_path / "none"))
    assert web_archive.resolved_records(web_archive.read_archives(spark, str(tmp_path / "none"))).count() == 0
    digest = spark.range(1).select(web_archive.base32_sha1(F.lit(b"")).alias("d")).first().d
    assert digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
