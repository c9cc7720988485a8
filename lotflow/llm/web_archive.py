"""Web archives (WARC) in which every payload is stored once.

Captures with equal payloads are found by shuffling their headers by payload digest. One of them
stays a `response` with its payload, the others become `revisit` records that refer to it. Archives
are written and read with Spark's own text files: records are cut at the marks with which they begin
and put together again by their stated lengths, so a payload may quote another archive.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import join_groups, staged, table, whole_text
from lotflow.session import new_output_dir

MARK = "WARC/1."
GAP = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_type string, record_id string, target_uri string, date string, payload_digest string, refers_to string, "
           "content_type string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The digest as archives write it: 32 characters of A-Z and 2-7."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add payload_digest and `original`, the largest id among the captures with the same payload.

    `captures` has id and payload. A null id is the smallest, a null payload is empty.
    """
    captures = captures.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("payload_digest", base32_sha1(F.col("payload")))
    headers = staged(captures.groupBy("payload_digest").agg(F.max("id").alias("original"), F.count("*").alias("_size")), "archive_headers")
    return join_groups(captures, headers, "payload_digest", "_size")


def _one_line(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(captures: DataFrame, path: str, id_prefix: str = "urn:capture:") -> None:
    """Write one record per capture (id, uri, payload) to archives at `path`, each payload once.

    The capture with the largest id keeps the payload. Rows that repeat its id keep theirs too. A
    null uri is left out, and line breaks in it are escaped.
    """
    rows = with_originals(captures.select("id", "uri", F.col("payload").cast("binary").alias("payload")))
    is_response = F.col("id").eqNullSafe(F.col("original"))
    named = lambda column: F.concat(F.lit(f"<{id_prefix}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(GAP))
    kept = F.when(is_response, F.col("payload").cast("string")).otherwise("")
    length = F.octet_length(http) + F.octet_length(kept)
    record = F.concat(
        F.lit(f"{MARK}1\r\n"),
        _header("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        _header("WARC-Record-ID", named("id")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", _one_line(F.col("uri"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Profile", F.when(~is_response, SAME_PAYLOAD)),
        _header("WARC-Refers-To", F.when(~is_response, named("original"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", length.cast("string")), F.lit("\r\n"), http, kept)
    rows.select(record).write.option("compression", "gzip").option("lineSep", GAP).text(path)


class RecordReader:
    """Puts the pieces between marks together into records: (headers by lower-case name, block)."""

    def __init__(self):
        self.pieces, self.size, self.need, self.headers = [], 0, None, {}

    def add(self, piece: bytes) -> tuple[dict, bytes] | None:
        """Take the next piece of a file; return a record when it is complete."""
        if self.pieces:
            piece = MARK.encode() + piece
        elif not piece.strip():
            return None
        self.pieces.append(piece)
        self.size += len(piece)
        if self.need is None:
            head, gap, _ = b"".join(self.pieces).partition(GAP.encode())
            if not gap:
                return None
            lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
            self.headers = {name.strip().lower(): value.strip() for name, _, value in lines}
            self.start = len(head) + len(gap)
            self.need = self.start + int(self.headers.get("content-length", 0))
        return self.finish() if self.size >= self.need else None

    def finish(self) -> tuple[dict, bytes] | None:
        """What has been read of the current record, or None."""
        done = None if self.need is None else (self.headers, b"".join(self.pieces)[self.start:self.need])
        self.__init__()
        return done


def _row(headers: dict, block: bytes) -> tuple:
    kind = headers.get("content-type", "")
    payload = block.partition(GAP.encode())[2] if kind.startswith("application/http") else block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return (headers.get("warc-type"), bare("warc-record-id"), bare("warc-target-uri"), headers.get("warc-date"), digest,
            bare("warc-refers-to"), kind, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row (RECORDS) per record of the gzip-compressed archives at `path`.

    A file is read by one task in order. `payload` is what follows the HTTP headers, if there are any. A
    record that its file cuts short comes with what there is of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, file = RecordReader(), None
        for batch in batches:
            done = []
            for piece, name in zip(batch.column(0), batch.column(1).to_pylist()):
                if name != file:
                    done.append(reader.finish())
                    file = name
                done.append(reader.add(piece.as_py()))
            yield _batch([_row(*r) for r in done if r])
        last = reader.finish()
        if last:
            yield _batch([_row(*last)])

    pieces = spark.read.option("lineSep", MARK).text(path)
    return pieces.select(F.col("value").cast("binary"), F.col("_metadata.file_path")).mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in RECORDS.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if t == "binary" else pa.string()) for c, t in zip(columns, types)], list(names))


def resolved_records(records: DataFrame) -> DataFrame:
    """Records without payload, with payload_bytes; a revisit has the size and digest of its original."""
    own = F.struct(F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = staged(records.select("record_type", "record_id", "target_uri", "refers_to", own.alias("own"),
                                    F.coalesce("refers_to", "record_id").alias("_response")), "archive_headers")
    responses = staged(headers.groupBy("_response").agg(
        F.max(F.when(F.col("record_type") != "revisit", F.col("own"))).alias("original"), F.count("*").alias("_size")), "archive_responses")
    return join_groups(headers, responses, "_response", "_size").select("record_type", "record_id", "target_uri", "refers_to", "original.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, and tell from these what became of each page."""
    path = new_output_dir(spark, "web_archive")
    pages = table(spark, data_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), whole_text("html").alias("payload")), path, "urn:page:")
    page = lambda name: F.substring_index(name, ":", -1).try_cast("long")
    return resolved_records(read_archives(spark, path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


# Runs inside Python workers, which may not have this package: pickle it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
