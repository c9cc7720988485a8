"""Stage files as users upload them: encodings, header wording and records of CSV bytes.

Uploads arrive as rows with a file's bytes. A file's bytes fit into one task; the work is spread
over the files, and records are sent on while their file is still being read.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import clean_key, parse_date, to_quantity

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# The wordings by which a header is known, letters only, the surest first.
HEADER_TERMS = {
    "batch_id": ("batchid", "lotno"),
    "date": ("date",),
    "manufacturing_date": ("manufacturingdate", "mfgdate"),
    "dispatch_date": ("dispatchdate", "shipdate"),
    "receipt_date": ("receiptdate", "arrivaldate"),
    "stock_date": ("stockasondate", "stockdate"),
    "retailer_name": ("retailername", "storename"),
    "received_quantity": ("receivedquantity", "receivedqty"),
    "city": ("city", "location"),
}
# A misspelt header may differ from a term of this length by so many letters.
MISSPELT_LENGTH, MISSPELT_LETTERS = 7, 2
# Dates in the order in which a file's own date is looked for.
DATE_FIELDS = ("manufacturing_date", "dispatch_date", "receipt_date", "stock_date", "date")


def _encoding() -> Column:
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    marked = F.substring("content", 1, 3) == F.lit(BYTE_ORDER_MARK)
    return F.when(valid & marked, "utf-8-sig").when(valid, "utf-8").otherwise("latin1").alias("encoding")


def detect_encodings(uploads: DataFrame) -> DataFrame:
    """Per upload: utf-8-sig (valid, with a byte-order mark), utf-8 (valid) or latin1."""
    return uploads.select("upload_id", _encoding())


def _edits(a: str, b: str) -> int:
    """Single-letter insertions, deletions and replacements that turn `a` into `b`."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def match_field(headers: list[str], field: str) -> tuple[int, int] | None:
    """Which header serves a field, by position, and how: 1 same, 2 containing, 3 misspelt."""
    letters = [re.sub("[^a-z]", "", h.lower()) for h in headers]
    terms = HEADER_TERMS[field]
    for term in terms:
        if term in letters:
            return letters.index(term), 1
    for at, header in enumerate(letters):
        if any(term in header for term in terms):
            return at, 2
    close = [(_edits(header, term), at) for at, header in enumerate(letters) for term in terms
             if len(term) >= MISSPELT_LENGTH and abs(len(header) - len(term)) <= MISSPELT_LETTERS]
    if close and min(close)[0] <= MISSPELT_LETTERS:
        return min(close)[1], 3
    return None


def _records(content: bytes, encoding: str) -> Iterator[list[str]]:
    """The records of a file, header first, without empty lines."""
    csv.field_size_limit(1 << 31)
    text = io.TextIOWrapper(io.BytesIO(content or b""), encoding=encoding, newline="")
    return (record for record in csv.reader(text) if record)


def match_headers(uploads: DataFrame) -> DataFrame:
    """Per upload and logical field: the header that serves it and the tier of the match, or nulls."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for upload in batch.to_pylist():
                headers = next(_records(upload["content"], upload["encoding"]), [])
                for field in HEADER_TERMS:
                    found = match_field(headers, field)
                    rows.append({"upload_id": upload["upload_id"], "field": field,
                                 "header": found and headers[found[0]], "tier": found and found[1]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("upload_id", pa.int64()), ("field", pa.string()), ("header", pa.string()), ("tier", pa.int32())]))

    return uploads.select("upload_id", "content", _encoding()).mapInArrow(match, "upload_id long, field string, header string, tier int")


def column_positions(headers: list[str]) -> dict[str, int | None]:
    """The position of each stage column among an upload's headers."""
    def matched(*fields: str) -> int | None:
        return next((found[0] for f in fields if (found := match_field(headers, f))), None)

    def naming(*words: str, but: str = "\0") -> int | None:
        return next((i for i, h in enumerate(headers) if any(w in h.lower() for w in words) and but not in h.lower()), None)

    return {"batch_id": matched("batch_id"), "dealer": naming("dealer"), "retailer": matched("retailer_name"), "city": matched("city"),
            "product": naming("product", but="category"), "category": naming("category"), "event_date": matched(*DATE_FIELDS),
            "qty": naming("quantity", "qty"), "stock": naming("stock", but="date")}


# Records that are held at once while a file is read.
CHUNK = 10_000
COLUMNS = ("batch_id", "dealer", "retailer", "city", "product", "category", "event_date", "qty", "stock")


def upload_records(uploads: DataFrame) -> DataFrame:
    """Every record after the header as text, numbered from 1 in file order.

    A record with more fields than the header has them in `rejected`, and its columns are null.
    """
    texts = [(c, pa.string()) for c in COLUMNS]
    schema = pa.schema([("upload_id", pa.int64()), ("stage", pa.string()), ("row_no", pa.int64()), *texts, ("rejected", pa.list_(pa.string()))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload in batch.to_pylist():
                records = _records(upload["content"], upload["encoding"])
                headers = next(records, [])
                at, number = column_positions(headers), 0
                while chunk := list(itertools.islice(records, CHUNK)):
                    rows = []
                    for number, record in enumerate(chunk, number + 1):
                        row = {"upload_id": upload["upload_id"], "stage": upload["stage"], "row_no": number}
                        if len(record) > len(headers):
                            row["rejected"] = record
                        else:
                            row |= {c: record[i] for c, i in at.items() if i is not None and i < len(record)}
                        rows.append(row)
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{c} string" for c in COLUMNS)
    return uploads.select("upload_id", "stage", "content", _encoding()).mapInArrow(parse, f"upload_id long, stage string, row_no long, {columns}, rejected array<string>")


def conform_records(records: DataFrame) -> DataFrame:
    """Accepted records with the types and reading rules of the stage tables."""
    names = [clean_key(F.col(c)).alias(c) for c in COLUMNS[:6]]
    return records.where("rejected is null").select(
        "upload_id", "row_no", "stage", *names, parse_date(F.col("event_date")).alias("event_date"),
        to_quantity(F.col("qty")).alias("qty"), to_quantity(F.col("stock")).alias("stock"))


# Functions of this module run inside Python workers, which may not have it: pickle them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
