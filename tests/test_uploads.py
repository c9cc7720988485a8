"""Uploaded files: encodings, header wording and records. All files are made up for the test."""

from lotflow.plans import upload_jobs
from lotflow.session import read_published, table_place
from lotflow.sources import uploads

FILES = {
    1: 'Lot No,"Store Name",Town Location,Arrival Date,Received Qty\r\nBF1," Shop, A ",Pune,4-3-2024,12\r\n\r\nBF2,Shop B,Agra,31-02-2024,abc,extra\r\nBF3,"two\nlines"'.encode(),
    2: b"\xef\xbb\xbfbatch_id,rs_stock,rs_stock_as_on_date\nBF1,5,2024-03-04\n",
    3: "Batch Id,Dealer\nBF1,Bogotá\n".encode("latin-1"),
    4: b"",
    5: b"Recieved Quantity,Dispatch Dte\n",
    6: b"\xef\xbb\xbfa\xff",
}


def _table(spark):
    return spark.createDataFrame([(i, "retailer_receipt", bytearray(c)) for i, c in FILES.items()], "upload_id long, stage string, content binary")


def test_encodings(spark):
    got = {r.upload_id: r.encoding for r in uploads.detect_encodings(_table(spark)).collect()}
    assert got == {1: "utf-8", 2: "utf-8-sig", 3: "latin1", 4: "utf-8", 5: "utf-8", 6: "latin1"}


def test_headers_match_by_wording(spark):
    rows = uploads.match_headers(_table(spark)).collect()
    got = {(r.upload_id, r.field): (r.header, r.tier) for r in rows}
    assert len(rows) == len(FILES) * 9
    assert got[1, "batch_id"] == ("Lot No", 1) and got[1, "retailer_name"] == ("Store Name", 1)
    assert got[1, "city"] == ("Town Location", 2) and got[1, "date"] == ("Arrival Date", 2)
    assert got[2, "stock_date"] == ("rs_stock_as_on_date", 2)
    assert got[5, "received_quantity"] == ("Recieved Quantity", 3) and got[5, "dispatch_date"] == ("Dispatch Dte", 3)
    assert got[4, "city"] == (None, None)


def test_long_files_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(uploads, "CHUNK", 7)
    content = "batch_id,city\n" + "".join(f"B{i},x{',extra' if i % 10 == 0 else ''}\n" for i in range(1, 51))
    table = spark.createDataFrame([(1, "dealer_receipt", bytearray(content.encode()))], "upload_id long, stage string, content binary")
    rows = uploads.upload_records(table).collect()
    assert [(r.row_no, r.batch_id) for r in rows] == [(i, None if i % 10 == 0 else f"B{i}") for i in range(1, 51)]


def test_ingest_keeps_rejects_aside_and_replaces_on_rerun(spark, tmp_path):
    folder = str(tmp_path)
    _table(spark).write.parquet(f"{folder}/stage_uploads.parquet")
    for _ in range(2):
        rows = {(r.upload_id, r.row_no): r for r in upload_jobs.ingest_uploads(spark, folder).collect()}
    assert set(rows) == {(1, 1), (1, 3), (2, 1), (3, 1)}
    first = rows[1, 1]
    assert (first.batch_id, first.retailer, first.city, str(first.event_date), first.qty) == ("BF1", "Shop, A", "Pune", "2024-03-04", 12.0)
    assert rows[1, 3].retailer == "two\nlines" and rows[1, 3].qty is None
    assert (rows[2, 1].stock, str(rows[2, 1].event_date)) == (5.0, "2024-03-04") and rows[3, 1].dealer == "Bogotá"
    place = table_place(spark, folder, "uploads")
    assert [(r.row_no, len(r.rejected)) for r in read_published(spark, f"{place}/rejects").collect()] == [(2, 6)]
    assert {r.upload_id: (r.accepted, r.rejected) for r in read_published(spark, f"{place}/counts").collect()}[1] == (2, 1)
