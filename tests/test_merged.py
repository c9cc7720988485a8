"""Stage rows merged with uploaded files, and hourly temperatures. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from lotflow.sources.merged import MergedStages
from lotflow.streaming import telemetry as T
from lotflow.streaming.temperature_log import TemperatureLog
from tests.stage_rows import stages_from

STAGES = {"dealer_receipt": [("B1", "D", "Pune", "01-02-2024", "5"), ("B1", "D", "Pune", "01-02-2024", "5"), ("B2", "D", "Pune", "x", None), (None, "D", "Pune", "x", "9")]}


def _uploads(spark, *files):
    rows = [(i, stage, dt.datetime(2024, 5, i), bytearray(("batch_id,qty,receipt date\n" + text).encode())) for i, stage, text in files]
    return spark.createDataFrame(rows, "upload_id long, stage string, uploaded_at timestamp, content binary")


def _totals(merged):
    return {(r.batch_id, r.stage[:6]): (r.row_count, r.uploaded_count, r.qty, r.first_date and str(r.first_date)) for r in merged.totals.read().collect()}


def test_files_are_merged_once_and_only_their_batches_change(spark, tmp_path):
    merged = MergedStages(spark, str(tmp_path), buckets=4)
    merged.add_stages(stages_from(spark, STAGES).events())
    before = {("B1", "dealer"): (2, 0, 10.0, "2024-02-01"), ("B2", "dealer"): (1, 0, 0.0, None)}
    assert _totals(merged) == before
    first = (1, "dealer_receipt", "B1,7,2024-01-31\nB1,7,2024-01-31\n,1,\nB3,junk,\nB3,1,,too long\n")
    again, other = (2, *first[1:]), (3, "retailer_receipt", first[2])
    want = before | {("B1", "dealer"): (4, 2, 24.0, "2024-01-31"), ("B3", "dealer"): (1, 1, 0.0, None)}
    for files in ([first], [first, again]):
        merged.add_stages(stages_from(spark, STAGES).events())
        merged.add_uploads(_uploads(spark, *files))
        assert _totals(merged) == want
    untouched = merged.totals.read().where("batch_id = 'B2'").first()["load"]
    # stopped before the load was complete: its rows are on disk, but the list of its files is not
    merged.add_uploads(_uploads(spark, first, again, other))
    done = tmp_path / f"files/load={merged.loads()[-1]}"
    (done / "_SUCCESS").unlink()
    merged.add_uploads(_uploads(spark, first, again, other))
    assert _totals(merged) == want | {("B1", "retail"): (2, 2, 14.0, "2024-01-31"), ("B3", "retail"): (1, 1, 0.0, None)}
    assert merged.totals.read().where("batch_id = 'B2'").first()["load"] == untouched
    assert merged.rows().groupBy("upload_id").count().collect() and merged.rows().count() == 4 + 2 * 4


def test_late_and_repeated_readings_restate_their_hour(spark, tmp_path):
    body = lambda minute, value: f'{{"device_id": "A", "timestamp": "2025-01-01 10:{minute:02d}:00", "temp": {value}}}'
    loads = [[body(0, 30.0), body(5, 31.0), '{"device_id": "A"}', "junk"], [body(5, 31.0), body(59, 20.5), body(5, 32.0)]]
    log = TemperatureLog(spark, str(tmp_path / "log"))
    found = []
    for day, payloads in enumerate(loads, 2):
        rows = [(10 * day + i, "supply_chain/sensors/X", p, dt.datetime(2025, 1, day)) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, T.SENSOR_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        log.ingest(T.read_stream(spark, str(tmp_path / "in"), T.SENSOR_SCHEMA)).awaitTermination()
        found.append(tuple(log.hours.read().select(F.date_format("hour", "HH:mm"), "readings", "min_temp", "avg_temp", "max_temp", "too_warm").first()))
        if day == 2:  # as if the stream had been stopped before it noted this batch
            for name in ("0", ".0.crc"):
                (tmp_path / "log/checkpoint/commits" / name).unlink()
    assert found == [("10:00", 2, 30.0, 30.5, 31.0, 1), ("10:00", 4, 20.5, 28.375, 32.0, 2)]
    assert log.hours.read().count() == 1
