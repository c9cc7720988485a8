"""Streams give the same rows as the batch form, also across a stop and restart."""

import os

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from lotflow.streaming import telemetry as T
from lotflow.streaming.keyed_table import KeyedTable, newest_rows
from lotflow.streaming.store import EXPORTS, SENSORS, WEBHOOKS, TelemetryStore


def _tables(spark, folder):
    read = lambda name, schema: spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))
    return (read("sensor_messages", T.SENSOR_SCHEMA), read("gps_webhooks", T.WEBHOOK_SCHEMA), read("tracker_exports", T.EXPORT_SCHEMA))


def _ingest(spark, sources, place):
    """Take in what has arrived, one file at a time."""
    store = TelemetryStore(spark, place)
    start = (store.ingest_sensors, store.ingest_webhooks, store.ingest_exports)
    schemas = (T.SENSOR_SCHEMA, T.WEBHOOK_SCHEMA, T.EXPORT_SCHEMA)
    for query in [f(T.read_stream(spark, source, schema, max_files=1)) for f, source, schema in zip(start, sources, schemas)]:
        query.awaitTermination()
    return store


def _same(got, want):
    columns = want.columns
    return got.count() == want.count() and got.select(columns).exceptAll(want).count() == 0


def _expected_latest(store):
    return newest_rows(store.readings().where("device_id is not null").select(*store.latest.columns), "device_id", ["ts", "feed", "source_id", "position_no"])


def test_store_neither_loses_nor_repeats_over_restarts(spark, sf0001, tmp_path):
    tables, place = _tables(spark, sf0001), str(tmp_path / "store")
    sources = [str(tmp_path / f"source{i}") for i in range(3)]
    for part in range(2):
        for df, source in zip(tables, sources):
            df.where(F.pmod(F.col(df.columns[0]), F.lit(2)) == part).repartition(2).write.mode("append").parquet(source)
        store = _ingest(spark, sources, place)
        assert _same(store.latest.read(), _expected_latest(store))
        if part == 0:
            # as if the stream had been stopped before it noted its last batch; and old exports are tidied away
            commits = sorted((tmp_path / "store/checkpoints/feed=1/commits").glob("[0-9]*"), key=lambda p: int(p.name))
            commits[-1].unlink()
            (commits[-1].parent / f".{commits[-1].name}.crc").unlink()
            for file in (tmp_path / "source2").glob("*.parquet"):
                file.unlink()
    sensors, hooks, exports = T.sensor_readings(tables[0]), T.gps_events(tables[1]), T.export_readings(tables[2])
    rows = store.readings()
    feed = lambda n, **names: rows.where(F.col("feed") == n).withColumnsRenamed(names)
    assert _same(feed(SENSORS, source_id="msg_id", event_ts="reading_ts"), sensors.drop("has_temperature"))
    assert _same(feed(WEBHOOKS, source_id="hook_id"), hooks)
    assert _same(feed(EXPORTS, source_id="export_id"), exports)
    assert sum(r.messages for r in store.dropped().collect()) == tables[0].count() - sensors.count()
    updates = T.webhook_devices(hooks).unionByName(T.export_devices(tables[2]))
    assert _same(store.devices.read(), newest_rows(updates, "device_id", ["time", "src", "src_id", "elem"]))


def test_feeds_are_not_held_in_memory(spark, sf0001, tmp_path, monkeypatch):
    held = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    messages, hooks, exports = _tables(spark, sf0001)
    sources = [str(tmp_path / f"source{i}") for i in range(3)]
    for df, source in zip((messages, hooks, exports), sources):
        df.write.parquet(source)
    _ingest(spark, sources, str(tmp_path / "store"))
    # only the newest row of each device
    assert held and all("device_id" in columns and "payload" not in columns and "event_ts" not in columns for columns in held)


def test_one_changed_key_rewrites_one_bucket_and_late_updates_lose(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k string, at int, v string", "k", ["at"], buckets=8)
    rows = lambda *r: spark.createDataFrame(list(r), "v string, at int, k string")
    assert table.read().count() == 0
    table.upsert(rows(*((f"v{i}", 5, f"k{i}") for i in range(100)), ("none", 1, None)))
    first = {p.name for p in (tmp_path / "t/version=0").glob("bucket=*")}
    table.upsert(rows(("late", 4, "k1"), ("old", 6, "k1"), ("new", 7, "k1")))
    table.upsert(rows())
    # a version that was never completed does not count
    spark.createDataFrame([("k1", 9, "lost")], "k string, at int, v string").write.parquet(str(tmp_path / "t/version=2/bucket=0"))
    found = {r.k: r.v for r in table.read().collect()}
    assert found == {f"k{i}": f"v{i}" for i in range(100)} | {"k1": "new", None: "none"}
    assert len(first) == 8 and len(list((tmp_path / "t/version=1").glob("bucket=*"))) == 1
    table.upsert(rows(("late", 2, "k1"), ("v", 1, "k200")))
    assert {r.k: r.v for r in table.read().collect()} == found | {"k200": "v"}


def test_messages_made_up_for_the_test(spark):
    # invented payloads covering each parsing rule
    rows = [(1, "supply_chain/sensors/D1", '{"device_id": "A", "timestamp": "2025-01-01 10:00:00", "temp": 30.0}', None),
            (2, "supply_chain/sensors/D2", '{"temperature": 30.5}', None),
            (3, "supply_chain/sensors", '{"humidity": 40}', None),
            (4, "other/sensors/D3", '{"temperature": 50}', None),
            (5, "supply_chain/sensors/D4", '{"temperature": 5', None),
            (6, "supply_chain/sensors/D5", "", None),
            (7, "supply_chain/sensors/D6", '{"timestamp": "bad"}', None)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, payload string, received_at timestamp") \
        .withColumn("received_at", F.to_timestamp(F.lit("2025-01-02 00:00:00")))
    r = {x.msg_id: x for x in T.sensor_readings(df).collect()}
    assert sorted(r) == [1, 2, 3, 7]
    assert (r[1].device_id, r[1].temperature, str(r[1].reading_ts)) == ("A", 30.0, "2025-01-01 10:00:00")
    assert (r[2].device_id, r[3].device_id, r[3].temperature, r[3].humidity) == ("D2", None, 0.0, 40.0)
    assert str(r[7].reading_ts) == "2025-01-02 00:00:00"
    alerts = [a.msg_id for a in T.temperature_alerts(T.sensor_readings(df)).collect()]
    assert alerts == [2]
