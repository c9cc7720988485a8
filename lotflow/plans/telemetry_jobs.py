"""Jobs for telemetry: stream each feed into stored tables and return what they hold.

The jobs share one telemetry store per input folder. Each takes in what has arrived in its feeds
since the last run, waits for that, and returns the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators.excursions import temperature_spells
from lotflow.session import read_or_empty, table_place
from lotflow.streaming import telemetry as T
from lotflow.streaming.store import EXPORTS, SENSORS, WEBHOOKS, TelemetryStore
from lotflow.streaming.temperature_log import TemperatureLog

VALUES = ["latitude", "longitude", "speed", "temperature", "humidity", "battery_level"]


def _source(data_dir: str, table: str) -> str:
    # An exact-match glob: works whether the table is one file or a folder of files.
    return f"{data_dir}/{table}.parque[t]"


def _store(spark: SparkSession, data_dir: str, *feeds: int) -> TelemetryStore:
    """The store of this folder, after these feeds have taken in what has arrived."""
    store = TelemetryStore(spark, table_place(spark, data_dir, "telemetry"))
    read = lambda table, schema: T.read_stream(spark, _source(data_dir, table), schema)
    start = {
        SENSORS: lambda: store.ingest_sensors(read("sensor_messages", T.SENSOR_SCHEMA)),
        WEBHOOKS: lambda: store.ingest_webhooks(read("gps_webhooks", T.WEBHOOK_SCHEMA)),
        EXPORTS: lambda: store.ingest_exports(read("tracker_exports", T.EXPORT_SCHEMA)),
    }
    for query in [start[feed]() for feed in feeds]:
        query.awaitTermination()
    return store


def telemetry_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings of all feeds in one table."""
    return _store(spark, data_dir, SENSORS, WEBHOOKS, EXPORTS).readings().select("feed", "source_id", "position_no", "device_id", "ts", *VALUES)


def sensor_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _store(spark, data_dir, SENSORS).readings().where(F.col("feed") == SENSORS)
    return rows.select(F.col("source_id").alias("msg_id"), "device_id", F.col("event_ts").alias("reading_ts"), "ts", *VALUES)


def sensor_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, SENSORS).dropped()


def gps_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _store(spark, data_dir, WEBHOOKS).readings().where(F.col("feed") == WEBHOOKS)
    return rows.select(F.col("source_id").alias("hook_id"), "device_id", "name", "status", "ts", *VALUES)


def tracker_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _store(spark, data_dir, EXPORTS).readings().where(F.col("feed") == EXPORTS)
    return rows.select(F.col("source_id").alias("export_id"), "position_no", "device_id", "ts", *VALUES)


def device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    devices = _store(spark, data_dir, WEBHOOKS, EXPORTS).devices.read()
    return devices.select("device_id", "name", "status", F.col("time").alias("last_update"))


def latest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, SENSORS, WEBHOOKS, EXPORTS).latest.read().select("device_id", "feed", "ts", *VALUES)


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = spark.read.schema(T.SENSOR_SCHEMA).parquet(f"{data_dir}/sensor_messages.parquet")
    return temperature_spells(T.sensor_readings(messages))


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = table_place(spark, data_dir, "temperature_alerts")
    stream = T.read_stream(spark, _source(data_dir, "sensor_messages"), T.SENSOR_SCHEMA)
    T.start_alerts(stream, f"{base}/alerts", f"{base}/_chk").awaitTermination()
    schema = T.temperature_alerts(T.sensor_readings(spark.createDataFrame([], T.SENSOR_SCHEMA))).schema
    return read_or_empty(spark, f"{base}/alerts", schema)


def temperature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures of each device and hour, once the readings that have arrived are taken in."""
    log = TemperatureLog(spark, table_place(spark, data_dir, "temperature_log"))
    log.ingest(T.read_stream(spark, _source(data_dir, "sensor_messages"), T.SENSOR_SCHEMA)).awaitTermination()
    return log.hours.read()
