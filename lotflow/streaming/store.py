"""The telemetry store: one table of readings, one device registry and the latest reading per device.

Three feeds are read as streams: sensor messages (feed 1), GPS webhooks (2) and tracker exports (3).
Each micro-batch is parsed as it is appended to the readings; the registry and the latest readings
are then brought up to date from what was stored. No batch is held in memory. It has a folder of its own in the table of readings, so a batch
that is replayed after a stop replaces itself and nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotflow.session import read_or_empty
from lotflow.streaming import telemetry as T
from lotflow.streaming.keyed_table import KeyedTable

SENSORS, WEBHOOKS, EXPORTS = 1, 2, 3
VALUES = "latitude double, longitude double, speed double, temperature double, humidity double, battery_level double"
# event_ts is the device's own time, which only sensor messages have; name and status come with webhooks.
READINGS = f"source_id long, position_no int, device_id string, ts timestamp, {VALUES}, event_ts timestamp, name string, status string"
LATEST = f"device_id string, feed int, source_id long, position_no int, ts timestamp, {VALUES}"
DEVICES = "device_id string, name string, status string, time timestamp, src int, src_id long, elem long"


def _in_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Rows with the columns of `schema`; those that they lack are null."""
    fields = (field.split() for field in schema.split(", "))
    return rows.select(*(F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in fields))


class TelemetryStore:
    """All tables and stream checkpoints live below `place`."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place
        self.latest = KeyedTable(spark, f"{place}/latest", LATEST, "device_id", ["ts", "feed", "source_id", "position_no"])
        self.devices = KeyedTable(spark, f"{place}/devices", DEVICES, "device_id", ["time", "src", "src_id", "elem"])

    def ingest_sensors(self, messages: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Also counts the dropped messages of each micro-batch by reason."""
        def store(batch: DataFrame, batch_id: int) -> None:
            seen = Observation()
            told_apart = T.classify_sensor(batch).observe(seen, *(F.count_if(F.col("drop_reason") == reason).alias(reason) for reason in T.DROP_REASONS))
            self._append(SENSORS, batch_id, T.readings_of(told_apart).withColumnsRenamed({"msg_id": "source_id", "reading_ts": "event_ts"}))
            counts = [(reason, seen.get[reason]) for reason in T.DROP_REASONS if seen.get[reason]]
            dropped = self.spark.createDataFrame(counts, "drop_reason string, messages long")
            dropped.coalesce(1).write.mode("overwrite").parquet(f"{self.place}/dropped/stream_batch={batch_id}")
        return self._start(messages, SENSORS, store, available_now)

    def ingest_webhooks(self, hooks: DataFrame, available_now: bool = True) -> StreamingQuery:
        def store(batch: DataFrame, batch_id: int) -> None:
            stored = self._append(WEBHOOKS, batch_id, T.gps_events(batch).withColumnRenamed("hook_id", "source_id"))
            self.devices.upsert(T.webhook_devices(stored.withColumnRenamed("source_id", "hook_id")))
        return self._start(hooks, WEBHOOKS, store, available_now)

    def ingest_exports(self, exports: DataFrame, available_now: bool = True) -> StreamingQuery:
        def store(batch: DataFrame, batch_id: int) -> None:
            self._append(EXPORTS, batch_id, T.export_readings(batch).withColumnRenamed("export_id", "source_id"))
            self.devices.upsert(T.export_devices(batch))
        return self._start(exports, EXPORTS, store, available_now)

    def _start(self, feed_rows: DataFrame, feed: int, store: Callable, available_now: bool) -> StreamingQuery:
        writer = feed_rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.place}/checkpoints/feed={feed}")
        return T.trigger(writer, available_now).start()

    def _append(self, feed: int, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store readings and return those that name a device, as stored."""
        if "position_no" not in rows.columns:
            rows = rows.withColumn("position_no", F.lit(1))
        path = f"{self.place}/readings/feed={feed}/stream_batch={batch_id}"
        _in_schema(rows, READINGS).write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(READINGS).parquet(path).where("device_id is not null")
        self.latest.upsert(stored.withColumn("feed", F.lit(feed)))
        return stored

    def readings(self) -> DataFrame:
        """All stored readings, with their feed. Reading one feed touches only its files."""
        return self._stored("readings", "feed int, stream_batch long", READINGS)

    def dropped(self) -> DataFrame:
        """(drop_reason, messages) of the sensor messages that were not stored."""
        rows = self._stored("dropped", "stream_batch long", "drop_reason string, messages long")
        return rows.groupBy("drop_reason").agg(F.sum("messages").alias("messages"))

    def _stored(self, table: str, folders: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.place}/{table}", f"{schema}, {folders}")
