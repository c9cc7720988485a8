"""Telemetry: parse sensor messages, GPS webhooks and tracker exports into readings.

The parse functions (`sensor_readings`, `gps_events`, `export_readings`, `export_devices`)
are plain DataFrame transformations, so the same code runs on a batch table or a stream.
`lotflow.streaming.store` appends them to the stored tables; `start_alerts` is a stream of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

SENSOR_SCHEMA = StructType([
    StructField("msg_id", LongType()), StructField("topic", StringType()),
    StructField("payload", StringType()), StructField("received_at", TimestampType()),
])
WEBHOOK_SCHEMA = StructType([
    StructField("hook_id", LongType()), StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])
EXPORT_SCHEMA = StructType([
    StructField("export_id", LongType()), StructField("pulled_at", TimestampType()),
    StructField("devices_json", StringType()), StructField("positions_json", StringType()),
])

DROP_REASONS = OFF_TOPIC, NOT_JSON_OBJECT = "off_topic", "not_json_object"
SENSOR_TOPIC = "supply_chain/sensors"
TEMPERATURE_LIMIT = 30.0

_JSON_OBJECT = MapType(StringType(), StringType())
_BODY = StructType([
    StructField("device", StructType([StructField("id", LongType()), StructField("name", StringType()),
                                      StructField("status", StringType())])),
    StructField("position", StructType([
        StructField("deviceId", LongType()), StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()), StructField("speed", DoubleType()),
        StructField("attributes", StructType([StructField("batteryLevel", DoubleType())]))])),
])
_POSITIONS = ArrayType(StructType([
    StructField("deviceId", LongType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("speed", DoubleType()),
    StructField("attributes", StructType([StructField("temp", DoubleType()), StructField("humidity", DoubleType()),
                                          StructField("batteryLevel", DoubleType())])),
]))
_DEVICES = ArrayType(StructType([StructField("id", LongType()), StructField("name", StringType()),
                                 StructField("status", StringType())]))


def _utc_timestamp(text: Column) -> Column:
    """ISO text with 'T' or a space, read as UTC whatever the session time zone; else null."""
    iso = F.regexp_replace(F.trim(text), r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ", "$1T")
    return F.concat(iso, F.lit("Z")).try_cast("timestamp")


def _number(m: Column, key: str) -> Column:
    return m[key].try_cast("double")


# ------------------------------------------------------------------------------- sensors

def classify_sensor(messages: DataFrame) -> DataFrame:
    """Messages with `drop_reason` (null when kept): off_topic or not_json_object."""
    m = F.from_json("payload", _JSON_OBJECT)
    topic = F.col("topic")
    on_topic = (topic == SENSOR_TOPIC) | topic.startswith(SENSOR_TOPIC + "/")
    reason = F.when(~on_topic | topic.isNull(), OFF_TOPIC).when(m.isNull(), NOT_JSON_OBJECT)
    return messages.withColumn("_m", m).withColumn("drop_reason", reason)


def sensor_readings(messages: DataFrame) -> DataFrame:
    """One reading per on-topic message whose payload is a JSON object (copies kept)."""
    return readings_of(classify_sensor(messages))


def readings_of(classified: DataFrame, *carried: str) -> DataFrame:
    """The readings among messages that `classify_sensor` has told apart, with the columns `carried` as they are."""
    c = classified.where(F.col("drop_reason").isNull())
    m = F.col("_m")
    parts = F.split(F.col("topic"), "/")
    device = F.coalesce(m["device_id"], F.when(F.size(parts) > 2, F.element_at(parts, -1)))
    temp = F.coalesce(_number(m, "temperature"), _number(m, "temp"))
    return c.select(
        "msg_id", device.alias("device_id"),
        F.coalesce(_utc_timestamp(m["timestamp"]), F.col("received_at")).alias("reading_ts"),
        F.col("received_at").alias("ts"),
        F.coalesce(temp, F.lit(0.0)).alias("temperature"),
        F.coalesce(_number(m, "humidity"), F.lit(0.0)).alias("humidity"),
        F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"), F.lit(0.0).alias("speed"),
        F.lit(0.0).alias("battery_level"), temp.isNotNull().alias("has_temperature"), *carried)


def temperature_alerts(readings: DataFrame, limit: float = TEMPERATURE_LIMIT) -> DataFrame:
    """Readings whose payload carried a temperature strictly above `limit`."""
    return readings.where(F.col("has_temperature") & (F.col("temperature") > limit)).select(
        "msg_id", "device_id", "reading_ts", "temperature")


# ------------------------------------------------------------------------------ webhooks

def gps_events(hooks: DataFrame) -> DataFrame:
    """One row per webhook body that is a non-empty JSON object: device fields and position."""
    obj = F.from_json("body", _JSON_OBJECT)
    b = F.from_json("body", _BODY)
    kept = hooks.where(obj.isNotNull() & (F.size(obj) > 0)).withColumn("_b", b)
    p = F.col("_b.position")
    return kept.select(
        "hook_id", F.col("_b.device.id").cast("string").alias("device_id"),
        F.col("_b.device.name").alias("name"), F.col("_b.device.status").alias("status"),
        F.col("received_at").alias("ts"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude"),
        p["speed"].alias("speed"), F.lit(0.0).alias("temperature"), F.lit(0.0).alias("humidity"),
        p["attributes"]["batteryLevel"].alias("battery_level"))


# ------------------------------------------------------------------------------- exports

def export_readings(exports: DataFrame) -> DataFrame:
    """One reading per position in each export, with 0 for missing attributes."""
    pos = exports.select("export_id", "pulled_at", F.posexplode(F.from_json("positions_json", _POSITIONS)).alias("i", "p"))
    a = F.col("p.attributes")
    return pos.select(
        "export_id", (F.col("i") + 1).cast("int").alias("position_no"),
        F.col("p.deviceId").cast("string").alias("device_id"), F.col("pulled_at").alias("ts"),
        F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"), F.col("p.speed").alias("speed"),
        F.coalesce(a["temp"], F.lit(0.0)).alias("temperature"), F.coalesce(a["humidity"], F.lit(0.0)).alias("humidity"),
        F.coalesce(a["batteryLevel"], F.lit(0.0)).alias("battery_level"))


def export_devices(exports: DataFrame) -> DataFrame:
    """Device updates listed in each export: defaults Unknown name and offline status."""
    d = exports.select("export_id", "pulled_at", F.posexplode(F.from_json("devices_json", _DEVICES)).alias("i", "d"))
    return d.select(F.col("d.id").cast("string").alias("device_id"),
                    F.coalesce(F.col("d.name"), F.lit("Unknown")).alias("name"),
                    F.coalesce(F.col("d.status"), F.lit("offline")).alias("status"),
                    F.col("pulled_at").alias("time"), F.lit(2).alias("src"),
                    F.col("export_id").alias("src_id"), F.col("i").cast("long").alias("elem"))


def webhook_devices(events: DataFrame) -> DataFrame:
    return events.where(F.col("device_id").isNotNull()).select(
        "device_id", "name", "status", F.col("ts").alias("time"), F.lit(1).alias("src"),
        F.col("hook_id").alias("src_id"), F.lit(0).cast("long").alias("elem"))


# ------------------------------------------------------------------------------ streams

def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Take in what is there and stop, or look for more every ten seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_alerts(messages: DataFrame, alerts_path: str, checkpoint: str, limit: float = TEMPERATURE_LIMIT,
                 available_now: bool = True) -> StreamingQuery:
    """Continuously append temperature alerts to a Parquet sink (exactly-once file sink)."""
    alerts = temperature_alerts(sensor_readings(messages), limit)
    return trigger(alerts.writeStream.format("parquet").option("path", alerts_path)
                    .option("checkpointLocation", checkpoint).outputMode("append"), available_now).start()
