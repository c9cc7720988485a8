"""Hourly temperatures of each device, corrected whenever late readings arrive.

Each micro-batch is appended to the readings of its days. The hours that it touches are then
computed again from all their stored readings, in which a reading that was delivered twice, or
stored twice after a stop, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotflow.streaming import telemetry as T
from lotflow.streaming.keyed_table import KeyedTable

READINGS = "device_id string, reading_ts timestamp, payload_sha256 string, temperature double, hour timestamp"
HOURS = "device_id string, hour timestamp, readings long, min_temp double, avg_temp double, max_temp double, too_warm long"


def _day(time: str):
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def temperatures(messages: DataFrame) -> DataFrame:
    """The temperature readings of known devices, with a digest of the payload and the UTC hour they belong to."""
    rows = T.readings_of(T.classify_sensor(messages), "payload").where("has_temperature and device_id is not null and reading_ts is not null")
    seconds = F.unix_seconds("reading_ts")
    return rows.select("device_id", "reading_ts", F.sha2("payload", 256).alias("payload_sha256"), "temperature",
                       F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"))


def hourly(readings: DataFrame, limit: float = T.TEMPERATURE_LIMIT) -> DataFrame:
    """Number, least, mean and greatest temperature per device and hour, and how many are above `limit`."""
    once = readings.dropDuplicates(["device_id", "reading_ts", "payload_sha256"])
    return once.groupBy("device_id", "hour").agg(
        F.count("*").alias("readings"), F.min("temperature").alias("min_temp"), F.round(F.avg("temperature"), 6).alias("avg_temp"),
        F.max("temperature").alias("max_temp"), F.count_if(F.col("temperature") > limit).alias("too_warm"))


class TemperatureLog:
    """Readings, hours and the stream's checkpoint live below `place`."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place
        # An hour only gains readings, so the row with the most is the newest. Days are the buckets.
        self.hours = KeyedTable(spark, f"{place}/hours", HOURS, ["device_id", "hour"], ["readings"], bucket=_day("hour"))

    def ingest(self, messages: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = messages.writeStream.foreachBatch(self._store).option("checkpointLocation", f"{self.place}/checkpoint")
        return T.trigger(writer, available_now).start()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        fresh = temperatures(batch).persist()
        fresh.withColumn("day", _day("hour")).repartition("day", "device_id").write.mode("append").partitionBy("day").parquet(f"{self.place}/readings")
        days = [r["day"] for r in fresh.select(_day("hour").alias("day")).distinct().collect()]
        if days:
            stored = self.spark.read.schema(READINGS).parquet(*(f"{self.place}/readings/day={day}" for day in days))
            self.hours.upsert(hourly(stored.join(fresh.select("device_id", "hour").distinct(), ["device_id", "hour"], "left_semi")))
        fresh.unpersist()
