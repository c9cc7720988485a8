"""Spells of too high a temperature in the readings of each device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.operators.ordering import number_by_date


def temperature_spells(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """Each unbroken run of readings above `limit`: its start, end, number of readings and peak.

    Readings are numbered twice, among all of a device and among its hot ones. Within a spell both
    numbers rise together, so their difference tells spells apart. The numbering is split by day,
    so a device with very many readings does not fill one task.
    """
    order = ["reading_ts", "msg_id"]
    known = readings.where("device_id is not null and has_temperature").select("device_id", "msg_id", "reading_ts", "temperature")
    all_rows = number_by_date(known, ["device_id"], "reading_ts", order).withColumnRenamed("row_no", "place")
    hot = number_by_date(all_rows.where(F.col("temperature") > limit), ["device_id"], "reading_ts", order)
    spells = hot.groupBy("device_id", (F.col("place") - F.col("row_no")).alias("spell")).agg(
        F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"),
        F.count("*").alias("readings"), F.max("temperature").alias("peak"))
    number = F.row_number().over(Window.partitionBy("device_id").orderBy("spell"))
    return spells.select("device_id", number.alias("excursion_no"), "first_ts", "last_ts", "readings", "peak")
