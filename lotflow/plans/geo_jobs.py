"""Jobs for the map: geocoded cities and points, movements, journeys and batch flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotflow.operators import geo
from lotflow.sources.lookups import read_city_coords
from lotflow.sources.stages import load_stages


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_cities(load_stages(spark, data_dir).events(), read_city_coords(spark, data_dir))


def stage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.stage_points(load_stages(spark, data_dir).events(), read_city_coords(spark, data_dir))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.movements(load_stages(spark, data_dir).events())


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.journey_summary(load_stages(spark, data_dir).events())


def batch_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.batch_flow(load_stages(spark, data_dir).events(), read_city_coords(spark, data_dir), "all")
