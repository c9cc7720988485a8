"""Jobs for ingest profiling and batch tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import reconcile, trace
from lotflow.session import new_output_dir, publish, table_place
from lotflow.sources import anomaly_log, profile
from lotflow.sources.stages import (CONFORMED_COLUMNS, STAGE_NAMES, conform, load_raw_stages, load_stages)

# Parameters the jobs run with.
ENTITY_COLUMN, ENTITY_VALUE = "retailer", "Meridian Hypermart Central"
PICKER_TABLE, PICKER_COLUMN, PICKER_PAGE, PICKER_PER_PAGE = "retailer_stock", "rs_retailer_name", 2, 50
EXPORT_PRODUCT = "Full Cream Milk"
LOGGED_AT = "2025-07-01 00:00:00"


def conform_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one conformed table per stage, with a per-stage report of rows whose date or quantity
    did not parse, and return the conformed rows. A rerun publishes new versions of the tables."""
    place = table_place(spark, data_dir, "conformed")
    raw = load_raw_stages(spark, data_dir)
    publish(profile.conform_report(raw), f"{place}/parse_report")
    frames = [publish(conform(raw[s], s).select(*CONFORMED_COLUMNS), f"{place}/{s}") for s in STAGE_NAMES]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select(*CONFORMED_COLUMNS)


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.conform_report(load_raw_stages(spark, data_dir))


def stage_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.stage_validation(load_raw_stages(spark, data_dir))


def describe_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_stages(load_raw_stages(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw_stages(spark, data_dir)[PICKER_TABLE]
    return profile.distinct_values(raw, PICKER_COLUMN, PICKER_PAGE, PICKER_PER_PAGE)


def entity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.entity_scan(load_stages(spark, data_dir).events(), ENTITY_COLUMN, ENTITY_VALUE)


def export_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stage row of the batches whose first manufacturing row is the product."""
    from lotflow.operators.lifecycle import batch_header

    stages = load_stages(spark, data_dir)
    chosen = batch_header(stages.fm).where(F.col("product") == EXPORT_PRODUCT).select("batch_id")
    out = new_output_dir(spark, "export_batch_rows")
    profile.export_stage_rows(stages.events(), chosen, out)
    schema = ("line_no BIGINT, batch_id STRING, dealer STRING, retailer STRING, city STRING, "
              "product STRING, category STRING, event_date STRING, qty DOUBLE, stock DOUBLE, stage STRING")
    return spark.read.schema(schema).json(out).select(
        "stage", "line_no", "batch_id", "dealer", "retailer", "city", "product", "category",
        "event_date", "qty", "stock")


def link_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return trace.link_stock(s.rr, s.rs)


def quantity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.quantity_mismatches(load_stages(spark, data_dir))


def recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.recall_list(load_stages(spark, data_dir))


def rotation_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.rotation_breaches(load_stages(spark, data_dir))


def chain_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.chain_hops(load_stages(spark, data_dir))


def flag_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.flag_hops(load_stages(spark, data_dir))


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.chain_summary(load_stages(spark, data_dir))


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.anomaly_digest(load_stages(spark, data_dir))


def trace_batch_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk trace report (replacing an earlier one) and return it."""
    return publish(trace.trace_batch_chains(load_stages(spark, data_dir)), table_place(spark, data_dir, "trace_batch_chains"))


def trace_entity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.trace_entity_chains(load_stages(spark, data_dir).events())


def trace_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.trace_chains(load_stages(spark, data_dir))


def chain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace.chain_metrics(trace.trace_chains(load_stages(spark, data_dir)))


def log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's anomalous hops to the anomaly log and return what the log has of the run."""
    path = table_place(spark, data_dir, "anomaly_log")
    rows = trace.anomaly_log_rows(trace.flag_hops(load_stages(spark, data_dir)), LOGGED_AT)
    anomaly_log.append_anomalies(rows, path)
    return anomaly_log.read_anomaly_log(spark, path).where(F.col("logged_at") == F.to_timestamp(F.lit(LOGGED_AT)))


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest rows of the whole log, earlier runs included, once this run is logged."""
    log_anomalies(spark, data_dir)
    return anomaly_log.recent_anomalies(anomaly_log.read_anomaly_log(spark, table_place(spark, data_dir, "anomaly_log")))
