"""Jobs for shelf life, batch lifecycle and procurement planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import lifecycle as L
from lotflow.operators import procurement as P
from lotflow.operators.trace import stock_with_links
from lotflow.session import new_output_dir, publish, table_place
from lotflow.sources.lookups import read_scenarios
from lotflow.sources.stages import bucketed_stages, load_stages, report_stages

# The planning date the jobs run with.
AS_OF = "2025-07-01"


def batch_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.batch_header(load_stages(spark, data_dir).fm)


def dealer_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dealer_dispatches(load_stages(spark, data_dir).dd)


def factory_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.factory_dwell(s.fd, L.batch_header(s.fm))


def dealer_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.dealer_transit(s.dr, s.fd)


def retailer_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.retailer_transit(s.rr, s.dd)


def shelf_life_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.shelf_life_days(L.batch_header(load_stages(spark, data_dir).fm))


def receipts_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.receipts_with_product(s.rr, s.fm)


def city_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.city_quadrants(s.dd, L.retailer_transit(s.rr, s.dd))


def transit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.transit_metrics(L.dealer_transit(s.dr, s.fd), L.retailer_transit(s.rr, s.dd))


def batch_shelf_status(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    header = L.batch_header(s.fm)
    return L.batch_shelf_status(header, L.shelf_life_days(header), s.rr)


def expiring_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    header = L.batch_header(s.fm)
    return L.expiring_stock(header, L.shelf_life_days(header), stock_with_links(s.rr, s.rs, only_unique=True), AS_OF)


def dealer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return L.dealer_profiles(s.fm, s.fd, s.dr, s.dd, s.rr)


def batch_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested lifecycle report (replacing an earlier one) and return it."""
    s = bucketed_stages(spark, data_dir, new_output_dir(spark, "stages_by_batch"), 1, 2, 3, 4, 5)
    return publish(L.batch_lifecycle_report(s.fm, s.fd, s.dr, s.dd, s.rr), table_place(spark, data_dir, "batch_lifecycle_report"))


# ------------------------------------------------------------------------- procurement

def _facts(spark, data_dir):
    s = load_stages(spark, data_dir)
    return s, P.batch_facts(s)


def batch_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.batch_balance(_facts(spark, data_dir)[1])


def stage_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.stage_lags(_facts(spark, data_dir)[1])


def demand_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.demand_projection(_facts(spark, data_dir)[1])


def consumption_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.consumption_meter(_facts(spark, data_dir)[1], AS_OF)


def timing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.timing_risk(_facts(spark, data_dir)[1])


def allocation_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.allocation_lock(_facts(spark, data_dir)[1], AS_OF)


def recommend_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.recommend_production(_facts(spark, data_dir)[1], AS_OF)


def order_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.order_constraints(P.recommend_production(_facts(spark, data_dir)[1], AS_OF))


def slow_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.slow_dealers(load_stages(spark, data_dir).dd)


def distribution_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.distribution_plan(s.dd, P.recommend_production(f, AS_OF))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.city_freshness(P.city_facts(s, f), AS_OF)


def city_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.city_holding(P.city_facts(s, f))


def city_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.city_velocity(P.city_facts(s, f)).drop("sales")


def retailer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.retailer_positions(s, f)


def retailer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.retailer_velocity(P.retailer_positions(s, f)).drop("sales")


def city_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.city_allocation(P.city_velocity(P.city_facts(s, f)), P.recommend_production(f, AS_OF))


def retailer_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.retailer_allocation(P.retailer_velocity(P.retailer_positions(s, f)), P.recommend_production(f, AS_OF))


def key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.key_events(s, f)


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    return P.what_if(f, P.slow_dealers(s.dd), read_scenarios(spark, data_dir), AS_OF)


def procurement_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    s, f = _facts(spark, data_dir)
    plan = P.recommend_production(f, AS_OF)
    rv = P.retailer_velocity(P.retailer_positions(s, f))
    cv = P.city_velocity(P.city_facts(s, f))
    return P.procurement_brief(f, plan, P.city_allocation(cv, plan), cv, rv)


def procurement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested procurement report per batch (replacing an earlier one) and return it."""
    s = report_stages(spark, data_dir, new_output_dir(spark, "conformed_for_reports"))
    # written once, so that each section below reads a few columns of it
    f = publish(P.batch_facts(s), table_place(spark, data_dir, "batch_facts"))
    plan = P.recommend_production(f, AS_OF)
    cities = P.city_facts(s, f)
    cv = P.city_velocity(cities)
    rv = P.retailer_velocity(P.retailer_positions(s, f))

    def nest(df, name, *cols):
        return df.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))

    summary = P.batch_balance(f)
    insights = P.stage_lags(f).join(nest(P.key_events(s, f), "key_events", "stage_no", "rank", "event"), "batch_id", "left")
    report = (summary.join(insights, "batch_id", "left")
              .join(P.timing_risk(f), "batch_id", "left")
              .join(P.demand_projection(f).select("batch_id", F.struct("*").alias("demand")), "batch_id", "left")
              .join(nest(P.slow_dealers(s.dd), "slow_dealers", "dealer"), "batch_id", "left")
              .join(nest(P.consumption_meter(f, AS_OF).withColumn("meter", F.struct("*")), "shelf_life_meter", "meter"), "batch_id", "left")
              .join(nest(P.city_freshness(cities, AS_OF).withColumn("place", F.struct("*")), "city_freshness", "place"), "batch_id", "left")
              .join(P.allocation_lock(f, AS_OF), "batch_id", "left")
              .join(plan, "batch_id", "left")
              .join(P.order_constraints(plan).select("batch_id", "constrained", "message"), "batch_id", "left")
              .join(nest(P.distribution_plan(s.dd, plan), "distribution", "city", "dealer", "retailer", "share_pct", "allocated"), "batch_id", "left")
              .join(nest(P.city_allocation(cv, plan), "city_allocation", "city", "allocation_qty", "share_pct", "band", "timing_rule"), "batch_id", "left")
              .join(nest(P.retailer_allocation(rv, plan), "retailer_allocation", "retailer", "allocation_qty", "share_pct", "band"), "batch_id", "left"))
    return publish(report, table_place(spark, data_dir, "procurement_report"))
