"""Properties that must hold whatever the data: partitioning, filtering order, plan bounds."""

import os

from pyspark.sql import functions as F

from lotflow.operators import procurement as P
from lotflow.operators import trace as T
from lotflow.sources.stages import Stages, load_stages
from tests.conftest import data_root


def _stages(spark):
    return load_stages(spark, os.path.join(data_root(), "sf0.001"))


def test_results_ignore_partitioning(spark):
    s = _stages(spark)
    shuffled = Stages(*[f.repartition(7, "line_no") for f in s.frames()])
    a, b = T.chain_summary(s), T.chain_summary(shuffled)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_filtering_one_batch_first_equals_filtering_after(spark):
    s = _stages(spark)
    batch = T.chain_hops(s).select("batch_id").orderBy("batch_id").first()[0]
    # stock rows without a batch id are kept, since linking may give them this batch
    only = Stages(*[f.where((F.col("batch_id") == batch) | ((F.col("stage") == "retailer_stock") & F.col("batch_id").isNull()))
                    for f in s.frames()])
    first = T.chain_hops(only).where(F.col("batch_id") == batch)
    after = T.chain_hops(s).where(F.col("batch_id") == batch)
    assert first.count() == after.count() > 0 and first.exceptAll(after).count() == 0


def test_allocations_never_exceed_the_plan(spark):
    s = _stages(spark)
    facts = P.batch_facts(s)
    plan = P.recommend_production(facts, "2025-07-01")
    cv = P.city_velocity(P.city_facts(s, facts))
    rv = P.retailer_velocity(P.retailer_positions(s, facts))
    for alloc in (P.city_allocation(cv, plan), P.retailer_allocation(rv, plan)):
        totals = alloc.groupBy("batch_id").agg(F.sum("allocation_qty").alias("t")).join(plan, "batch_id")
        assert totals.where(F.col("t") > F.col("quantity")).count() == 0


def test_neutral_scenario_equals_the_recommendation(spark):
    s = _stages(spark)
    facts = P.batch_facts(s)
    neutral = spark.createDataFrame([(1, 0.0, 0, False, False)], "scenario_id long, demand_change double, "
                                    "lead_time_change int, remove_slow_dealers boolean, use_constraints boolean")
    sim = (P.what_if(facts, P.slow_dealers(s.dd), neutral, "2025-07-01")
           .select("batch_id", "sim_qty", F.col("start_date").alias("sim_start"))
           .join(P.recommend_production(facts, "2025-07-01"), "batch_id")
           .join(facts.select("batch_id", "lead_days"), "batch_id"))
    # with a lead time of at least one day the neutral scenario re-plans exactly the same
    differ = sim.where((F.col("lead_days") >= 1) & ((F.col("sim_qty") != F.col("quantity"))
                                                    | (F.col("sim_start") != F.col("start_date"))))
    assert sim.count() > 0 and differ.count() == 0


def test_conforming_once_and_rereading_changes_nothing(spark, tmp_path):
    from lotflow.sources.stages import read_stages, write_stages

    s = _stages(spark)
    write_stages(s, str(tmp_path / "conformed"))
    again = read_stages(spark, str(tmp_path / "conformed"))
    for op in (T.chain_summary, lambda st: P.batch_balance(P.batch_facts(st))):
        a, b = op(s), op(again)
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
