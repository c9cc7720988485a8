"""One batch followed through every stage, with values worked out by hand from the rules."""

import datetime as dt

import pytest

from lotflow.operators import demand as D
from lotflow.operators import forecast as FC
from lotflow.operators import lifecycle as L
from lotflow.operators import procurement as P
from lotflow.operators import trace as T
from tests.stage_rows import stages_from

AS_OF = "2025-01-01"

# Batch BF001 (Milk Chocolate, 1,000 units, Kolhapur, 1 Jan 2024) through two dealers and three retailers.
ROWS = {
    "factory_manufacturing": [("BF001", "Milk Chocolate", "Confectionery", "Kolhapur", "01-01-2024", "1000")],
    "factory_dispatch": [("BF001", "DA", "Pune", "03-01-2024", "600", None),
                         ("BF001", "DB", "Mumbai", "05-01-2024", "300", None)],
    "dealer_receipt": [("BF001", "DA", "Pune", "06-01-2024", "600"),
                       ("BF001", "DB", "Mumbai", "15-01-2024", "300")],
    "dealer_dispatch": [("BF001", "DA", "RA", "Pune", "16-01-2024", "400"),
                        ("BF001", "DA", "RB", "Delhi", "20-01-2024", "200"),
                        ("BF001", "DB", "RC", "Mumbai", "25-01-2024", "100")],
    "retailer_receipt": [("BF001", "RA", "Pune", "18-01-2024", "400"),
                         ("BF001", "RB", "Delhi", "27-01-2024", "200"),
                         ("BF001", "RC", "Mumbai", "28-01-2024", "100")],
    "retailer_stock": [("BF001", "RA", "Pune", "40", "20-02-2024", "400"),
                       ("BF001", "RB", "Delhi", "100", "21-02-2024", "200"),
                       ("BF001", "RC", "Mumbai", "80", "22-02-2024", "100")],
}


@pytest.fixture(scope="module")
def stages(spark):
    return stages_from(spark, ROWS)


@pytest.fixture(scope="module")
def facts(stages):
    return P.batch_facts(stages).cache()


def test_hops_tags_and_summary(stages):
    hops = {r.hop_no: r for r in T.flag_hops(stages).collect()}
    assert [hops[i].days for i in range(1, 6)] == [2, 3, 10, 2, 33]
    assert hops[3].tags == ["Transit-Time Anomaly"]
    assert hops[5].hop == "Shelf Life (Stock Age)" and hops[5].tags == ["Expired/Stagnant Stock"]
    s = T.chain_summary(stages).collect()[0]
    assert (s.total_days, s.fastest_hop, s.slowest_days) == (50, "Factory Manufacturing → Factory Dispatch", 33)
    d = T.anomaly_digest(stages).collect()[0]
    assert d.digest == ("Dealer Receipt → Dealer Dispatch: Transit-Time Anomaly; "
                        "Shelf Life (Stock Age): Expired/Stagnant Stock")


def test_manufacturing_chain(stages):
    c = T.trace_chains(stages).collect()[0]
    assert (c.total_transit_days, c.total_shelf_days, c.hop_count, c.unknown_hops) == (17, 33, 5, 0)


def test_dwell_transit_and_shelf_life(stages):
    header = L.batch_header(stages.fm)
    assert sorted(r.days_held for r in L.factory_dwell(stages.fd, header).collect()) == [2, 4]
    dt_ = {r.dealer: (r.transit_days, r.status) for r in L.dealer_transit(stages.dr, stages.fd).collect()}
    assert dt_ == {"DA": (3, "Fast"), "DB": (10, "Delayed")}
    rt = L.retailer_transit(stages.rr, stages.dd)
    assert {r.retailer: (r.transit_days, r.status) for r in rt.collect()} == {
        "RA": (2, "Fast"), "RB": (7, "Delayed"), "RC": (3, "Normal")}
    m = L.transit_metrics(L.dealer_transit(stages.dr, stages.fd), rt).collect()[0]
    assert (m.avg_dealer_transit, m.avg_retailer_transit) == (6.5, 4.0)
    assert L.shelf_life_days(header).collect()[0].shelf_life_days == 270
    q = {r.city: r.insight for r in L.city_quadrants(stages.dd, rt).collect()}
    assert q == {"Pune": "Low Transit → High Sales (Optimal)",
                 "Delhi": "High Transit → High Sales (Strong Demand)",
                 "Mumbai": "High Transit → Low Sales (Logistics Issue)"}


def test_balance_lags_demand_and_meter(stages, facts):
    b = P.batch_balance(facts).collect()[0]
    assert b.factory_remaining == 100.0
    lag = P.stage_lags(facts).collect()[0]
    assert (lag.transit_days, lag.holding_days) == (6, 9)
    assert [r.dealer for r in P.slow_dealers(stages.dd).collect()] == ["DB"]
    d = P.demand_projection(facts).collect()[0]
    assert (d.sales, d.daily) == (480.0, 32.0) and d.next_demand == pytest.approx(528.0)
    meter = sorted(P.consumption_meter(facts, AS_OF).collect(), key=lambda r: r.stage_no)
    assert [r.days_elapsed for r in meter] == [0, 3, 9, 19, 23]
    assert [r.pct_consumed for r in meter] == [0.0, 1.1, 3.3, 7.0, 8.5]


def test_freshness_risk_lock_and_recommendation(stages, facts):
    cities = P.city_facts(stages, facts)
    fresh = {r.city: r.avg_remaining_days for r in P.city_freshness(cities, AS_OF).collect()}
    assert fresh == {"Mumbai": 243, "Delhi": 244, "Pune": 253}
    t = P.timing_risk(facts).collect()[0]
    assert (t.lead_days, t.cover_days, t.gap, t.risk) == (27, 6.875, -20.125, "HIGH")
    assert P.allocation_lock(facts, AS_OF).collect()[0].lock_date == dt.date(2024, 1, 6)
    r = P.recommend_production(facts, AS_OF).collect()[0]
    assert (r.needed, r.quantity, r.immediate) == (True, 413, True)


def test_allocations(stages, facts):
    plan = P.recommend_production(facts, AS_OF)
    dist = {r.retailer: r.allocated for r in P.distribution_plan(stages.dd, plan).collect()}
    assert dist == {"RA": 236, "RB": 118, "RC": 59}
    cv = P.city_velocity(P.city_facts(stages, facts))
    assert {r.city: r.allocation_qty for r in P.city_allocation(cv, plan).collect()} == {
        "Pune": 344, "Delhi": 63, "Mumbai": 5}
    rv = P.retailer_velocity(P.retailer_positions(stages, facts))
    assert {r.retailer: r.allocation_qty for r in P.retailer_allocation(rv, plan).collect()} == {
        "RA": 345, "RB": 63, "RC": 3}


def test_scenarios(spark, stages, facts):
    scen = spark.createDataFrame([(1, 50.0, 0, True, True), (2, None, None, None, True)],
                                 "scenario_id long, demand_change double, lead_time_change int, "
                                 "remove_slow_dealers boolean, use_constraints boolean")
    out = {r.scenario_id: r for r in P.what_if(facts, P.slow_dealers(stages.dd), scen, AS_OF).collect()}
    a = out[1]
    assert a.sim_next_demand == pytest.approx(792.0) and a.sim_lead_days == pytest.approx(25.65)
    assert a.sim_gap == pytest.approx(220 / 48 - 25.65) and (a.sim_qty, a.sim_risk) == (800, "HIGH")
    assert (out[2].sim_qty, out[2].constraint_msg) == (500, "Rounded to MOQ (500)")


def test_small_series(spark):
    stock = spark.createDataFrame(
        [(2, "R", dt.date(2024, 1, 1), 50.0, 20.0), (3, "R", dt.date(2024, 1, 2), 30.0, 0.0),
         (4, "R", dt.date(2024, 1, 3), 90.0, 100.0)],
        "line_no long, retailer string, event_date date, stock double, qty double")
    assert [r.sales for r in D.implied_sales(stock).orderBy("row_no").collect()] == [20.0, 20.0, 40.0]
    fd = spark.createDataFrame([(2, "D", dt.date(2024, 1, 1)), (3, "D", dt.date(2024, 1, 11)),
                                (4, "D", dt.date(2024, 1, 16))], "line_no long, dealer string, event_date date")
    c = D.reorder_cycle(fd).collect()[0]
    assert (c.avg_gap_days, c.expected_date) == (7.5, dt.date(2024, 1, 23))
    weekly = spark.createDataFrame([("k", dt.date(2024, 1, 7), 1.0), ("k", dt.date(2024, 1, 8), 2.0),
                                    ("k", dt.date(2024, 1, 28), 4.0)], "k string, d date, v double")
    w = FC.resample(weekly, ["k"], "d", "v", "W").orderBy("period").collect()
    assert [(r.period.day, r.qty) for r in w] == [(7, 1.0), (14, 2.0), (21, 0.0), (28, 4.0)]
    line = spark.createDataFrame([("k", dt.date(2024, m, 28), float(10 * m)) for m in (1, 2, 3)], "k string, d date, v double")
    f = FC.trend_forecast(FC.resample(line, ["k"], "d", "v", "M"), ["k"], 3, "M").orderBy("h").collect()
    assert [r.qty for r in f] == [40, 50, 60]
    assert [r.period for r in f] == [dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 30)]


def test_dealer_profiles(stages):
    got = {r.dealer: r for r in L.dealer_profiles(stages.fm, stages.fd, stages.dr, stages.dd, stages.rr).collect()}
    da, db = got["DA"], got["DB"]
    assert (da.days_elapsed, da.remaining_days, da.factory_to_dealer_days, da.holding_days, da.last_mile_days) == (26, 244, 3, 14, 4.5)
    assert (db.days_elapsed, db.remaining_days, db.factory_to_dealer_days, db.holding_days, db.last_mile_days) == (27, 243, 10, 10, 3.0)
    assert {da.status, db.status} == {"Fresh"} and {da.season, db.season} == {"Winter"}


def test_procurement_brief(stages, facts):
    plan = P.recommend_production(facts, AS_OF)
    cv = P.city_velocity(P.city_facts(stages, facts))
    rv = P.retailer_velocity(P.retailer_positions(stages, facts))
    b = P.procurement_brief(facts, plan, P.city_allocation(cv, plan), cv, rv).collect()[0]
    assert (b.production_needed, b.quantity, b.top_cities) == (True, 413, ["Pune", "Delhi", "Mumbai"])
    assert (b.restricted_cities, b.at_risk_retailers) == (["Mumbai"], ["RC"])
    assert b.brief.startswith("Production needed. Cover 6.9 days. Quantity 413 units, start immediately.")


def test_batch_flow_links_through_parties(stages):
    from lotflow.operators import geo

    coords = stages.fm.sparkSession.createDataFrame([("pune", 18.5, 73.9)], "city_key string, lat double, lon double")
    flows = {(r.from_stage_no, r.from_city, r.to_city): r for r in geo.batch_flow(stages.events(), coords).collect()}
    assert set(k for k in flows if k[0] == 4) == {(4, "Pune", "Pune"), (4, "Delhi", "Delhi"), (4, "Mumbai", "Mumbai")}
    assert flows[(4, "Delhi", "Delhi")].avg_transit_days == 7.0 and flows[(1, "Kolhapur", "Pune")].dealers_involved == 2
    assert flows[(1, "Kolhapur", "Pune")].from_lat == 20.5937 and flows[(1, "Kolhapur", "Pune")].to_lat == 18.5
