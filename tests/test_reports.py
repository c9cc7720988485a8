"""Reports, forecasts and kept tables on small made-up stages, worked out by hand."""

import datetime as dt

import pytest

from lotflow.operators import forecast, geo, lifecycle, trace
from lotflow.operators import procurement as P
from lotflow.operators.excursions import temperature_spells
from lotflow.plans import demand_jobs, planning_jobs, trace_jobs
from lotflow.sources.stages import RAW_COLUMNS, STAGE_NAMES, bucketed_stages, load_stages, raw_schema
from tests.stage_rows import stages_from

ROWS = {
    "factory_manufacturing": [("B", "Milk", "Dairy", "Pune", "01-01-2024", "100")],
    "factory_dispatch": [("B", "D1", "Pune", "02-01-2024", "60", None), ("B", "D2", "Delhi", "03-01-2024", "40", None)],
    "dealer_receipt": [("B", "D1", "Pune", "04-01-2024", "60"), ("B", "D2", "Delhi", "20-01-2024", "40")],
    "dealer_dispatch": [("B", "D1", "R", "Agra", "21-01-2024", "60"), ("B", "D2", "R", "Agra", "22-01-2024", "40")],
    "retailer_receipt": [("B", "R", "Agra", "23-01-2024", "60"), ("B", "R", "Agra", "24-01-2024", "40")],
    "retailer_stock": [(None, "R", "Agra", "50", "25-01-2024", "60"), (None, "R", "Agra", "40", "26-01-2024", "60")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The rows as raw stage tables on disk."""
    path = str(tmp_path_factory.mktemp("stages"))
    for stage in STAGE_NAMES:
        rows = [(i, *r) for i, r in enumerate(ROWS[stage], start=2)]
        assert all(len(r) == 1 + len(RAW_COLUMNS[stage]) for r in rows)
        spark.createDataFrame(rows, raw_schema(stage)).write.parquet(f"{path}/{stage}.parquet")
    return path


def test_goods_from_two_dealers_are_counted_once(spark):
    coords = spark.createDataFrame([("pune", 18.5, 73.9)], "city_key string, lat double, lon double")
    flows = [r for r in geo.batch_flow(stages_from(spark, ROWS).events(), coords).collect() if r.from_stage_no == 4]
    assert [(r.from_city, r.to_city, r.shipments, r.qty) for r in flows] == [("Agra", "Agra", 2, 100.0)]


def test_only_the_first_matching_stock_row_is_linked(spark):
    stages = stages_from(spark, ROWS)
    assert [(r.batch_id, r.line_no) for r in trace.linked_stages(stages).rs.collect()] == [("B", 2)]
    hops = trace.chain_hops(stages).orderBy("hop_no").collect()
    assert [r.days for r in hops] == [1, 2, 17, 2, 2]


def test_entities_are_traced_like_batches(spark):
    rows = {(r.entity_type, r.entity, r.hop_no): r for r in trace.trace_entity_chains(stages_from(spark, ROWS).events()).collect()}
    assert [rows["dealer", "D2", i].days for i in (1, 2)] == [17, 2]
    assert rows["dealer", "D2", 1].tags == ["Transit-Time Anomaly"] and rows["retailer", "R", 2].hop.startswith("Shelf Life")
    assert {e for _, e, _ in rows} == {"D1", "D2", "R", "Pune", "Delhi", "Agra"}


def test_shelf_stock_stays_until_the_next_count(spark, folder):
    counts = [("R", dt.date(2024, 1, 1) + dt.timedelta(days=10 * i), 100.0) for i in range(6)]
    series = spark.createDataFrame(counts, "k string, d date, v double")
    assert {r.qty for r in forecast.forecast(series, ["k"], "d", "v", 3, "D", level=True).collect()} <= {99, 100}
    got = {r.measure for r in demand_jobs.retailer_forecast(spark, folder).collect()}
    assert got == {"stock", "sales"}


def test_a_mistyped_year_does_not_blow_up_a_series(spark):
    rows = [("k", dt.date(2024, 1, 1), 5.0), ("k", dt.date(2024, 1, 2), 5.0), ("k", dt.date(9999, 1, 1), 5.0)]
    got = forecast.forecast(spark.createDataFrame(rows, "k string, d date, v double"), ["k"], "d", "v", 1, "D").collect()
    days = (dt.date(9999, 1, 1) - dt.date(2024, 1, 1)).days + 1
    assert [(r.qty, r.buckets) for r in got] == [(0, days)]  # nothing was sold on nearly all of these days


def test_backtest_by_hand(spark):
    months = [("D", i, float(q)) for i, q in enumerate((10, 20, 30, 10))]
    row = forecast.backtest(spark.createDataFrame(months, "dealer string, idx int, qty double"), "dealer").first()
    assert (row.months, row.trend_mae, row.naive_mae) == (2, 15.0, 15.0)


def test_forecast_insights_by_hand(spark):
    rows = [("D", h, dt.date(2024, h, 28), q) for h, q in ((1, 100), (2, 150), (3, 120))]
    row = forecast.forecast_insights(spark.createDataFrame(rows, "k string, h int, period date, qty long"), ["k"]).first()
    assert (row.total, row.peak_qty, row.trend, row.change_percent) == (370, 150, "Increasing", 20.0)


def test_spells_end_at_the_limit(spark):
    day = dt.datetime(2025, 1, 1, 23, 58)
    values = [31.0, 32.0, 30.0, 33.0, 29.0]
    rows = [("d", i, day + dt.timedelta(minutes=i), v, True) for i, v in enumerate(values)] + [("d", 9, day + dt.timedelta(seconds=90), 0.0, False)]
    got = temperature_spells(spark.createDataFrame(rows, "device_id string, msg_id long, reading_ts timestamp, temperature double, has_temperature boolean"))
    assert [(r.excursion_no, r.readings, r.peak) for r in got.orderBy("excursion_no").collect()] == [(1, 2, 32.0), (2, 1, 33.0)]


def test_units_still_on_the_shelf(spark):
    s = stages_from(spark, ROWS)
    header = lifecycle.batch_header(s.fm)
    stock = trace.stock_with_links(s.rr, s.rs)
    row, = lifecycle.expiring_stock(header, lifecycle.shelf_life_days(header), stock, "2024-01-26").collect()
    assert (row.units, row.snapshot_date) == (40.0, dt.date(2024, 1, 26))
    assert row.remaining_days == (row.expiry_date - dt.date(2024, 1, 26)).days


def test_no_scenarios_give_no_rows_but_all_columns(spark):
    s = stages_from(spark, ROWS)
    none = spark.createDataFrame([], "scenario_id long, demand_change double, lead_time_change int, remove_slow_dealers boolean, use_constraints boolean")
    got = P.what_if(P.batch_facts(s), P.slow_dealers(s.dd), none, "2025-07-01")
    assert got.count() == 0 and {"scenario_id", "sim_qty", "start_date"} <= set(got.columns)


def test_brief_lists_every_retailer_at_risk(spark):
    rows = ROWS | {"retailer_receipt": [("B", f"R{i}", "Agra", "23-01-2024", "10") for i in range(8)],
                   "retailer_stock": [("B", f"R{i}", "Agra", "10", "25-01-2024", "10") for i in range(8)]}
    s = stages_from(spark, rows)
    facts = P.batch_facts(s)
    plan, cities = P.recommend_production(facts, "2025-07-01"), P.city_velocity(P.city_facts(s, facts))
    brief = P.procurement_brief(facts, plan, P.city_allocation(cities, plan), cities, P.retailer_velocity(P.retailer_positions(s, facts))).first()
    assert brief.at_risk_retailers == [f"R{i}" for i in range(8)] and brief.restricted_cities == ["Agra"]


def test_reruns_replace_tables_and_add_no_second_log(spark, folder):
    for _ in range(2):
        assert trace_jobs.conform_stages(spark, folder).count() == sum(map(len, ROWS.values()))
        logged = trace_jobs.log_anomalies(spark, folder).count()
        report = trace_jobs.trace_batch_chains(spark, folder).collect()
    assert logged == trace_jobs.recent_anomalies(spark, folder).count() == 1
    assert [(r.batch_id, r.total_days, r.anomaly_count) for r in report] == [("B", 24, 1)]


def test_nested_reports_of_one_batch(spark, folder):
    life, = planning_jobs.batch_lifecycle_report(spark, folder).collect()
    assert (life.batch_id, life.product, life.mfg_date, life.mfg_qty) == ("B", "Milk", dt.date(2024, 1, 1), 100.0)
    assert (life.shelf_life_days, life.elapsed_days, life.remaining_days, life.status) == (2, 23, -21, "EXPIRED")
    assert (life.avg_dealer_transit, life.avg_retailer_transit) == (9.5, 1.5)
    assert [(r.dealer, r.city, r.qty, r.days_held) for r in life.dispatches] == [("D1", "Pune", 60.0, 1), ("D2", "Delhi", 40.0, 2)]
    assert [(r.dealer, r.transit_days, r.status) for r in life.dealer_receipts] == [("D1", 2, "Fast"), ("D2", 17, "Delayed")]
    assert [(r.dealer, r.retailer, r.qty, r.dispatch_date.day) for r in life.shipments] == [("D1", "R", 60.0, 21), ("D2", "R", 40.0, 22)]
    assert [(r.retailer, r.receipt_date.day, r.transit_days, r.status) for r in life.retailer_receipts] == [("R", 23, 1, "Fast"), ("R", 24, 2, "Fast")]
    assert [(r.dealer, r.city, r.sales, r.avg_transit) for r in life.quadrants] == [("D1", "Agra", 60.0, 2.0), ("D2", "Agra", 40.0, 2.0)]
    assert [(r.dealer, r.location, r.dispatch_qty, r.days_elapsed, r.factory_to_dealer_days, r.holding_days, r.season)
            for r in life.dealer_profiles] == [("D1", "Pune", 60.0, 23, 2, 17, "Winter"), ("D2", "Delhi", 40.0, 23, 17, 2, "Winter")]
    plan = planning_jobs.procurement_report(spark, folder).first()
    assert plan.batch_id == "B" and len(plan.key_events) == 6 and len(plan.city_freshness) == 1 and plan.demand is not None
    dealer = {r.dealer: r for r in demand_jobs.dealer_report(spark, folder).collect()}
    assert [h.qty for h in dealer["D1"].history] == [60.0] and [c.city for c in dealer["D2"].city_sales] == ["Agra"]
    retailer = demand_jobs.retailer_report(spark, folder).first()
    assert retailer.retailer == "R" and retailer.top_mover.top_product == "Milk" and len(retailer.stock_history) == 2


def test_stages_by_batch_are_not_shuffled_again(spark, folder, tmp_path):
    plan = lambda s: lifecycle.batch_lifecycle_report(s.fm, s.fd, s.dr, s.dd, s.rr)._jdf.queryExecution().executedPlan().toString()
    assert plan(bucketed_stages(spark, folder, str(tmp_path / "by_batch"))).count("Exchange hash") <= 2 < plan(load_stages(spark, folder)).count("Exchange hash")


def _written(monkeypatch, spark, folder, place, jobs, name):
    """The stages that a job writes for itself."""
    monkeypatch.setattr(jobs, "new_output_dir", lambda *_: str(place))
    getattr(jobs, name)(spark, folder)
    return sorted(p.name.split("=")[1] for p in place.glob("stage=*"))


def test_lifecycle_report_writes_no_stage_that_it_does_not_read(spark, folder, tmp_path, monkeypatch):
    assert _written(monkeypatch, spark, folder, tmp_path / "stages", planning_jobs, "batch_lifecycle_report") == sorted(STAGE_NAMES[:5])


def test_retailer_report_works_out_sales_once_from_its_own_stages(spark, folder, tmp_path, monkeypatch):
    implied_sales, runs = demand_jobs.D.implied_sales, []
    monkeypatch.setattr(demand_jobs.D, "implied_sales", lambda stock: runs.append(1) or implied_sales(stock))
    assert _written(monkeypatch, spark, folder, tmp_path / "stages", demand_jobs, "retailer_report") == sorted(STAGE_NAMES[i] for i in (0, 4, 5))
    assert len(runs) == 1


def test_forecasts_per_dealer_retailer_and_product(spark, tmp_path):
    """Steady monthly (and weekly) trade goes on as it was; a single delivery is repeated."""
    months = [f"15-{m:02d}-2024" for m in range(1, 9)]
    weeks = [(dt.date(2024, 1, 3) + dt.timedelta(weeks=i)).strftime("%d-%m-%Y") for i in range(10)]
    rows = {stage: [] for stage in STAGE_NAMES} | {
        "factory_manufacturing": [("B", "Milk", "Dairy", "Pune", "01-01-2024", "100")],
        "factory_dispatch": [("B", "D", "Pune", d, "50", None) for d in months] + [("B", "new", "Pune", months[0], "7", None), ("B", "undated", "Pune", "x", "7", None)],
        "dealer_dispatch": [("B", "D", "R", "Agra", d, "20") for d in months],
        "retailer_receipt": [("B", "R", "Agra", d, "30") for d in weeks],
        "retailer_stock": [("B", "R", "Agra", "5", d, "40") for d in months]}
    for stage in STAGE_NAMES:
        spark.createDataFrame([(i, *r) for i, r in enumerate(rows[stage], start=2)], raw_schema(stage)).write.parquet(f"{tmp_path}/{stage}.parquet")
    dealers = {r.dealer: r for r in demand_jobs.dealer_forecast(spark, str(tmp_path)).collect()}
    assert {d: (r.qty, r.method) for d, r in dealers.items()} == {
        "D": (50, "Holt-Winters"), "new": (7, "Next Period"), "undated": (0, "Insufficient Data")}
    assert dealers["D"].period == dt.date(2024, 9, 30) and dealers["D"].expected_date == dt.date(2024, 9, 14)
    entities = {(r.entity_type, r.entity, r.h): r.qty for r in demand_jobs.entity_forecast(spark, str(tmp_path)).collect()}
    assert entities == {("dealer", "D", h): 20 for h in (1, 2, 3)} | {("retailer", "R", h): 40 for h in (1, 2, 3)}
    products = demand_jobs.product_forecast(spark, str(tmp_path)).collect()
    assert len(products) == 12 and {(r.product, r.qty, r.history_total, r.trend, r.advice) for r in products} == {("Milk", 30, 300.0, "Stable", "Order as before")}
    assert min(r.period for r in products) == dt.date(2024, 3, 17)
