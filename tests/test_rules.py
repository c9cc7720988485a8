"""Reading rules and every grading threshold, on both sides of each boundary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotflow.functions.columns import (city_key, clean_key, constrain_order, parse_date, season,
                                       shelf_life_match, shelf_status, to_quantity)
from lotflow.operators import lifecycle as L
from lotflow.operators import reconcile as R
from lotflow.operators import trace as T
from tests.stage_rows import stages_from


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_keys_are_trimmed_of_spaces_and_tabs_only(spark):
    assert _one(spark, clean_key, [" \tBF1\t ", "", "  ", "Aa  B", None]) == ["BF1", None, None, "Aa  B", None]


def test_dates(spark):
    got = _one(spark, parse_date, ["4-3-2024", "04/03/2024", "2024-03-04", "31-02-2024", "2024/03/04",
                                   "N/A", " 9-1-2024\t", "1-13-2024", "12-3-24", None])
    d = dt.date(2024, 3, 4)
    assert got == [d, d, d, None, None, None, dt.date(2024, 1, 9), None, None, None]


def test_quantities(spark):
    got = _one(spark, to_quantity, ["120", "120.0", " 7 ", "abc", "1,200", "nan", "NaN", "", None, "12 units", "-"])
    assert got == [120.0, 120.0, 7.0, 0.0, 0.0, None, None, None, None, 0.0, 0.0]


def test_city_key_and_season(spark):
    assert _one(spark, city_key, ["Port Amravali ", "VARUNAGAR", "Tundla-Nagar2"]) == ["portamravali", "varunagar", "tundlanagar"]
    months = [dt.date(2024, m, 1) for m in (1, 2, 4, 5, 10, 11, 12)] + [None]
    assert _one(spark, season, months, "date") == ["Winter", "Standard", "Summer", "Summer", "Festive", "Festive",
                                                    "Winter", "Standard"]


def test_shelf_life_keywords(spark):
    texts = ["cream biscuit nan", "milk soap bar", "toilet cleaner", "green tea nan", "milk chocolate x", "nan nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kw, days = shelf_life_match(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(kw, days).collect()]
    assert got == [("biscuit", 180), ("soap", 730), ("oil", 365), (None, 180), ("chocolate", 270), (None, 180)]


def test_shelf_status(spark):
    df = spark.createDataFrame([(-1, 100), (19, 100), (20, 100), (49, 100), (50, 100)], "r int, t int")
    got = [r[0] for r in df.select(shelf_status(F.col("r"), F.col("t"))).collect()]
    assert got == ["EXPIRED", "Critical", "Moderate", "Moderate", "Fresh"]


def test_order_constraints(spark):
    df = spark.createDataFrame([(q,) for q in (0, 499, 500, 501, 20001, 19950)], "q long")
    c, m = constrain_order(F.col("q"))
    got = [(r[0], r[1]) for r in df.select(c, m).collect()]
    assert got == [(0, "None"), (500, "Rounded to MOQ (500)"), (500, "None"), (600, "None"),
                   (20000, "Capped at Capacity (20000)"), (20000, "None")]


def _hop_days(spark, gap_days, to_stock):
    start = dt.date(2024, 1, 1)
    end = (start + dt.timedelta(days=gap_days)).strftime("%d-%m-%Y")
    rows = {"factory_manufacturing": [("B", "P", "C", "X", "01-01-2024", "1")]}
    if to_stock:
        rows["retailer_stock"] = [("B", "R", "X", "1", end, "1")]
    else:
        rows["factory_dispatch"] = [("B", "D", "X", end, "1", None)]
    return T.flag_hops(stages_from(spark, rows)).collect()[0].tags


@pytest.mark.parametrize("days,stock,tags", [
    (7, False, []), (8, False, ["Transit-Time Anomaly"]),
    (30, True, []), (31, True, ["Expired/Stagnant Stock"])])
def test_hop_thresholds(spark, days, stock, tags):
    assert _hop_days(spark, days, stock) == tags


def test_lone_stage_and_bad_first_date(spark):
    rows = {"factory_manufacturing": [("B", "P", "C", "X", "01-01-2024", "1")],
            # the first dispatch row has no usable date: the stage drops out even though a later row has one
            "factory_dispatch": [("B", "D", "X", "31-02-2024", "1", None), ("B", "D", "X", "05-01-2024", "1", None)]}
    hops = T.chain_hops(stages_from(spark, rows)).collect()
    assert [(h.hop, h.days, h.to_stage) for h in hops] == [("Factory Manufacturing (Start)", 0, None)]


@pytest.mark.parametrize("days,status", [(3, "Fast"), (4, "Normal"), (7, "Normal"), (8, "Delayed")])
def test_dealer_transit_grades(spark, days, status):
    end = (dt.date(2024, 1, 1) + dt.timedelta(days=days)).strftime("%d-%m-%Y")
    s = stages_from(spark, {"factory_dispatch": [("B", "D", "X", "01-01-2024", "1", None)],
                            "dealer_receipt": [("B", "D", "X", end, "1")]})
    assert L.dealer_transit(s.dr, s.fd).collect()[0].status == status


@pytest.mark.parametrize("days,status", [(2, "Fast"), (3, "Normal"), (5, "Normal"), (6, "Delayed")])
def test_retailer_transit_grades(spark, days, status):
    end = (dt.date(2024, 1, 1) + dt.timedelta(days=days)).strftime("%d-%m-%Y")
    s = stages_from(spark, {"dealer_dispatch": [("B", "D", "R", "X", "01-01-2024", "1")],
                            "retailer_receipt": [("B", "R", "X", end, "1")]})
    assert L.retailer_transit(s.rr, s.dd).collect()[0].status == status


def test_last_dispatch_is_by_file_order_not_date(spark):
    # two dispatches to one dealer; the later line carries the earlier date and still wins
    s = stages_from(spark, {"factory_dispatch": [("B", "D", "X", "10-01-2024", "1", None),
                                                 ("B", "D", "X", "02-01-2024", "1", None)],
                            "dealer_receipt": [("B", "D", "X", "12-01-2024", "1")]})
    r = L.dealer_transit(s.dr, s.fd).collect()[0]
    assert (r.dispatch_line_no, r.transit_days, r.status) == (3, 10, "Delayed")


def test_stock_linking_candidates(spark):
    s = stages_from(spark, {
        "retailer_receipt": [("B1", "R", "X", "01-01-2024", "50"), ("B2", "R", "X", "01-01-2024", "50"),
                             ("B3", "R", "X", "01-01-2024", "70"), ("B3", "R", "X", "02-01-2024", "90")],
        "retailer_stock": [(None, "R", "X", "5", "03-01-2024", "50"), (None, "R", "X", "5", "03-01-2024", "90"),
                           ("B3", "R", "X", "5", "03-01-2024", "70")]})
    got = sorted((r.line_no, r.batch_id, r.linked, r.candidates) for r in T.link_stock(s.rr, s.rs).collect())
    assert got == [(2, "B1", True, 2), (2, "B2", True, 2), (3, None, False, 0), (4, "B3", False, 0)]


def test_stock_links_by_number_or_by_the_same_text(spark):
    # quantities that are no numbers are made up for this test
    s = stages_from(spark, {
        "retailer_receipt": [("B1", "R", "X", "01-01-2024", "0"), ("B2", "R", "X", "01-01-2024", "abc"),
                             ("B3", "R", "X", "01-01-2024", "1,200"), ("B4", "R", "X", "01-01-2024", "120")],
        "retailer_stock": [(None, "R", "X", "5", "03-01-2024", q) for q in ("abc", "0.0", " 1,200 ", "120.0", "n/a", "nan")]})
    wanted = ["B2", "B1", "B3", "B4", None, None]
    got = sorted((r.line_no, r.batch_id, r.candidates) for r in T.link_stock(s.rr, s.rs).collect())
    assert got == [(n, b, int(b is not None)) for n, b in enumerate(wanted, 2)]
    held = {r.batch_id: r.line_no for r in T.linked_stages(s).rs.collect()}
    assert held == {"B2": 2, "B1": 3, "B3": 4, "B4": 5}
    # all texts conform to 0, so of these counts, alike in all else, a recall takes only the first
    assert {r.batch_id for r in R.recall_list(s).where("to_recover = 5").collect()} == {"B2", "B4"}


def test_stock_links_to_more_batches_than_one_list_holds(spark, monkeypatch):
    monkeypatch.setattr(T, "LIST_LENGTH", 2)
    s = stages_from(spark, {"retailer_receipt": [(f"B{i}", "R", "X", "01-01-2024", "50") for i in range(5)],
                            "retailer_stock": [(None, "R", "X", "5", "03-01-2024", "50")] * 2})
    got = sorted((r.line_no, r.batch_id, r.linked, r.candidates) for r in T.link_stock(s.rr, s.rs).collect())
    assert got == [(n, f"B{i}", True, 5) for n in (2, 3) for i in range(5)]
