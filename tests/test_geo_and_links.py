"""Movement pairing options and stock linking over all receipts, on small built rows."""

from lotflow.operators import geo
from lotflow.operators import trace as T
from tests.stage_rows import stages_from

ROWS = {
    "factory_manufacturing": [("B", "P", "C", "Pune", "01-01-2024", "10")],
    "factory_dispatch": [("B", "D1", "Pune", "02-01-2024", "5", None), ("B", "D2", "Delhi", "02-01-2024", "5", None)],
    "dealer_receipt": [("B", "D1", "Pune", "03-01-2024", "5"), ("B", "D2", "Delhi", "04-01-2024", "5")],
    "dealer_dispatch": [("B", "D1", "R1", "Pune", "05-01-2024", "3"), ("B", "D1", "R2", "Agra", "05-01-2024", "2"),
                        ("B", None, "R3", "Agra", "06-01-2024", "1")],
    "retailer_receipt": [("B", "R1", "Pune", "07-01-2024", "3"), ("B", "R2", "Agra", "08-01-2024", "2"),
                         ("B", "R3", "Agra", "09-01-2024", "1")],
}


def _edges(df):
    return sorted((r.from_stage_no, r.from_line_no, r.to_line_no, r.transit_days) for r in df.collect())


def test_batch_pairing_pairs_every_point_of_neighbouring_stages(spark):
    e = _edges(geo.movements(stages_from(spark, ROWS).events(), "batch"))
    assert sum(1 for x in e if x[0] == 1) == 2      # one manufacturing point x two dispatches
    assert sum(1 for x in e if x[0] == 2) == 2      # dealers must agree: D1-D1, D2-D2
    assert sum(1 for x in e if x[0] == 3) == 4      # D1 receipt x two D1 shipments, plus the unknown dealer x both
    assert sum(1 for x in e if x[0] == 4) == 9      # every shipment x every retail receipt


def test_party_pairing_links_rows_through_their_dealer_or_retailer(spark):
    e = _edges(geo.movements(stages_from(spark, ROWS).events(), "party"))
    assert [x for x in e if x[0] == 4] == [(4, 2, 2, 2), (4, 3, 3, 3), (4, 4, 4, 3)]
    assert [x[:3] for x in e if x[0] == 3] == [(3, 2, 2), (3, 2, 3)]   # the shipment without a dealer pairs with none
    assert sum(1 for x in e if x[0] == 1) == 2


def test_link_stock_over_all_receipts(spark):
    s = stages_from(spark, {
        "retailer_receipt": [("B1", "R", "X", "01-01-2024", "50"), ("B1", "R", "X", "02-01-2024", "90")],
        "retailer_stock": [(None, "R", "X", "5", "03-01-2024", "90")]})
    assert [r.batch_id for r in T.link_stock(s.rr, s.rs, "first").collect()] == [None]
    assert [(r.batch_id, r.candidates) for r in T.link_stock(s.rr, s.rs, "all").collect()] == [("B1", 1)]
