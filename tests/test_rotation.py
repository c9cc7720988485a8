"""Stock rotation: long holdings are found on every day, and no table is gathered on the driver."""

from pyspark.sql import functions as F

from lotflow.operators.reconcile import _blocks_of_span, rotation_breaches
from tests.stage_rows import stages_from


def test_blocks_cover_each_day_of_a_span_once(spark):
    spans = [(start, start + days) for start in (-3, 0, 1023, 19001) for days in (-1, 0, 6, 1023, 1100, 9000)]
    for row in spark.createDataFrame(spans, "a int, b int").select("a", "b", _blocks_of_span(F.col("a"), F.col("b")).alias("blocks")).collect():
        days = [day for k in row.blocks for day in range(k["block"] << k["size"], (k["block"] + 1) << k["size"])]
        assert sorted(days) == list(range(row.a, row.b + 1))


def test_older_stock_is_found_without_broadcasts(spark):
    s = stages_from(spark, {
        "factory_manufacturing": [("OLD", "Shampoo", "C", "Pune", "01-01-2021", "10"), ("NEW", "Shampoo", "C", "Pune", "01-06-2023", "10")],
        # received long before it was made: held for more days than it keeps
        "dealer_receipt": [("OLD", "D", "Pune", "01-01-2018", "7"), ("NEW", "D", "Pune", "02-06-2023", "9")],
        "dealer_dispatch": [("NEW", "D", "R", "Pune", "31-12-2023", "3"), ("NEW", "D", "R", "Pune", "02-01-2024", "3")]})
    found = rotation_breaches(s)
    assert [(r.line_no, r.older_batch_id, r.older_units, r.days_older) for r in found.collect()] == [(2, "OLD", 7.0, 881)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
