"""Demand analytics: implied sales, stock history, city sales, reorder cycles, product movers.

Skew note: one retailer (or dealer) may own a large share of all rows. Per-retailer work is
therefore never a window over the whole retailer: ordered series are split by (retailer,
day) and stitched with a per-day summary (one row per retailer-day, bounded by the
calendar), and top-k per retailer uses `row_number() <= k`, which Spark plans with a partial
group limit before the shuffle, so a hot retailer ships at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.operators.ordering import number_by_date

def implied_sales(rs: DataFrame) -> DataFrame:
    """Per retailer, sales implied between consecutive stock snapshots.

    Order: as-on date ascending (nulls last), then line_no. sales = max(0, previous stock +
    received - stock); the first row's previous stock is its own stock.
    """
    rows = rs.where(F.col("retailer").isNotNull()).select(
        "retailer", "line_no", F.col("event_date").alias("as_on_date"),
        F.coalesce("stock", F.lit(0.0)).alias("stock"), F.coalesce("qty", F.lit(0.0)).alias("received"))
    j = number_by_date(rows, ["retailer"], "as_on_date", ["line_no"], lag_cols=("stock",), line_col="line_no")
    prev = F.coalesce("prev_stock", "stock")
    sales = F.greatest(prev + F.col("received") - F.col("stock"), F.lit(0.0))
    return j.select("retailer", "row_no", "line_no", "as_on_date", "stock", "received", sales.alias("sales"))


def stock_history(sales: DataFrame, n: int = 7) -> DataFrame:
    """Per retailer, its last `n` snapshots (position 1 = oldest kept) and their mean sales."""
    newest = Window.partitionBy("retailer").orderBy(F.col("row_no").desc())
    kept = sales.withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= n)
    per = Window.partitionBy("retailer")
    kept = kept.withColumn("cnt", F.count("*").over(per))
    units = F.col("sales").cast("long")
    return kept.select(
        "retailer", (F.col("cnt") - F.col("rn") + 1).cast("int").alias("position"), "as_on_date",
        F.col("stock").cast("long").alias("stock_units"), units.alias("sales_units"),
        F.avg(units).over(per).alias("avg_sales"))


def dealer_city_sales(dd: DataFrame) -> DataFrame:
    """Quantity each dealer shipped to each city; High Demand above 500 whole units."""
    g = (dd.where(F.col("dealer").isNotNull() & F.col("city").isNotNull())
         .groupBy("dealer", "city").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_sales")))
    perf = F.when(F.col("total_sales").cast("long") > 500, "High Demand").otherwise("Standard")
    return g.select("dealer", "city", "total_sales", perf.alias("performance"))


def reorder_cycle(fd: DataFrame) -> DataFrame:
    """Per dealer: mean days between dated factory dispatches and the expected next date."""
    g = fd.where(F.col("dealer").isNotNull()).groupBy("dealer").agg(
        F.count("event_date").alias("n"), F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    ok = F.col("n") >= 2
    span = F.datediff("last", "first")
    gap = span / (F.col("n") - 1)
    whole = ((span - F.pmod(span, F.col("n") - 1)) / (F.col("n") - 1)).cast("int")
    return g.select("dealer", F.col("n").alias("dated_dispatches"),
                    F.when(ok, gap).alias("avg_gap_days"),
                    F.when(ok, F.date_add("last", whole)).alias("expected_date"),
                    F.when(ok, "OK").otherwise("Insufficient History").alias("status"))


def product_totals(rr: DataFrame, fm: DataFrame) -> DataFrame:
    """Quantity each retailer received of each product (via each receipt's batch).

    Equal to summing receipts joined to every manufacturing row of their batch, but both sides
    are pre-aggregated per batch first, so the join never fans out row by row.
    """
    mult = (fm.where(F.col("batch_id").isNotNull() & F.col("product").isNotNull())
            .groupBy("batch_id", "product").agg(F.count("*").alias("m")))
    recv = (rr.where(F.col("batch_id").isNotNull() & F.col("retailer").isNotNull())
            .groupBy("batch_id", "retailer").agg(F.sum(F.coalesce("qty", F.lit(0.0))).alias("s")))
    return (recv.join(mult, "batch_id").groupBy("retailer", "product")
            .agg(F.sum(F.col("s") * F.col("m")).alias("total_qty")))


def top_mover(totals: DataFrame) -> DataFrame:
    """Per retailer: its largest product (ties to the lower name) and whole-percent share."""
    g = totals.groupBy("retailer").agg(
        F.min_by(F.struct("product", "total_qty"), F.struct((-F.col("total_qty")).alias("q"), F.col("product").alias("p"))).alias("t"),
        F.sum("total_qty").alias("all_qty"))
    share = F.when(F.col("all_qty") != 0, (F.col("t.total_qty") / F.col("all_qty") * 100).cast("int"))
    return g.select("retailer", F.col("t.product").alias("top_product"), F.col("t.total_qty").alias("top_qty"),
                    share.alias("share_pct"))


def product_ranking(totals: DataFrame, k: int = 5) -> DataFrame:
    """Per retailer, the top `k` and bottom `k` products by quantity (name breaks ties)."""
    per = Window.partitionBy("retailer")
    desc = per.orderBy(F.col("total_qty").desc(), F.col("product").asc())
    asc = per.orderBy(F.col("total_qty").asc(), F.col("product").desc())
    r = (totals.withColumn("d", F.row_number().over(desc)).withColumn("a", F.row_number().over(asc))
         .withColumn("n", F.count("*").over(per)))
    top = r.where(F.col("d") <= k).select("retailer", F.lit("top").alias("list"), F.col("d").cast("int").alias("rank"),
                                          "product", "total_qty")
    low = r.where(F.col("a") <= k).select("retailer", F.lit("low").alias("list"),
                                          (F.least(F.col("n"), F.lit(k)) - F.col("a") + 1).cast("int").alias("rank"),
                                          "product", "total_qty")
    return top.unionByName(low)


def product_history(ranking: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipt history (date order) of each ranked product of each retailer."""
    ranked = ranking.select("retailer", "product").distinct()
    rows = receipts.join(ranked, ["retailer", "product"], "left_semi")
    numbered = number_by_date(rows, ["retailer", "product"], "receipt_date", ["rr_line_no", "fm_line_no"], line_col="rr_line_no")
    return numbered.select("retailer", "product", F.col("row_no").cast("int").alias("seq_no"), "receipt_date",
                           F.coalesce("qty", F.lit(0.0)).cast("long").alias("qty"), "batch_id")


def dispatch_history(fd: DataFrame, n: int = 50) -> DataFrame:
    """Each dealer's first `n` factory dispatches in file order."""
    w = Window.partitionBy("dealer").orderBy("line_no")
    r = fd.where(F.col("dealer").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select("dealer", F.col("rank").cast("int").alias("rank"), "line_no",
                    F.col("event_date").alias("dispatch_date"), F.coalesce("qty", F.lit(0.0)).alias("qty"), "category")
