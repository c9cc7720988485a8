"""Batch lifecycle and shelf life: headers, dwell and transit grades, freshness, profiles.

Pattern used throughout: "first"/"last" rows are picked with `min_by`/`max_by` on line_no
inside a grouped aggregation (partial aggregation keeps shuffles at one row per key per
task), then attached to detail rows by an equi-join on the grouping key. No step needs a
window over a hot key, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import season, shelf_life_match, shelf_status


def _nn(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def batch_header(fm: DataFrame) -> DataFrame:
    """Per batch: product, category, location, date and quantity of its first manufacturing row."""
    h = F.min_by(F.struct("line_no", "product", "category", "city", "event_date", "qty"), "line_no")
    return (fm.where(_nn("batch_id")).groupBy("batch_id").agg(h.alias("h"))
            .select("batch_id", F.col("h.line_no").alias("line_no"), F.col("h.product").alias("product"),
                    F.col("h.category").alias("category"), F.col("h.city").alias("location"),
                    F.col("h.event_date").alias("mfg_date"), F.col("h.qty").alias("mfg_qty")))


def dealer_dispatches(dd: DataFrame) -> DataFrame:
    """Every dealer -> retailer shipment with a batch id."""
    return dd.where(_nn("batch_id")).select(
        "line_no", "batch_id", "dealer", "retailer", "city", "qty",
        F.col("event_date").alias("dispatch_date"))


def factory_dwell(fd: DataFrame, header: DataFrame) -> DataFrame:
    """Per factory dispatch: days held since the batch's manufacture, floored at 0 (0 if unknown)."""
    mfg = header.select("batch_id", "mfg_date")
    rows = fd.where(_nn("batch_id")).join(mfg, "batch_id", "left")
    held = F.coalesce(F.greatest(F.datediff("event_date", "mfg_date"), F.lit(0)), F.lit(0))
    return rows.select("line_no", "batch_id", "dealer", "city", "qty",
                       F.col("event_date").alias("dispatch_date"), held.cast("int").alias("days_held"))


def _last_by_line(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    last = F.max_by(F.struct("line_no", "event_date"), "line_no")
    return (df.where(_nn(*keys)).groupBy(*keys).agg(last.alias("l"))
            .select(*keys, F.col("l.line_no").alias(f"{prefix}_line_no"),
                    F.col("l.event_date").alias(f"{prefix}_date")))


def dealer_transit(dr: DataFrame, fd: DataFrame) -> DataFrame:
    """Per dealer receipt: days since the last dispatch of that batch to that dealer.

    > 7 Delayed, <= 3 Fast, else Normal; no dispatch or a missing date: null days, Unknown.
    """
    last = _last_by_line(fd, ["batch_id", "dealer"], "dispatch")
    rows = dr.where(_nn("batch_id", "dealer")).join(last, ["batch_id", "dealer"], "left")
    days = F.when(F.col("dispatch_date").isNotNull() & F.col("event_date").isNotNull(),
                  F.greatest(F.datediff("event_date", "dispatch_date"), F.lit(0)))
    status = (F.when(days.isNull(), "Unknown").when(days > 7, "Delayed")
              .when(days <= 3, "Fast").otherwise("Normal"))
    return rows.select("line_no", "batch_id", "dealer", F.col("event_date").alias("receipt_date"),
                       "dispatch_line_no", days.cast("int").alias("transit_days"), status.alias("status"))


def retailer_transit(rr: DataFrame, dd: DataFrame) -> DataFrame:
    """Per retailer receipt: days since the last dealer shipment of the batch to that retailer.

    > 5 Delayed, <= 2 Fast, else Normal; no shipment or a missing date: 0 days, Unknown.
    """
    last = _last_by_line(dd, ["batch_id", "retailer"], "dispatch")
    rows = rr.where(_nn("batch_id", "retailer")).join(last, ["batch_id", "retailer"], "left")
    known = F.col("dispatch_date").isNotNull() & F.col("event_date").isNotNull()
    days = F.when(known, F.greatest(F.datediff("event_date", "dispatch_date"), F.lit(0))).otherwise(0)
    status = (F.when(~known, "Unknown").when(days > 5, "Delayed")
              .when(days <= 2, "Fast").otherwise("Normal"))
    return rows.select("line_no", "batch_id", "retailer", "city", F.col("event_date").alias("receipt_date"),
                       "dispatch_line_no", days.cast("int").alias("transit_days"), status.alias("status"))


def shelf_life_days(header: DataFrame) -> DataFrame:
    """Per batch: total shelf life from the longest product keyword (180 days if none)."""
    text = F.lower(F.concat(F.coalesce("product", F.lit("nan")), F.lit(" "),
                            F.coalesce("category", F.lit("nan"))))
    keyword, days = shelf_life_match(text)
    return header.select("batch_id", keyword.alias("matched_keyword"), days.cast("int").alias("shelf_life_days"))


def receipts_with_product(rr: DataFrame, fm: DataFrame) -> DataFrame:
    """Each retailer receipt paired with each manufacturing row of its batch."""
    r = rr.where(_nn("batch_id")).select(F.col("line_no").alias("rr_line_no"), "batch_id", "retailer",
                                         F.col("event_date").alias("receipt_date"), "qty")
    m = fm.where(_nn("batch_id")).select(F.col("line_no").alias("fm_line_no"), "batch_id", "product")
    return r.join(m, "batch_id").select("rr_line_no", "fm_line_no", "batch_id", "retailer", "product",
                                        "receipt_date", "qty")


def city_quadrants(dd: DataFrame, rtransit: DataFrame) -> DataFrame:
    """Per (batch, dealer, receiving city): shipped quantity vs mean retailer transit quadrant."""
    last = (rtransit.groupBy("batch_id", "retailer")
            .agg(F.max_by(F.struct("city", "transit_days"), "line_no").alias("r"))
            .select("batch_id", "retailer", F.col("r.city").alias("rcity"), F.col("r.transit_days").alias("t")))
    rows = dd.where(_nn("batch_id", "dealer", "retailer")).join(last, ["batch_id", "retailer"])
    g = rows.groupBy("batch_id", "dealer", F.col("rcity").alias("city")).agg(
        F.sum(F.coalesce("qty", F.lit(0.0))).alias("sales"), F.avg("t").alias("mean_t"))
    low = F.col("mean_t") <= 2
    high_sales = F.col("sales") > 100
    insight = (F.when(low & high_sales, "Low Transit → High Sales (Optimal)")
               .when(low, "Low Transit → Low Sales (Demand Issue)")
               .when(high_sales, "High Transit → High Sales (Strong Demand)")
               .otherwise("High Transit → Low Sales (Logistics Issue)"))
    return g.select("batch_id", "dealer", "city", "sales", F.round("mean_t", 1).alias("avg_transit"),
                    insight.alias("insight"))


def transit_metrics(dtransit: DataFrame, rtransit: DataFrame) -> DataFrame:
    """Per batch: mean dealer and retailer transit over matched receipts, 1 decimal, else 0."""
    d = dtransit.select("batch_id", F.when(F.col("status") != "Unknown", F.col("transit_days")).alias("d"),
                        F.lit(None).cast("int").alias("r"))
    r = rtransit.select("batch_id", F.lit(None).cast("int").alias("d"),
                        F.when(F.col("status") != "Unknown", F.col("transit_days")).alias("r"))
    return d.unionByName(r).groupBy("batch_id").agg(
        F.coalesce(F.round(F.avg("d"), 1), F.lit(0.0)).alias("avg_dealer_transit"),
        F.coalesce(F.round(F.avg("r"), 1), F.lit(0.0)).alias("avg_retailer_transit"))


def batch_shelf_status(header: DataFrame, shelf: DataFrame, rr: DataFrame) -> DataFrame:
    """Per batch: shelf life, days used up to its latest retail receipt, days left, status."""
    latest = rr.where(_nn("batch_id")).groupBy("batch_id").agg(F.max("event_date").alias("latest"))
    rows = header.select("batch_id", "mfg_date").join(shelf, "batch_id").join(latest, "batch_id", "left")
    elapsed = F.coalesce(F.greatest(F.datediff("latest", "mfg_date"), F.lit(0)), F.lit(0)).cast("int")
    remaining = (F.col("shelf_life_days") - elapsed).cast("int")
    return rows.select("batch_id", "shelf_life_days", elapsed.alias("elapsed_days"),
                       remaining.alias("remaining_days"),
                       shelf_status(remaining, F.col("shelf_life_days")).alias("status"))


def expiring_stock(header: DataFrame, shelf: DataFrame, stock: DataFrame, as_of: str) -> DataFrame:
    """Per batch and retailer: units on the shelf on a day, with their expiry date and status.

    `stock` has stock rows with batch ids, own or linked. The latest
    count up to the day decides; shelves counted empty give no row.
    """
    day = F.to_date(F.lit(as_of))
    now = (stock.where(_nn("batch_id") & _nn("retailer") & (F.col("event_date") <= day))
           .groupBy("batch_id", "retailer").agg(F.max_by(F.struct("event_date", "stock"), F.struct("event_date", "line_no")).alias("last"))
           .where("last.stock > 0"))
    expiry = F.date_add("mfg_date", F.col("shelf_life_days"))
    left = F.datediff(expiry, day)
    return (now.join(header.where(_nn("mfg_date")).select("batch_id", "mfg_date"), "batch_id").join(shelf, "batch_id")
            .select("batch_id", "retailer", F.col("last.event_date").alias("snapshot_date"), F.col("last.stock").alias("units"),
                    expiry.alias("expiry_date"), left.alias("remaining_days"), shelf_status(left, F.col("shelf_life_days")).alias("status")))


def dealer_profiles(fm: DataFrame, fd: DataFrame, dr: DataFrame, dd: DataFrame, rr: DataFrame,
                    header: DataFrame | None = None, shelf: DataFrame | None = None,
                    rtransit: DataFrame | None = None, quadrants: DataFrame | None = None) -> DataFrame:
    """Per (batch, dealer) with a factory dispatch and a dated outbound shipment.

    From the last dispatch to the dealer: quantity, date, location and season. days_elapsed runs
    from manufacture to the latest last-receipt among the dealer's retailers (never below 0);
    remaining = shelf life - elapsed, graded, then floored at 0. Legs: factory -> dealer (last
    receipt - last dispatch) and holding (latest outbound - last receipt), both floored at 0.
    last_mile_days is the mean of the dealer's rounded quadrant transit means, else 0.
    Frames a caller already built (header, shelf life, retailer transit, quadrants) can be
    passed in, so a report that also shows them computes each once.
    """
    header = header if header is not None else batch_header(fm)
    shelf = shelf if shelf is not None else shelf_life_days(header)
    key = ["batch_id", "dealer"]
    last_fd = (fd.where(_nn(*key)).groupBy(*key)
               .agg(F.max_by(F.struct("qty", "event_date", "city"), "line_no").alias("f"))
               .select(*key, F.col("f.qty").alias("dispatch_qty"), F.col("f.event_date").alias("dispatch_date"),
                       F.col("f.city").alias("location")))
    last_dr = (dr.where(_nn(*key)).groupBy(*key)
               .agg(F.max_by("event_date", "line_no").alias("receipt_date")))
    outbound = (dd.where(_nn(*key) & F.col("event_date").isNotNull()).groupBy(*key)
                .agg(F.max("event_date").alias("latest_outbound")))
    rt = rtransit if rtransit is not None else retailer_transit(rr, dd)
    last_rr = (rt.groupBy("batch_id", "retailer").agg(F.max_by("receipt_date", "line_no").alias("rdate")))
    reached = (dd.where(_nn(*key, "retailer")).select(*key, "retailer").distinct()
               .join(last_rr, ["batch_id", "retailer"]).groupBy(*key).agg(F.max("rdate").alias("last_retail")))
    quads = (quadrants if quadrants is not None else city_quadrants(dd, rt)) \
        .groupBy(*key).agg(F.avg("avg_transit").alias("last_mile"))
    rows = (last_fd.join(outbound, key).join(last_dr, key, "left").join(reached, key, "left")
            .join(quads, key, "left").join(header.select("batch_id", "mfg_date"), "batch_id", "left")
            .join(shelf, "batch_id", "left"))
    end = F.greatest(F.col("mfg_date"), F.col("last_retail"))
    elapsed = F.coalesce(F.greatest(F.datediff(end, "mfg_date"), F.lit(0)), F.lit(0))
    life = F.coalesce(F.col("shelf_life_days"), F.lit(180))
    remaining = life - elapsed
    return rows.select(
        "batch_id", "dealer", "location", "dispatch_qty", "dispatch_date",
        season(F.col("dispatch_date")).alias("season"),
        life.cast("int").alias("shelf_life_days"), elapsed.cast("int").alias("days_elapsed"),
        F.greatest(remaining, F.lit(0)).cast("int").alias("remaining_days"),
        shelf_status(remaining, life).alias("status"),
        F.coalesce(F.greatest(F.datediff("receipt_date", "dispatch_date"), F.lit(0)), F.lit(0)).cast("int").alias("factory_to_dealer_days"),
        F.coalesce(F.greatest(F.datediff("latest_outbound", "receipt_date"), F.lit(0)), F.lit(0)).cast("int").alias("holding_days"),
        F.coalesce(F.col("last_mile"), F.lit(0.0)).alias("last_mile_days"),
    )


def _nested(df: DataFrame, name: str, order: str, *fields: str) -> DataFrame:
    """Per batch, its rows as an array of structs sorted by `order` (bounded by the batch's rows)."""
    return df.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct(order, *fields))).alias(name))


def batch_lifecycle_report(fm: DataFrame, fd: DataFrame, dr: DataFrame, dd: DataFrame, rr: DataFrame) -> DataFrame:
    """Nested lifecycle of every manufactured batch: header, shelf status, movements, grades.

    Every section is grouped by batch_id. Stages that are stored in buckets by batch (`bucketed_stages`)
    are not shuffled again for it.
    """
    header = batch_header(fm)
    shelf = shelf_life_days(header)
    status = batch_shelf_status(header, shelf, rr)
    dwell = _nested(factory_dwell(fd, header), "dispatches", "line_no", "dealer", "city", "qty", "dispatch_date", "days_held")
    dt = dealer_transit(dr, fd)
    receipts = _nested(dt, "dealer_receipts", "line_no", "dealer", "receipt_date", "transit_days", "status")
    ships = _nested(dealer_dispatches(dd), "shipments", "line_no", "dealer", "retailer", "city", "qty", "dispatch_date")
    rt = retailer_transit(rr, dd)
    retail = _nested(rt, "retailer_receipts", "line_no", "retailer", "city", "receipt_date", "transit_days", "status")
    quadrant_rows = city_quadrants(dd, rt)
    profiles = _nested(dealer_profiles(fm, fd, dr, dd, rr, header, shelf, rt, quadrant_rows), "dealer_profiles", "dealer",
                       "location", "dispatch_qty", "days_elapsed", "remaining_days", "status", "season",
                       "factory_to_dealer_days", "holding_days", "last_mile_days")
    quads = _nested(quadrant_rows, "quadrants", "dealer", "city", "sales", "avg_transit", "insight")
    metrics = transit_metrics(dt, rt)
    out = header.join(status, "batch_id", "left")
    for part in (metrics, dwell, receipts, ships, retail, profiles, quads):
        out = out.join(part, "batch_id", "left")
    return out
