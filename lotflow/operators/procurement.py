"""Procurement planning: batch facts, stage lags, demand, risk, recommendations, allocations.

Design: `batch_facts` is ONE grouped aggregation keyed by batch_id over the union of all six
stages, with conditional aggregates per stage (sums, counts, earliest/latest dates, sums of
day numbers for mean dates). Everything per batch (balance, lags, demand, consumption, risk,
lock, recommendation, scenarios) is a projection of that row. City- and retailer-level facts
are one more aggregation each, keyed by (batch_id, city) and (batch_id, retailer). Mean-date
differences are computed from integer day sums with exact integer division, so a floor never
lands one day off through floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import constrain_order
from lotflow.sources.stages import Stages

SALES_WINDOW_DAYS = 15.0
GROWTH = 1.1
SAFETY = 0.2


def _s(k: int, c) -> Column:
    return F.when(F.col("stage_no") == k, c)


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for integer columns with den > 0."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def trunc_div(num: Column, den: Column) -> Column:
    """Exact integer division truncated toward zero, den > 0."""
    return F.when(num >= 0, floor_div(num, den)).otherwise(-floor_div(-num, den))


def _mean_gap_floor(sum_a, n_a, sum_b, n_b) -> Column:
    """floor(mean(a) - mean(b)) from day-number sums, floored at 0; 0 if a side is empty."""
    num = F.col(sum_a) * F.col(n_b) - F.col(sum_b) * F.col(n_a)
    den = F.col(n_a) * F.col(n_b)
    return F.when((F.col(n_a) > 0) & (F.col(n_b) > 0),
                  F.greatest(floor_div(num, den), F.lit(0))).otherwise(F.lit(0)).cast("int")


def batch_facts(stages: Stages) -> DataFrame:
    """One row per manufactured batch with every per-batch figure the plans need."""
    ev = stages.events().where(F.col("batch_id").isNotNull())
    day = F.unix_date("event_date").cast("long")
    aggs = [
        F.count(_s(1, F.lit(1))).alias("n1"),
        F.coalesce(F.sum(_s(1, F.col("qty"))), F.lit(0.0)).alias("made"),
        F.min(_s(1, F.col("event_date"))).alias("mfg_date"),
        F.min_by(F.struct("product", "category"), _s(1, F.col("line_no"))).alias("first"),
        F.coalesce(F.sum(_s(2, F.col("qty"))), F.lit(0.0)).alias("dispatched"),
        F.count(_s(2, F.lit(1))).alias("n2"),
        F.count(_s(3, F.lit(1))).alias("n3"),
        F.count(_s(5, F.lit(1))).alias("n5"),
        F.coalesce(F.sum(_s(5, F.col("qty"))), F.lit(0.0)).alias("received"),
        F.max(_s(5, F.col("event_date"))).alias("latest_receipt"),
        F.coalesce(F.sum(_s(6, F.col("stock"))), F.lit(0.0)).alias("stock"),
    ]
    for k in (2, 3, 4, 5):
        aggs.append(F.coalesce(F.sum(_s(k, day)), F.lit(0)).alias(f"dsum{k}"))
        aggs.append(F.count(_s(k, F.col("event_date"))).alias(f"dn{k}"))
    f = ev.groupBy("batch_id").agg(*aggs).where(F.col("n1") > 0)
    sales = F.greatest(F.col("received") - F.col("stock"), F.lit(0.0))
    daily = sales / F.lit(SALES_WINDOW_DAYS)
    f = f.select(
        "*",
        F.col("first.product").alias("product"), F.col("first.category").alias("category"),
        _mean_gap_floor("dsum3", "dn3", "dsum2", "dn2").alias("transit_days"),
        _mean_gap_floor("dsum4", "dn4", "dsum3", "dn3").alias("holding_days"),
        sales.alias("sales"), daily.alias("daily"),
        (daily * F.lit(SALES_WINDOW_DAYS) * F.lit(GROWTH)).alias("next_demand"),
    ).drop("first")
    lead_raw = F.datediff("latest_receipt", "mfg_date")
    lead = F.when(lead_raw.isNull() | (lead_raw == 0),
                  F.col("transit_days") + F.col("holding_days") + F.lit(5)).otherwise(lead_raw)
    cover = F.when(F.col("daily") > 0, F.col("stock") / F.col("daily")).otherwise(F.lit(0.0))
    f = f.withColumn("lead_days", lead.cast("int")).withColumn("cover_days", cover)
    gap = F.col("cover_days") - F.col("lead_days")
    return f.withColumn("gap", gap).withColumn("risk", _risk(gap))


def _risk(gap: Column) -> Column:
    return F.when(gap < 0, "HIGH").when(gap < 5, "MEDIUM").otherwise("LOW")


def batch_balance(facts: DataFrame) -> DataFrame:
    return facts.select("batch_id", "product", "category", "mfg_date", "made", "dispatched",
                        F.greatest(F.col("made") - F.col("dispatched"), F.lit(0.0)).alias("factory_remaining"))


def stage_lags(facts: DataFrame) -> DataFrame:
    risk = F.when(F.col("transit_days") > 7, "High Risk").otherwise("Normal")
    return facts.select("batch_id", "transit_days", "holding_days", risk.alias("transit_risk"))


def demand_projection(facts: DataFrame) -> DataFrame:
    return facts.select("batch_id", "received", "stock", "sales", "daily", "next_demand")


def timing_risk(facts: DataFrame) -> DataFrame:
    return facts.select("batch_id", "lead_days", "cover_days", "gap", "risk")


def consumption_meter(facts: DataFrame, as_of: str, shelf_life: int = 270) -> DataFrame:
    """Per batch and stage 1-5: days of the shelf life used up by the stage's mean date."""
    start = F.unix_date(F.coalesce(F.col("mfg_date"), F.to_date(F.lit(as_of)))).cast("long")
    labels = ["Factory", "Dispatch", "Dealer Rec.", "Dealer Push", "Retail Shelf"]
    parts = [F.struct(F.lit(1).alias("stage_no"), F.lit(labels[0]).alias("stage"), F.lit(0).cast("long").alias("days"))]
    for k in (2, 3, 4, 5):
        n = F.col(f"dn{k}")
        days = F.when(n > 0, F.greatest(floor_div(F.col(f"dsum{k}") - n * start, n), F.lit(0))).otherwise(F.lit(0))
        parts.append(F.struct(F.lit(k).alias("stage_no"), F.lit(labels[k - 1]).alias("stage"), days.cast("long").alias("days")))
    rows = facts.select("batch_id", F.inline(F.array(*parts)))
    pct = F.round(F.least(F.lit(100.0), F.col("days") / F.lit(float(shelf_life)) * F.lit(100.0)), 1)
    return rows.select("batch_id", "stage_no", "stage", F.col("days").cast("int").alias("days_elapsed"),
                       pct.alias("pct_consumed"))


def allocation_lock(facts: DataFrame, as_of: str) -> DataFrame:
    """Lock date = manufacture + trunc(0.2 * lead) days; locked once as_of reaches it."""
    offset = ((F.col("lead_days") * 2) / F.lit(10)).cast("int")
    lock = F.date_add("mfg_date", offset)
    return facts.select("batch_id", lock.alias("lock_date"),
                        F.coalesce(F.to_date(F.lit(as_of)) >= lock, F.lit(False)).alias("locked"))


def recommend_production(facts: DataFrame, as_of: str) -> DataFrame:
    """Whether to produce (HIGH/MEDIUM risk), how much, and when to start."""
    qty = F.greatest(
        (F.col("next_demand") - F.col("stock") + F.col("next_demand") * F.lit(SAFETY)).cast("long"), F.lit(0))
    offset = F.greatest(F.col("gap").try_cast("int"), F.lit(0))
    return facts.select(
        "batch_id", F.col("risk").isin("HIGH", "MEDIUM").alias("needed"), qty.cast("long").alias("quantity"),
        offset.alias("start_offset"), F.date_add(F.to_date(F.lit(as_of)), offset).alias("start_date"),
        (offset == 0).alias("immediate"))


def order_constraints(plan: DataFrame, moq: int = 500, lot: int = 100, cap: int = 20000) -> DataFrame:
    constrained, message = constrain_order(F.col("quantity"), moq, lot, cap)
    return plan.select("batch_id", "quantity", constrained.alias("constrained"), message.alias("message"))


# ------------------------------------------------------------------------- dealer volumes

def slow_dealers(dd: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Dealers whose volume in a batch is strictly below `ratio` x the batch's mean dealer volume."""
    vol = (dd.where(F.col("batch_id").isNotNull() & F.col("dealer").isNotNull())
           .groupBy("batch_id", "dealer").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume")))
    mean = F.avg("volume").over(Window.partitionBy("batch_id"))
    return (vol.withColumn("mean_volume", mean)
            .where(F.col("volume") < F.lit(ratio) * F.col("mean_volume"))
            .select("batch_id", "dealer", "volume", "mean_volume"))


def distribution_plan(dd: DataFrame, plan: DataFrame) -> DataFrame:
    """Split recommended quantity over past (city, dealer, retailer) routes by volume share."""
    key = ["batch_id", "city", "dealer", "retailer"]
    routes = (dd.where(F.col("batch_id").isNotNull() & F.col("city").isNotNull()
                       & F.col("dealer").isNotNull() & F.col("retailer").isNotNull())
              .groupBy(*key).agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume")))
    q = plan.where(F.col("quantity") > 0).select("batch_id", "quantity")
    rows = routes.join(q, "batch_id").withColumn("total", F.sum("volume").over(Window.partitionBy("batch_id")))
    share = F.col("volume") / F.col("total")
    allocated = F.bround(share * F.col("quantity"), 0).cast("long")
    return (rows.where(F.col("total") > 0)
            .select(*key, F.round(share * 100, 2).alias("share_pct"), allocated.alias("allocated"))
            .where(F.col("allocated") != 0))


# --------------------------------------------------------------------------- city level

def city_facts(stages: Stages, facts: DataFrame) -> DataFrame:
    """One row per (batch, city) with retail receipts in that city, for manufactured batches."""
    ev = (stages.events(3, 4, 5, 6)
          .where(F.col("batch_id").isNotNull() & F.col("city").isNotNull()))
    day = F.unix_date("event_date").cast("long")
    g = ev.groupBy("batch_id", "city").agg(
        F.count(_s(5, F.lit(1))).alias("rr_rows"),
        F.coalesce(F.sum(_s(5, F.col("qty"))), F.lit(0.0)).alias("received"),
        F.coalesce(F.sum(_s(5, day)), F.lit(0)).alias("rsum"),
        F.count(_s(5, F.col("event_date"))).alias("rn"),
        F.coalesce(F.sum(_s(3, day)), F.lit(0)).alias("csum3"), F.count(_s(3, F.col("event_date"))).alias("cn3"),
        F.coalesce(F.sum(_s(4, day)), F.lit(0)).alias("csum4"), F.count(_s(4, F.col("event_date"))).alias("cn4"),
        F.coalesce(F.sum(_s(6, F.col("stock"))), F.lit(0.0)).alias("stock"),
    ).where(F.col("rr_rows") > 0)
    batch = facts.select("batch_id", "mfg_date", F.col("holding_days").alias("batch_holding"))
    rows = g.join(batch, "batch_id")
    local = F.greatest(floor_div(F.col("csum4") * F.col("cn3") - F.col("csum3") * F.col("cn4"),
                                 F.col("cn3") * F.col("cn4")), F.lit(0))
    has_local = (F.col("cn3") > 0) & (F.col("cn4") > 0)
    return rows.withColumn("holding_days", F.when(has_local, local).otherwise(F.col("batch_holding")).cast("int")) \
               .withColumn("from_batch", ~has_local)


def city_freshness(cities: DataFrame, as_of: str, shelf_life: int = 270) -> DataFrame:
    """Per (batch, city): mean shelf-life days left on arrival at retailers, truncated."""
    start = F.unix_date(F.coalesce(F.col("mfg_date"), F.to_date(F.lit(as_of)))).cast("long")
    n = F.col("rn")
    num = F.lit(shelf_life) * n - (F.col("rsum") - n * start)
    avg_left = trunc_div(num, n).cast("int")
    status = F.when(avg_left < 30, "Critical").when(avg_left < 90, "Warning").otherwise("Fresh")
    return cities.where(n > 0).select("batch_id", "city", avg_left.alias("avg_remaining_days"), status.alias("status"))


def city_holding(cities: DataFrame) -> DataFrame:
    return cities.select("batch_id", "city", "holding_days", "from_batch")


def _velocity(df: DataFrame) -> DataFrame:
    sales = F.greatest(F.col("received") - F.col("stock"), F.lit(0.0))
    return (df.withColumn("sales", sales)
            .withColumn("velocity", sales / F.lit(SALES_WINDOW_DAYS))
            .withColumn("sell_through", F.when(F.col("received") > 0, sales / F.col("received")).otherwise(F.lit(0.0))))


def city_velocity(cities: DataFrame) -> DataFrame:
    """Per (batch, city): velocity and sell-through banded with weight, timing rule and note."""
    v = _velocity(cities)
    st = F.col("sell_through")
    band = F.when(st >= 0.75, "High Velocity").when(st <= 0.35, "High Shelf-Life Risk").otherwise("Medium Velocity")
    weight = F.when(st >= 0.75, 1.5).when(st <= 0.35, 0.4).otherwise(1.0)
    timing = F.when(st >= 0.75, "Immediate Start").when(st <= 0.35, "Delay / Safe Date Only").otherwise("Standard Window")
    note = (F.when(st >= 0.75, F.lit("Fast mover; prioritize dispatch."))
            .when(st <= 0.35, F.format_string("Stagnant; Holding avg %d days.", F.col("holding_days")))
            .otherwise(F.lit("Steady flow; maintain levels.")))
    return v.select("batch_id", "city", "received", "stock", "velocity", "sell_through", band.alias("band"),
                    weight.alias("weight"), timing.alias("timing_rule"), note.alias("note"),
                    (F.col("velocity") * weight).alias("score"), "holding_days", "sales")


def retailer_positions(stages: Stages, facts: DataFrame) -> DataFrame:
    """Per (batch, retailer) seen in the batch's receipts or stock: total received and stock."""
    ev = stages.events(5, 6).where(F.col("batch_id").isNotNull() & F.col("retailer").isNotNull())
    g = ev.groupBy("batch_id", "retailer").agg(
        F.coalesce(F.sum(_s(5, F.col("qty"))), F.lit(0.0)).alias("received"),
        F.coalesce(F.sum(_s(6, F.col("stock"))), F.lit(0.0)).alias("stock"))
    return g.join(facts.where(F.col("n5") > 0).select("batch_id"), "batch_id", "left_semi")


def retailer_velocity(positions: DataFrame) -> DataFrame:
    v = _velocity(positions)
    st = F.col("sell_through")
    band = F.when(st >= 0.70, "High Perf / Low Risk").when(st <= 0.30, "Low Perf / High Risk").otherwise("Stable")
    weight = F.when(st >= 0.70, 1.5).when(st <= 0.30, 0.3).otherwise(1.0)
    return v.select("batch_id", "retailer", "velocity", "sell_through", band.alias("band"), weight.alias("weight"),
                    (F.col("velocity") * weight).alias("score"), "sales")


def _exact_share(q: Column, part: Column, total: Column) -> Column:
    """floor(q * part / total) in exact decimal arithmetic (part, total >= 0, total > 0)."""
    num = q.cast("decimal(20,0)") * part
    t = F.floor(num / total).cast("long")
    return (F.when((t + 1) * total <= num, t + 1).when(t * total > num, t - 1).otherwise(t)).cast("long")


def _allocate(scored: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    # score = sales / 15 * weight; weights are tenths, so q * score / S reduces exactly to
    # q * sales * (10 * weight) / sum(sales * (10 * weight)).
    w10 = F.round(F.col("weight") * 10).cast("int").cast("decimal(4,0)")
    part = F.col("sales").cast("decimal(24,6)") * w10
    q = plan.where(F.col("quantity") > 0).select("batch_id", "quantity")
    per_batch = Window.partitionBy("batch_id")
    rows = (scored.join(q, "batch_id").withColumn("part", part)
            .withColumn("S", F.sum("score").over(per_batch))
            .withColumn("P", F.sum("part").over(per_batch))
            .where(F.col("S") > 0))
    return rows.withColumn("allocation_qty", _exact_share(F.col("quantity"), F.col("part"), F.col("P"))) \
               .withColumn("share_pct", F.round(F.col("score") / F.col("S") * 100, 1))


def city_allocation(cv: DataFrame, plan: DataFrame) -> DataFrame:
    """Split recommended quantity over retail cities by velocity score (zeros kept)."""
    return _allocate(cv, plan, "city").select(
        "batch_id", "city", F.round("velocity", 1).alias("velocity"), "band", "timing_rule",
        "allocation_qty", "share_pct", "holding_days")


def retailer_allocation(rv: DataFrame, plan: DataFrame) -> DataFrame:
    """Split recommended quantity over retailers by performance score (zeros dropped)."""
    return _allocate(rv, plan, "retailer").where(F.col("allocation_qty") > 0).select(
        "batch_id", "retailer", F.round("velocity", 1).alias("velocity"), "band", "allocation_qty", "share_pct")


# ---------------------------------------------------------------------------- key events

def key_events(stages: Stages, facts: DataFrame, n: int = 3) -> DataFrame:
    """Per batch, the earliest `n` factory dispatches, dealer receipts and retailer receipts."""
    ev = stages.events(2, 3, 5).where(F.col("batch_id").isNotNull())
    ev = ev.join(facts.select("batch_id"), "batch_id", "left_semi")
    w = Window.partitionBy("batch_id", "stage_no").orderBy(F.col("event_date").asc_nulls_last(), "line_no")
    top = ev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    party = F.when(F.col("stage_no") == 5, F.col("retailer")).otherwise(F.col("dealer"))
    event = F.concat(
        F.coalesce(F.col("qty_text"), F.lit("None")), F.lit(" units"),
        F.when(party.isNotNull(), F.concat(F.lit(" ("), party, F.lit(")"))).otherwise(F.lit("")),
        F.lit(" on "), F.coalesce(F.date_format("event_date", "yyyy-MM-dd"), F.lit("Unknown")))
    found = top.select("batch_id", "stage_no", F.col("rank").cast("int").alias("rank"), event.alias("event"))
    missing = facts.select("batch_id", F.explode(F.filter(
        F.array(*[F.when(F.col(c) == 0, F.lit(k)) for k, c in ((2, "n2"), (3, "n3"), (5, "n5"))]),
        lambda x: x.isNotNull())).alias("stage_no"))
    placeholders = missing.select("batch_id", F.col("stage_no").cast("int").alias("stage_no"),
                                  F.lit(1).alias("rank"), F.lit("No data recorded.").alias("event"))
    return found.unionByName(placeholders)


# ---------------------------------------------------------------------------- scenarios

def what_if(facts: DataFrame, slow: DataFrame, scenarios: DataFrame, as_of: str,
            moq: int = 500, lot: int = 100, cap: int = 20000) -> DataFrame:
    """Re-plan every batch under every scenario (batches x scenarios rows).

    All scenarios form one array value, which is laid beside each batch and unfolded there. An empty
    table of scenarios gives no rows.
    """
    given = scenarios.agg(F.collect_list(F.struct(
        F.col("scenario_id").cast("long").alias("scenario_id"),
        F.coalesce("demand_change", F.lit(0.0)).alias("demand_change"),
        F.coalesce("lead_time_change", F.lit(0)).alias("lead_time_change"),
        F.coalesce("remove_slow_dealers", F.lit(False)).alias("remove_slow_dealers"),
        F.coalesce("use_constraints", F.lit(False)).alias("use_constraints"))))
    has_slow = slow.select("batch_id").distinct().withColumn("has_slow", F.lit(True))
    base = (facts.join(has_slow, "batch_id", "left").withColumn("_given", given.scalar())
            .select("*", F.inline("_given")).drop("_given"))
    f = 1 + F.col("demand_change") / 100
    hold = F.when(F.col("remove_slow_dealers") & F.coalesce(F.col("has_slow"), F.lit(False)),
                  F.col("holding_days") * 0.85).otherwise(F.col("holding_days").cast("double"))
    base = base.withColumn("hold", hold)
    sim_lead = F.greatest(F.lit(1.0), F.col("lead_days") - F.col("holding_days") + F.col("hold") + F.col("lead_time_change"))
    base = (base.withColumn("sim_lead", sim_lead.cast("double"))
            .withColumn("sim_next", F.col("next_demand") * f)
            .withColumn("sim_daily", F.col("daily") * f))
    cover = F.when(F.col("sim_daily") > 0, F.col("stock") / F.col("sim_daily")).otherwise(F.lit(0.0))
    base = base.withColumn("sim_gap", cover - F.col("sim_lead"))
    qty = F.greatest((F.col("sim_next") - F.col("stock") + F.lit(SAFETY) * F.col("sim_next")).cast("long"), F.lit(0))
    base = base.withColumn("raw_qty", qty.cast("long"))
    constrained, message = constrain_order(F.col("raw_qty"), moq, lot, cap)
    offset = F.greatest(F.col("sim_gap").try_cast("int"), F.lit(0))
    return base.select(
        "batch_id", "scenario_id", F.col("sim_next").alias("sim_next_demand"),
        F.col("sim_lead").alias("sim_lead_days"), "sim_gap", _risk(F.col("sim_gap")).alias("sim_risk"),
        F.when(F.col("use_constraints"), constrained).otherwise(F.col("raw_qty")).alias("sim_qty"),
        F.when(F.col("use_constraints"), message).otherwise(F.lit("None")).alias("constraint_msg"),
        F.date_add(F.to_date(F.lit(as_of)), offset).alias("start_date"),
        (F.col("holding_days") - F.col("hold")).alias("holding_saved"))


# ------------------------------------------------------------------------------ reports

def procurement_brief(facts: DataFrame, plan: DataFrame, city_alloc: DataFrame, cities: DataFrame,
                      retailers: DataFrame, top: int = 5) -> DataFrame:
    """Rule-based digest per batch: sufficiency, cover, quantity, start, top and risky places.

    `top` cities by allocation; all cities with high shelf-life risk and all low-performing
    retailers, lowest sell-through first, whether or not the batch needs production.
    """
    best = city_alloc.groupBy("batch_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("allocation_qty")).alias("k"), F.col("city").alias("city")))), 1, top).alias("t"))

    def worst(rows: DataFrame, band: str, name: str, alias: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct("sell_through", name)))
        return rows.where(F.col("band") == band).groupBy("batch_id").agg(F.transform(listed, lambda r: r[name]).alias(alias))

    restricted = worst(cities, "High Shelf-Life Risk", "city", "restricted")
    risky = worst(retailers, "Low Perf / High Risk", "retailer", "at_risk")
    rows = (facts.select("batch_id", "cover_days").join(plan, "batch_id")
            .join(best, "batch_id", "left").join(restricted, "batch_id", "left").join(risky, "batch_id", "left"))
    top_cities = F.transform(F.coalesce(F.col("t"), F.array().cast("array<struct<k:bigint,city:string>>")), lambda s: s["city"])
    empty = F.array().cast("array<string>")
    restricted = F.coalesce(F.col("restricted"), empty)
    at_risk = F.coalesce(F.col("at_risk"), empty)
    sufficiency = F.when(F.col("needed"), F.lit("Production needed")).otherwise(F.lit("Stock sufficient"))
    text = F.format_string(
        "%s. Cover %.1f days. Quantity %d units, start %s. Top cities: %s. Restricted: %s. At-risk retailers: %s.",
        sufficiency, F.col("cover_days"), F.col("quantity"),
        F.when(F.col("immediate"), F.lit("immediately")).otherwise(F.date_format("start_date", "yyyy-MM-dd")),
        F.coalesce(F.nullif(F.array_join(top_cities, ", "), F.lit("")), F.lit("none")),
        F.coalesce(F.nullif(F.array_join(restricted, ", "), F.lit("")), F.lit("none")),
        F.coalesce(F.nullif(F.array_join(at_risk, ", "), F.lit("")), F.lit("none")))
    return rows.select("batch_id", F.col("needed").alias("production_needed"), "cover_days", "quantity", "start_date",
                       top_cities.alias("top_cities"), restricted.alias("restricted_cities"),
                       at_risk.alias("at_risk_retailers"), text.alias("brief"))
