"""Batch tracing: stock linking, stage hops, anomaly tags and chain totals.

Design: every per-batch answer comes out of ONE aggregation keyed by batch_id over the
union of the stages (partial aggregation on the map side, so the shuffle carries at most one
row per batch per map task). The handful of stages a batch has (at most six) then become a
small array per batch, and hops, tags, totals and digests are array expressions on that row,
so chain_hops, flag_hops, chain_summary and anomaly_digest need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import junk_text
from lotflow.sources.stages import STAGE_NAMES, Stages, display_name

DISPLAY_NAMES = [display_name(s) for s in STAGE_NAMES]
STOCK_DISPLAY = display_name("retailer_stock")
STOCK_HOP = "Shelf Life (Stock Age)"
ARROW = " → "


# --------------------------------------------------------------------------- stock linking

# Stock and receipts match on these. Text that is no number conforms to a quantity of 0, so it is
# compared as well: it equals only itself, never a counted 0.
MATCHED_ON = ["retailer", "qty", "qty_junk"]
# Batches with the same receipt are joined to stock in lists of up to this length.
LIST_LENGTH = 1000


def _with_junk(rows: DataFrame) -> DataFrame:
    return rows.withColumn("qty_junk", junk_text("qty_text"))


def first_receipts(rr: DataFrame) -> DataFrame:
    """Per batch, what stock is matched on, from its first retailer receipt by line_no."""
    return (
        _with_junk(rr.where(F.col("batch_id").isNotNull()))
        .groupBy("batch_id")
        .agg(F.min_by(F.struct(*MATCHED_ON), "line_no").alias("f"))
        .select("batch_id", "f.*")
    )


def _receipt_keys(rr: DataFrame, receipts: str) -> DataFrame:
    if receipts == "first":
        return first_receipts(rr)
    if receipts == "all":
        return _with_junk(rr.where(F.col("batch_id").isNotNull())).select("batch_id", *MATCHED_ON).distinct()
    raise ValueError("receipts must be 'first' or 'all'")


def stock_with_links(rr: DataFrame, rs: DataFrame, receipts: str = "first", only_unique: bool = False) -> DataFrame:
    """Stock rows with batch ids filled in from matching retailer receipts.

    Rows with their own batch_id pass through (linked false, candidates 0). A row without one
    joins every batch whose receipt has the same retailer and quantity - the batch's first
    receipt by default, or any of its receipts with `receipts='all'`: one output row per match
    (linked true, candidates = matches); unmatched rows stay once with a null batch. Quantities
    that are no numbers match by their text. With `only_unique`, receipts that several batches
    share match nothing.
    """
    keys = _receipt_keys(rr, receipts).where(F.col("retailer").isNotNull() & F.col("qty").isNotNull())
    alike = Window.partitionBy(*MATCHED_ON)
    lists = (keys.withColumn("candidates", F.count("*").over(alike).cast("int"))
             .withColumn("part", F.floor(F.row_number().over(alike.orderBy("batch_id")) / LIST_LENGTH))
             .groupBy(*MATCHED_ON, "candidates", "part").agg(F.collect_list("batch_id").alias("batches")).drop("part"))
    if only_unique:
        lists = lists.where("candidates = 1")
    own = (rs.where(F.col("batch_id").isNotNull())
           .withColumn("linked", F.lit(False)).withColumn("candidates", F.lit(0)))
    lone = _with_junk(rs.where(F.col("batch_id").isNull()).drop("batch_id"))
    linked = (
        lone.join(lists, MATCHED_ON, "left")
        .select("*", F.explode_outer("batches").alias("batch_id"))
        .withColumn("linked", F.col("batch_id").isNotNull())
        .withColumn("candidates", F.coalesce("candidates", F.lit(0)))
        .drop("qty_junk", "batches")
    )
    return own.unionByName(linked)


def link_stock(rr: DataFrame, rs: DataFrame, receipts: str = "first") -> DataFrame:
    """(line_no, batch_id, linked, candidates) for every stock row and each of its matches."""
    return stock_with_links(rr, rs, receipts).select("line_no", "batch_id", "linked", "candidates")


def linked_stages(stages: Stages) -> Stages:
    """Stages whose stock rows carry linked batch ids, as far as first rows need them.

    Of the stock rows without a batch id, only the first per retailer and quantity can become the
    first row of a batch. Keeping just that one leaves at most one linked row for each batch.
    """
    own = stages.rs.where(F.col("batch_id").isNotNull())
    others = [c for c in stages.rs.columns if c not in ("batch_id", "retailer", "qty")]
    lone = (_with_junk(stages.rs.where(F.col("batch_id").isNull())).groupBy(*MATCHED_ON)
            .agg(F.min_by(F.struct(*others), "line_no").alias("first")).select(*MATCHED_ON, "first.*"))
    linked = lone.join(first_receipts(stages.rr), MATCHED_ON).drop("qty_junk")
    return stages.replace(rs=own.unionByName(linked))


# ------------------------------------------------------------------------------ first rows

def stage_firsts(events: DataFrame, stage_nos=range(1, 7)) -> DataFrame:
    """Per batch and stage k: l{k} = first line_no, d{k} = that row's date (null if none)."""
    aggs = []
    for k in stage_nos:
        order = F.when(F.col("stage_no") == k, F.col("line_no"))
        aggs.append(F.min(order).alias(f"l{k}"))
        aggs.append(F.min_by("event_date", order).alias(f"d{k}"))
    return events.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(*aggs)


def _name(stage_no: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DISPLAY_NAMES]), stage_no)


def hop_tags(to_stage: Column, days: Column, transit_days: int = 7, stock_days: int = 30) -> Column:
    """Anomaly tags of one hop, in fixed order; empty (never null) when none apply."""
    at_stock = to_stage == F.lit(STOCK_DISPLAY)
    return F.filter(
        F.array(
            F.when(to_stage.isNotNull() & ~at_stock & (days > transit_days), F.lit("Transit-Time Anomaly")),
            F.when(at_stock & (days > stock_days), F.lit("Expired/Stagnant Stock")),
            F.when(to_stage.isNotNull() & (days < 0), F.lit("Data Consistency Anomaly")),
        ),
        lambda t: t.isNotNull(),
    )


_HOP_TYPE = ("array<struct<hop_no:int,from_stage:string,to_stage:string,hop:string,days:int,"
             "tags:array<string>,is_anomaly:boolean>>")


def batch_chains(stages: Stages, transit_days: int = 7, stock_days: int = 30,
                 order: str = "date") -> DataFrame:
    """One row per batch with at least one dated stage: `hops` array of hop structs.

    Each stage contributes its first row (lowest line_no); a stage whose first row has no date
    drops out. Stages are ordered by date with stage order breaking ties (`order='stage'`
    keeps plain stage order, where negative hops become visible).

    The per-batch arrays are built in steps (stops, neighbour pairs, hops, tags), each its own
    projected column: expressions inside lambdas are not shared, so a step that referenced an
    earlier step's expression would recompute it at every reference.
    """
    return _chains(stage_firsts(linked_stages(stages).events()), transit_days, stock_days, order)


def _chains(firsts: DataFrame, transit_days: int, stock_days: int, order: str = "date") -> DataFrame:
    """Hop arrays from `stage_firsts` rows."""
    stops = F.filter(
        F.array(*[F.struct(F.col(f"d{k}").alias("d"), F.lit(k).alias("k")) for k in range(1, 7)]),
        lambda s: s["d"].isNotNull(),
    )
    if order == "date":
        stops = F.array_sort(stops)
    step = firsts.select("batch_id", stops.alias("stops")).where(F.size("stops") > 0)
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("stops") - 1),
        lambda i: F.struct(i.cast("int").alias("hop_no"), F.element_at(F.col("stops"), i).alias("a"),
                           F.element_at(F.col("stops"), i + 1).alias("b")))
    no_pairs = F.array().cast("array<struct<hop_no:int,a:struct<d:date,k:int>,b:struct<d:date,k:int>>>")
    step = step.select("batch_id", "stops", F.when(F.size("stops") >= 2, pairs).otherwise(no_pairs).alias("pairs"))
    step = step.select("batch_id", F.transform("pairs", lambda p: F.struct(
        p["hop_no"].alias("hop_no"), _name(p["a"]["k"]).alias("from_stage"), _name(p["b"]["k"]).alias("to_stage"),
        F.datediff(p["b"]["d"], p["a"]["d"]).alias("days"))).alias("raw"), F.size("stops").alias("n"),
        _name(F.col("stops")[0]["k"]).alias("only"))
    step = step.select("batch_id", "n", "only", F.transform("raw", lambda h: F.struct(
        h["hop_no"].alias("hop_no"), h["from_stage"].alias("from_stage"), h["to_stage"].alias("to_stage"),
        F.when(h["to_stage"] == F.lit(STOCK_DISPLAY), F.lit(STOCK_HOP))
         .otherwise(F.concat(h["from_stage"], F.lit(ARROW), h["to_stage"])).alias("hop"),
        h["days"].alias("days"),
        hop_tags(h["to_stage"], h["days"], transit_days, stock_days).alias("tags"))).alias("tagged"))
    start = F.array(F.struct(
        F.lit(1).alias("hop_no"), F.col("only").alias("from_stage"), F.lit(None).cast("string").alias("to_stage"),
        F.concat(F.col("only"), F.lit(" (Start)")).alias("hop"), F.lit(0).alias("days"),
        F.array().cast("array<string>").alias("tags"), F.lit(False).alias("is_anomaly")))
    full = F.transform("tagged", lambda h: F.struct(
        h["hop_no"].alias("hop_no"), h["from_stage"].alias("from_stage"), h["to_stage"].alias("to_stage"),
        h["hop"].alias("hop"), h["days"].alias("days"), h["tags"].alias("tags"),
        (F.size(h["tags"]) > 0).alias("is_anomaly")))
    hops = F.when(F.col("n") == 1, start).otherwise(full).cast(_HOP_TYPE)
    return step.select("batch_id", hops.alias("hops"))


def _explode_hops(chains: DataFrame) -> DataFrame:
    return chains.select("batch_id", F.inline("hops"))


def chain_hops(stages: Stages, order: str = "date") -> DataFrame:
    """Per batch, its ordered hops with whole days between neighbouring stages."""
    return _explode_hops(batch_chains(stages, order=order)).select(
        "batch_id", "hop_no", "from_stage", "to_stage", "hop", "days")


def flag_hops(stages: Stages, transit_days: int = 7, stock_days: int = 30) -> DataFrame:
    """chain_hops rows with anomaly tags (transit > 7, stock age > 30, negative days)."""
    return _explode_hops(batch_chains(stages, transit_days, stock_days)).select(
        "batch_id", "hop_no", "hop", "days", "tags", "is_anomaly")


def trace_entity_chains(events: DataFrame, transit_days: int = 7, stock_days: int = 30) -> DataFrame:
    """The hops of every dealer, retailer and city, from the first row of each stage that names it.

    An entity takes the place of the batch: same order, names, days and tags as in `flag_hops`.
    """
    named = F.array(*[F.struct(F.lit(t).alias("entity_type"), F.col(t).alias("entity")) for t in ("dealer", "retailer", "city")])
    rows = events.select("stage_no", "line_no", "event_date", F.explode(named).alias("batch_id")).where("batch_id.entity is not null")
    return _explode_hops(_chains(stage_firsts(rows), transit_days, stock_days)).select(
        "batch_id.*", "hop_no", "from_stage", "to_stage", "hop", "days", "tags")


def _with_extremes(chains: DataFrame) -> DataFrame:
    """Adds `fastest` / `slowest` (days, hop order, hop) and `bad` (anomalous hops) columns."""
    return chains.select(
        "*",
        F.array_min(F.transform("hops", lambda h: F.struct(h["days"].alias("d"), h["hop_no"].alias("n"),
                                                           h["hop"].alias("h")))).alias("fastest"),
        F.array_max(F.transform("hops", lambda h: F.struct(h["days"].alias("d"), (-h["hop_no"]).alias("n"),
                                                           h["hop"].alias("h")))).alias("slowest"),
        F.filter("hops", lambda h: h["is_anomaly"]).alias("bad"))


def _summary_columns() -> list[Column]:
    hops = F.col("hops")
    return [
        F.size(hops).cast("int").alias("hop_count"),
        F.aggregate(hops, F.lit(0), lambda acc, h: acc + h["days"]).cast("int").alias("total_days"),
        F.col("fastest.h").alias("fastest_hop"), F.col("fastest.d").cast("int").alias("fastest_days"),
        F.col("slowest.h").alias("slowest_hop"), F.col("slowest.d").cast("int").alias("slowest_days"),
    ]


def _digest_columns() -> list[Column]:
    items = F.transform("bad", lambda h: F.concat(h["hop"], F.lit(": "), F.array_join(h["tags"], ", ")))
    return [F.size("bad").cast("int").alias("anomaly_count"),
            F.when(F.size("bad") > 0, F.array_join(items, "; ")).alias("digest")]


def chain_summary(stages: Stages) -> DataFrame:
    """Per batch: hop count, total days, fastest and slowest hop (ties to the lower hop_no)."""
    return _with_extremes(batch_chains(stages)).select("batch_id", *_summary_columns())


def anomaly_digest(stages: Stages, transit_days: int = 7, stock_days: int = 30) -> DataFrame:
    """Per batch with an anomalous hop: count and a `hop: tag, tag; hop: tag` line."""
    return (_with_extremes(batch_chains(stages, transit_days, stock_days))
            .select("batch_id", *_digest_columns())
            .where(F.col("anomaly_count") > 0))


def trace_batch_chains(stages: Stages, transit_days: int = 7, stock_days: int = 30) -> DataFrame:
    """Bulk trace report: one row per batch with its tagged hops, totals and digest."""
    chains = _with_extremes(batch_chains(stages, transit_days, stock_days))
    compact = F.transform("hops", lambda h: F.struct(h["hop"].alias("hop"), h["days"].alias("days"),
                                                     h["tags"].alias("tags")))
    return chains.select("batch_id", *_summary_columns(), *_digest_columns(), compact.alias("compact")) \
        .select("batch_id", F.col("compact").alias("hops"), "hop_count", "total_days", "fastest_hop", "fastest_days",
                "slowest_hop", "slowest_days", "anomaly_count", "digest")


# ------------------------------------------------------------------- manufacturing chains

def trace_chains(stages: Stages) -> DataFrame:
    """One chain per manufacturing row through stages 2..6 in stage order.

    Members: the manufacturing row, then each later stage's first row (stock rows only with
    their own batch id). A hop with a missing date is unknown (0 days); a hop ending at stock
    is shelf time, all others transit time; days are signed.
    """
    firsts = stage_firsts(stages.events(2, 3, 4, 5, 6), range(2, 7))
    starts = (stages.fm.where(F.col("batch_id").isNotNull())
              .select("batch_id", F.col("line_no").alias("start_line_no"), F.col("event_date").alias("d1")))
    chained = starts.join(firsts, "batch_id", "left")
    members = F.filter(
        F.array(F.struct(F.lit(1).alias("k"), F.col("d1").alias("d"), F.lit(True).alias("p")),
                *[F.struct(F.lit(k).alias("k"), F.col(f"d{k}").alias("d"), F.col(f"l{k}").isNotNull().alias("p"))
                  for k in range(2, 7)]),
        lambda m: m["p"])
    # Each step is its own column so lambdas reference computed arrays, not expressions.
    step = chained.select("batch_id", "start_line_no", members.alias("members"))

    def hop(i):
        a, b = F.element_at(F.col("members"), i), F.element_at(F.col("members"), i + 1)
        unknown = a["d"].isNull() | b["d"].isNull()
        days = F.when(unknown, F.lit(0)).otherwise(F.datediff(b["d"], a["d"]))
        return F.struct(unknown.alias("unknown"), days.alias("days"), (b["k"] == 6).alias("shelf"))

    n = F.size("members")
    hops = F.when(n >= 2, F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), hop)).otherwise(
        F.array().cast("array<struct<unknown:boolean,days:int,shelf:boolean>>"))
    step = step.select("batch_id", "start_line_no", hops.alias("hops"))

    def total(pred):
        return F.aggregate(F.filter("hops", pred), F.lit(0), lambda acc, h: acc + h["days"]).cast("int")

    return step.select(
        "batch_id", "start_line_no",
        F.size("hops").cast("int").alias("hop_count"),
        total(lambda h: ~h["shelf"]).alias("total_transit_days"),
        total(lambda h: h["shelf"]).alias("total_shelf_days"),
        F.size(F.filter("hops", lambda h: h["unknown"])).cast("int").alias("unknown_hops"),
    )


def chain_metrics(chains: DataFrame) -> DataFrame:
    """Per batch over its manufacturing chains: mean/max transit, mean shelf time, count."""
    return chains.groupBy("batch_id").agg(
        F.avg("total_transit_days").alias("avg_transit_days"),
        F.max("total_transit_days").cast("int").alias("max_transit_days"),
        F.avg("total_shelf_days").alias("avg_shelf_days"),
        F.count("*").alias("chain_count"),
    )


# ------------------------------------------------------------------------- anomaly log

def anomaly_log_rows(flags: DataFrame, logged_at: str) -> DataFrame:
    """One log row per anomalous hop; the id is a hash of (batch_id, hop_no, logged_at)."""
    ts = F.to_timestamp(F.lit(logged_at))
    bad = flags.where("is_anomaly")
    return bad.select(
        F.sha2(F.concat_ws("|", "batch_id", F.col("hop_no").cast("string"), F.lit(logged_at)), 256).alias("anomaly_id"),
        "batch_id", "hop_no",
        F.lit("Chain Analysis").alias("dataset_name"),
        F.lit("Multiple").alias("anomaly_type"),
        F.lit("HIGH").alias("severity"),
        F.coalesce(F.col("hop"), F.lit("Unknown")).alias("stage"),
        F.to_json(F.struct("hop", "days", "tags")).alias("explanation"),
        ts.alias("logged_at"),
    )
