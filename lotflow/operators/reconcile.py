"""What was sent, what arrived and what is still where: shipment gaps, recalls and stock rotation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.operators.lifecycle import batch_header, shelf_life_days
from lotflow.operators.trace import stock_with_links
from lotflow.sources.stages import CONFORMED_COLUMNS, Stages

# Sums of quantities that differ by no more than this are equal.
TOLERANCE = 1e-6


def first_of_alike(rows: DataFrame, *kept: str) -> DataFrame:
    """Conformed rows without repeats: of rows alike in all but line_no, the first stays, with its `kept` columns."""
    others = [c for c in CONFORMED_COLUMNS if c != "line_no"]
    firsts = [F.min_by(c, "line_no").alias(c) for c in kept]
    return rows.groupBy(*others).agg(F.min("line_no").alias("line_no"), *firsts).select(*CONFORMED_COLUMNS, *kept)


def _first_by_batch(rows: DataFrame) -> DataFrame:
    """As `first_of_alike`, for rows with a batch. They stay dealt out by batch, which later groupings reuse."""
    return first_of_alike(rows.where("batch_id is not null").repartition("batch_id"))


def _total(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("qty"))), F.lit(0.0))


def quantity_mismatches(stages: Stages) -> DataFrame:
    """Per batch and dealer or retailer: units sent and received, where they differ or a side has no rows."""
    dealer_leg, dispatch = F.col("stage_no") <= 3, F.col("stage_no").isin(2, 4)
    rows = _first_by_batch(stages.events(2, 3, 4, 5)).withColumn("leg", F.when(dealer_leg, "dealer").otherwise("retailer"))
    sides = (rows.withColumn("party", F.when(dealer_leg, F.col("dealer")).otherwise(F.col("retailer"))).where("party is not null")
             .groupBy("leg", "batch_id", "party")
             .agg(_total(dispatch).alias("sent"), _total(~dispatch).alias("received"),
                  F.count_if(dispatch).alias("dispatches"), F.count_if(~dispatch).alias("receipts")))
    kind = (F.when(F.col("receipts") == 0, "Not received").when(F.col("dispatches") == 0, "Not sent")
            .when(F.col("difference") < 0, "Short").otherwise("Over"))
    return (sides.withColumn("difference", F.col("received") - F.col("sent"))
            .where((F.col("receipts") == 0) | (F.col("dispatches") == 0) | (F.abs("difference") > TOLERANCE))
            .select("leg", "batch_id", "party", "sent", "received", "difference", kind.alias("kind")))


def recall_list(stages: Stages) -> DataFrame:
    """Every dealer and retailer that a batch reached, with the units still to be recovered there.

    A dealer has what it got and did not ship on. A retailer has its latest counted stock or, if it
    was never counted, all that it got. Stock without a batch counts where only one batch fits.
    """
    stock = stock_with_links(stages.rr, first_of_alike(stages.rs, "qty_text"), only_unique=True).where("batch_id is not null")
    rows = _first_by_batch(stages.events(2, 3, 4, 5)).unionByName(stock.select(*CONFORMED_COLUMNS))
    named = F.array(F.struct(F.lit("dealer").alias("role"), F.col("dealer").alias("party")),
                    F.struct(F.lit("retailer").alias("role"), F.col("retailer").alias("party")))
    at_dealer, stage = F.col("role") == "dealer", F.col("stage_no")
    counted = (stage == 6) & F.col("event_date").isNotNull() & F.col("stock").isNotNull()
    parties = (rows.select("*", F.inline(named)).where("party is not null").groupBy("batch_id", "role", "party").agg(
        _total(stage == F.when(at_dealer, 2).otherwise(4)).alias("sent"),
        _total(stage == F.when(at_dealer, 3).otherwise(5)).alias("received"),
        _total(at_dealer & (stage == 4)).alias("shipped_on"),
        F.max_by("stock", F.when(counted, F.struct("event_date", "line_no"))).alias("on_shelf"),
        F.min("event_date").alias("first_date")))
    got = F.greatest("sent", "received")
    left = F.when(at_dealer, F.greatest(got - F.col("shipped_on"), F.lit(0.0))).otherwise(F.coalesce("on_shelf", got))
    return parties.select("batch_id", "role", "party", "sent", "received", F.when(at_dealer, F.col("shipped_on")).alias("passed_on"),
                          left.alias("to_recover"), "first_date")


# ------------------------------------------------------------------------------ stock rotation

# Spans of days are cut into blocks of 1, 2, 4, ... days, up to 1024, which is about the longest shelf life.
_BLOCK_SIZES = range(11)


def _block(size: int, number: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), number.alias("block"))


def _blocks_of_span(start: Column, end: Column) -> Column:
    """The fewest blocks that make up the days from `start` to `end`: two of each size at most, and any number of the largest."""
    blocks = []
    for size in _BLOCK_SIZES:
        first = F.shiftright(start + F.lit((1 << size) - 1), size)
        after = F.shiftright(end + F.lit(1), size)
        blocks += [F.when((first < after) & (F.pmod(first, F.lit(2)) == 1), _block(size, first)),
                   F.when((first < after) & (F.pmod(after, F.lit(2)) == 1), _block(size, after - 1))]
    # the last pair was made for the largest size, of which all blocks are taken
    largest = F.when(first < after, F.transform(F.sequence(first, after - 1), lambda number: _block(size, number)))
    return F.concat(F.array_compact(F.array(*blocks[:-2])), F.coalesce(largest, F.array().cast("array<struct<size:int,block:int>>")))


def _blocks_with_day(day: Column) -> Column:
    return F.array(*(_block(size, F.shiftright(day, size)) for size in _BLOCK_SIZES))


def holdings(receipts: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Spans of days (start to end, null if it lasts) over which a dealer holds `units` of a batch."""
    moves = receipts.select("dealer", "batch_id", "event_date", "qty").unionByName(
        dispatches.select("dealer", "batch_id", "event_date", (-F.col("qty")).alias("qty")))
    days = (moves.where("dealer is not null and batch_id is not null and event_date is not null")
            .groupBy("dealer", "batch_id", F.unix_date("event_date").alias("start")).agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("net")))
    by_day = Window.partitionBy("dealer", "batch_id").orderBy("start")
    return days.select("dealer", "batch_id", "start", (F.lead("start").over(by_day) - 1).alias("end"),
                       F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("units")).where(F.col("units") > TOLERANCE)


def rotation_breaches(stages: Stages) -> DataFrame:
    """Dealer shipments that left while an older, still sellable batch of the product stayed behind.

    Only the oldest batch that a dealer holds of a product on a day matters. It is looked up in
    blocks of days, so that a dealer's shipments are never compared with all of its holdings.

    Every side of a join here grows with the tables, and rows multiply where days are cut into blocks,
    which size estimates leave out. So all joins are merge joins: none gathers a side on the driver.
    """
    header = batch_header(stages.fm)
    batches = (header.join(shelf_life_days(header).hint("merge"), "batch_id").where("product is not null and mfg_date is not null")
               .select("batch_id", "product", "mfg_date", (F.unix_date("mfg_date") + F.col("shelf_life_days")).alias("expires")).hint("merge"))
    dispatches = first_of_alike(stages.dd).drop("product")
    sellable = (holdings(first_of_alike(stages.dr), dispatches).join(batches, "batch_id")
                .withColumn("end", F.least("end", "expires")).where("start <= end"))
    oldest = (sellable.select("dealer", "product", "mfg_date", "batch_id", "units", F.inline(_blocks_of_span(F.col("start"), F.col("end"))))
              .groupBy("dealer", "product", "size", "block").agg(F.min(F.struct("mfg_date", "batch_id", "units")).alias("oldest")))
    shipped = (dispatches.where("dealer is not null and event_date is not null").join(batches, "batch_id")
               .select("line_no", "dealer", "batch_id", "product", "mfg_date", F.col("event_date").alias("dispatch_date")))
    days = shipped.select("dealer", "product", "dispatch_date").distinct()
    held = (days.select("*", F.inline(_blocks_with_day(F.unix_date("dispatch_date")))).join(oldest.hint("merge"), ["dealer", "product", "size", "block"])
            .groupBy("dealer", "product", "dispatch_date").agg(F.min("oldest").alias("oldest")))
    return shipped.join(held.hint("merge"), ["dealer", "product", "dispatch_date"]).where("oldest.mfg_date < mfg_date").select(
        "line_no", "dealer", "batch_id", "product", "dispatch_date", F.col("oldest.batch_id").alias("older_batch_id"),
        F.col("oldest.units").alias("older_units"), F.datediff("mfg_date", "oldest.mfg_date").alias("days_older"))
