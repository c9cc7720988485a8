"""Geography: gazetteer lookup, map points, stage-to-stage movements, journeys and flows.

The gazetteer is a plain join; Spark broadcasts it where its own statistics show that it is
small. Unknown cities fall back to a fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import city_key
from lotflow.operators.trace import DISPLAY_NAMES

# Where a city missing from the gazetteer is placed (the centre of the country).
FALLBACK_LAT, FALLBACK_LON = 20.5937, 78.9629


def _gazetteer(coords: DataFrame) -> DataFrame:
    """The gazetteer keyed for joining."""
    return coords.select(F.col("city_key").alias("_k"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))


def _geocode(df: DataFrame, coords: DataFrame, city_col: str = "city", keyed: DataFrame | None = None) -> DataFrame:
    c = keyed if keyed is not None else _gazetteer(coords)
    j = df.withColumn("city_key", city_key(F.col(city_col))).join(c, F.col("city_key") == F.col("_k"), "left")
    return (j.withColumn("lat", F.coalesce("_lat", F.lit(FALLBACK_LAT)))
            .withColumn("lon", F.coalesce("_lon", F.lit(FALLBACK_LON)))
            .withColumn("geocoded", F.col("_k").isNotNull())
            .drop("_k", "_lat", "_lon"))


def geocode_cities(events: DataFrame, coords: DataFrame) -> DataFrame:
    """Every distinct conformed city of the stages with coordinates (or the fallback point)."""
    cities = events.where(F.col("city").isNotNull()).select("city").distinct()
    return _geocode(cities, coords).select("city", "city_key", "lat", "lon", "geocoded")


def _points(events: DataFrame) -> DataFrame:
    return events.where(F.col("batch_id").isNotNull() & F.col("city").isNotNull())


def stage_points(events: DataFrame, coords: DataFrame) -> DataFrame:
    """Geocoded points per (stage, batch, city, qty), taken from the highest line_no row."""
    pts = (_points(events).groupBy("stage_no", "batch_id", "city", "qty")
           .agg(F.max_by(F.struct("line_no", "event_date", "dealer"), "line_no").alias("p"))
           .select("stage_no", "batch_id", "city", "qty", F.col("p.line_no").alias("line_no"),
                   F.col("p.event_date").alias("event_date"), F.col("p.dealer").alias("dealer")))
    return _geocode(pts, coords).drop("city_key")


def movements(events: DataFrame, pairing: str = "batch") -> DataFrame:
    """Edges between points of stage s and stage s + 1 of the same batch, with signed days.

    `pairing='batch'` pairs every point of a stage with every point of the next stage of the
    batch; from stages 2 and 3 (dealer hops) pairs whose dealers are both known and differ are
    dropped. This grows with the square of a batch's rows per stage. `pairing='party'` pairs
    only rows that share the party the hop moves through - the dealer into and out of dealer
    receipt, the retailer out of dealer dispatch and into stock, the batch alone from
    manufacturing - which keeps edges proportional to rows. Days are 0 when a date is missing.
    Both forms are equi-joins; adaptive skew handling splits an oversized key.
    """
    if pairing not in ("batch", "party"):
        raise ValueError("pairing must be 'batch' or 'party'")
    pts = _points(events)
    party = pairing == "party"

    def side(stage_cond, stage_col, prefix, dealer_from, retailer_from):
        cols = [
            "batch_id", stage_col.alias("join_stage"), F.col("line_no").alias(f"{prefix}_line_no"),
            F.col("city").alias(f"{prefix}_city"), F.col("event_date").alias(f"{prefix}_date"),
            F.col("dealer").alias(f"{prefix}_dealer"),
            # a missing party is null and so pairs with nothing
            F.when(F.col("stage_no").isin(*dealer_from), F.col("dealer"))
             .when(F.col("stage_no").isin(*retailer_from), F.col("retailer")).alias("party")
            if party else F.lit("").alias("party"),
        ]
        return pts.where(stage_cond).select(*cols)

    # The "from" side of hop s uses its stage s row; the "to" side its stage s + 1 row.
    a = side(F.col("stage_no") <= 5, F.col("stage_no") + 1, "from", (2, 3), (4, 5)) \
        .withColumn("from_stage_no", F.col("join_stage") - 1)
    b = side(F.col("stage_no") >= 2, F.col("stage_no"), "to", (3, 4), (5, 6))
    if party:
        # a hop out of manufacturing has no party to share; it pairs on the batch alone
        a = a.withColumn("party", F.when(F.col("from_stage_no") == 1, F.lit("")).otherwise(F.col("party")))
        b = b.withColumn("party", F.when(F.col("join_stage") == 2, F.lit("")).otherwise(F.col("party")))
    j = a.join(b, ["batch_id", "join_stage", "party"])
    clash = (F.col("from_stage_no").isin(2, 3) & F.col("from_dealer").isNotNull() & F.col("to_dealer").isNotNull()
             & (F.col("from_dealer") != F.col("to_dealer")))
    days = F.coalesce(F.datediff("to_date", "from_date"), F.lit(0))
    return j.where(~clash).select("from_stage_no", "from_line_no", "to_line_no", "batch_id", "from_city", "to_city",
                                  days.cast("int").alias("transit_days"))


def journey_summary(events: DataFrame) -> DataFrame:
    """Per (batch, start stage s): date span, locations and current position over s and s + 1.

    Built from one aggregate per (batch, stage) with no pairing: each stage's summary is used
    once as "current" (for s) and once as "next" (for s - 1), then combined per (batch, s).
    """
    per = (_points(events).groupBy("batch_id", "stage_no").agg(
        F.min("event_date").alias("dmin"), F.max("event_date").alias("dmax"), F.count("*").alias("n"),
        F.count_distinct(F.struct("city", "qty")).alias("places"),
        F.min_by("city", "line_no").alias("first_city")))
    cur = per.where(F.col("stage_no") <= 5).select("batch_id", F.col("stage_no").alias("s"), "dmin", "dmax", "places",
                                                   F.lit(0).cast("long").alias("next_n"), F.col("first_city"))
    nxt = per.where(F.col("stage_no") >= 2).select("batch_id", (F.col("stage_no") - 1).alias("s"), "dmin", "dmax",
                                                   "places", F.col("n").alias("next_n"),
                                                   F.lit(None).cast("string").alias("first_city"))
    g = cur.unionByName(nxt).groupBy("batch_id", "s").agg(
        F.min("dmin").alias("first_date"), F.max("dmax").alias("last_date"),
        F.sum("places").alias("location_count"), F.max("next_n").alias("next_n"),
        F.max("first_city").alias("first_city"))
    names = F.array(*[F.lit(x) for x in DISPLAY_NAMES])
    position = F.when(F.col("next_n") > 0, F.format_string("%d Locations (%s)", F.col("next_n"), F.element_at(names, F.col("s") + 1))) \
                .otherwise(F.format_string("%s (%s)", F.col("first_city"), F.element_at(names, F.col("s"))))
    return g.select("batch_id", F.col("s").cast("int").alias("start_stage_no"), "first_date", "last_date",
                    F.coalesce(F.datediff("last_date", "first_date"), F.lit(0)).alias("span_days"),
                    F.col("location_count").cast("int").alias("location_count"), position.alias("position"))


def batch_flow(events: DataFrame, coords: DataFrame, view: str = "all") -> DataFrame:
    """All five stage-to-stage flows of each batch, aggregated city to city.

    Rows of consecutive stages are linked by the party they share - the dealer for factory
    dispatch -> dealer receipt -> dealer dispatch, the retailer for dealer dispatch -> retailer
    receipt -> retailer stock, the batch alone from manufacturing - so flows grow with the rows,
not with their pairs. Goods are counted where they arrive: a party that was served from
    several rows or cities counts as one sender, placed in the city of its earliest row, so every
    arrival is counted once. Each flow carries shipments, quantity, mean transit and the batch's
    number of dealers. `view`: 'all', 'transit' (hops from stages 2 and 4) or 'inventory'.
    """
    def link(stages_by_dealer: tuple[int, int], stages_by_retailer: tuple[int, int]):
        party = (F.when(F.col("stage_no").isin(*stages_by_dealer), F.col("dealer"))
                 .when(F.col("stage_no").isin(*stages_by_retailer), F.col("retailer")))
        return F.coalesce(party, F.lit("")).alias("link")

    pts = _points(events)
    days = F.unix_date("event_date")
    a = (pts.where(F.col("stage_no") <= 5)
         .groupBy("batch_id", F.col("stage_no").alias("from_stage_no"), link((2, 3), (4, 5)))
         .agg(F.min_by("city", "line_no").alias("from_city"), F.sum(days).alias("fs"), F.count("event_date").alias("fn")))
    b = (pts.where(F.col("stage_no") >= 2)
         .groupBy("batch_id", (F.col("stage_no") - 1).alias("from_stage_no"), link((3, 4), (5, 6)), F.col("city").alias("to_city"))
         .agg(F.count("*").alias("shipments"), F.sum("qty").alias("qty"), F.sum(days).alias("ts"), F.count("event_date").alias("tn")))
    j = a.join(b, ["batch_id", "from_stage_no", "link"])
    flows = j.groupBy("batch_id", "from_stage_no", "from_city", "to_city").agg(
        F.sum("shipments").alias("shipments"), F.sum("qty").alias("qty"),
        F.sum("fs").alias("fs"), F.sum("fn").alias("fn"), F.sum("ts").alias("ts"), F.sum("tn").alias("tn"))
    transit = F.when((F.col("fn") > 0) & (F.col("tn") > 0),
                     F.round(F.col("ts") / F.col("tn") - F.col("fs") / F.col("fn"), 1))
    dealers = events.where(F.col("batch_id").isNotNull() & F.col("dealer").isNotNull()).groupBy("batch_id") \
        .agg(F.count_distinct("dealer").alias("dealers_involved"))
    names = F.array(*[F.lit(x) for x in DISPLAY_NAMES])
    out = flows.join(dealers, "batch_id", "left").select(
        "batch_id", F.col("from_stage_no").cast("int").alias("from_stage_no"),
        F.element_at(names, F.col("from_stage_no")).alias("from_stage"),
        F.element_at(names, F.col("from_stage_no") + 1).alias("to_stage"),
        "from_city", "to_city", F.col("shipments").cast("long").alias("shipments"), "qty",
        transit.alias("avg_transit_days"), F.coalesce("dealers_involved", F.lit(0)).alias("dealers_involved"))
    if view == "transit":
        out = out.where(F.col("from_stage_no").isin(2, 4))
    elif view == "inventory":
        out = out.where(~F.col("from_stage_no").isin(2, 4))
    elif view != "all":
        raise ValueError("view must be 'all', 'transit' or 'inventory'")
    keyed = _gazetteer(coords)
    out = _geocode(out, coords, "from_city", keyed).withColumnRenamed("lat", "from_lat").withColumnRenamed("lon", "from_lon") \
        .drop("city_key", "geocoded")
    return _geocode(out, coords, "to_city", keyed).withColumnRenamed("lat", "to_lat").withColumnRenamed("lon", "to_lon") \
        .drop("city_key", "geocoded")
