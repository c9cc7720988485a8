"""Jobs for demand analytics, forecasting and the dealer / retailer reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import demand as D
from lotflow.operators import forecast as FC
from lotflow.operators.lifecycle import receipts_with_product as _rwp
from lotflow.session import new_output_dir, publish, table_place
from lotflow.sources.stages import Stages, load_stages, report_stages

RESAMPLE_FREQ = "M"


def implied_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.implied_sales(load_stages(spark, data_dir).rs)


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stock_history(D.implied_sales(load_stages(spark, data_dir).rs))


def dealer_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dealer_city_sales(load_stages(spark, data_dir).dd)


def reorder_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.reorder_cycle(load_stages(spark, data_dir).fd)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return D.product_totals(s.rr, s.fm)


def top_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return D.top_mover(D.product_totals(s.rr, s.fm))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return D.product_ranking(D.product_totals(s.rr, s.fm))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    return D.product_history(D.product_ranking(D.product_totals(s.rr, s.fm)), _rwp(s.rr, s.fm))


def dispatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dispatch_history(load_stages(spark, data_dir).fd)


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.resample(load_stages(spark, data_dir).fd, ["dealer"], "event_date", "qty", RESAMPLE_FREQ)


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    series = FC.resample(load_stages(spark, data_dir).fd, ["dealer"], "event_date", "qty", "M")
    return FC.trend_forecast(series, ["dealer"], 3, "M")


def _feeds(s: Stages) -> DataFrame:
    """Dealer factory dispatches, retailer receipts and retailer stock inflow as keyed series."""
    parts = [
        s.fd.select(F.lit("dealer_dispatch_in").alias("source"), F.col("dealer").alias("entity"), "event_date", "qty"),
        s.rr.select(F.lit("retailer_receipts").alias("source"), F.col("retailer").alias("entity"), "event_date", "qty"),
        s.rs.select(F.lit("retailer_stock_in").alias("source"), F.col("retailer").alias("entity"), "event_date", "qty"),
    ]
    return reduce(DataFrame.unionByName, parts)


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["source", "entity"]
    sparse = FC.sparse_series(_feeds(load_stages(spark, data_dir)), keys, "event_date", "qty", "M")
    return FC.holt_winters(sparse, keys, 3, "M")


def forecast_router(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.forecast(_feeds(load_stages(spark, data_dir)), ["source", "entity"], "event_date", "qty", 3, "M")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.backtest(FC.resample(load_stages(spark, data_dir).fd, ["dealer"], "event_date", "qty", "M"), "dealer")


def _dealer_forecast(s: Stages) -> DataFrame:
    fc = FC.forecast(s.fd, ["dealer"], "event_date", "qty", 1, "M")
    cycle = D.reorder_cycle(s.fd).select("dealer", "expected_date", F.col("status").alias("cycle_status"))
    return fc.join(cycle, "dealer", "left")


def dealer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dealer_forecast(load_stages(spark, data_dir))


def _retailer_forecast(sales: DataFrame) -> DataFrame:
    counts = sales.groupBy("retailer", "as_on_date").agg(F.max_by("stock", "line_no").alias("value"))
    parts = {"stock": counts, "sales": sales.select("retailer", "as_on_date", F.col("sales").alias("value"))}
    stock, sold = (FC.forecast(df.withColumn("measure", F.lit(measure)), ["retailer", "measure"], "as_on_date", "value", 3, "D",
                               level=measure == "stock") for measure, df in parts.items())
    return stock.unionByName(sold)


def retailer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _retailer_forecast(D.implied_sales(load_stages(spark, data_dir).rs))


def _product_forecast(s: Stages, totals: DataFrame, ranking: DataFrame) -> DataFrame:
    ranked = ranking.select("retailer", "product").distinct()
    receipts = _rwp(s.rr, s.fm).join(ranked, ["retailer", "product"], "left_semi")
    keys = ["retailer", "product"]
    fc = FC.with_insights(FC.forecast(receipts, keys, "receipt_date", "qty", 12, "W"), keys)
    return fc.join(totals.withColumnRenamed("total_qty", "history_total"), keys, "left")


def product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    totals = D.product_totals(s.rr, s.fm)
    return _product_forecast(s, totals, D.product_ranking(totals))


def entity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    dealers = FC.forecast(s.dd.select(F.col("dealer").alias("entity"), "event_date", "qty"), ["entity"],
                          "event_date", "qty", 3, "M").withColumn("entity_type", F.lit("dealer"))
    retailers = FC.forecast(s.rs.select(F.col("retailer").alias("entity"), "event_date", "qty"), ["entity"],
                            "event_date", "qty", 3, "M").withColumn("entity_type", F.lit("retailer"))
    return dealers.unionByName(retailers).select("entity_type", "entity", "h", "period", "qty", "method")


def forecast_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stages(spark, data_dir)
    totals = D.product_totals(s.rr, s.fm)
    ranked = D.product_ranking(totals).select("retailer", "product").distinct()
    receipts = _rwp(s.rr, s.fm).join(ranked, ["retailer", "product"], "left_semi")
    fc = FC.forecast(receipts, ["retailer", "product"], "receipt_date", "qty", 12, "W")
    return FC.forecast_insights(fc, ["retailer", "product"])


def _nest(df: DataFrame, key: str, name: str, *cols: str) -> DataFrame:
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


def dealer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer with factory dispatches: history, next-month forecast, city sales (nested)."""
    s = report_stages(spark, data_dir, new_output_dir(spark, "conformed_for_reports"))
    dealers = s.fd.where(F.col("dealer").isNotNull()).select("dealer").distinct()
    history = _nest(D.dispatch_history(s.fd), "dealer", "history", "rank", "line_no", "dispatch_date", "qty", "category")
    fc = _dealer_forecast(s).select("dealer", F.struct("period", "qty", "method", "expected_date", "cycle_status").alias("forecast"))
    cities = _nest(D.dealer_city_sales(s.dd), "dealer", "city_sales", "city", "total_sales", "performance")
    report = dealers.join(history, "dealer", "left").join(fc, "dealer", "left").join(cities, "dealer", "left")
    return publish(report, table_place(spark, data_dir, "dealer_report"))


def retailer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer with stock or receipts: stock history, forecasts, rankings, movers (nested)."""
    s = report_stages(spark, data_dir, new_output_dir(spark, "conformed_for_reports"), 1, 5, 6)
    retailers = (s.rs.select("retailer").unionByName(s.rr.select("retailer"))
                 .where(F.col("retailer").isNotNull()).distinct())
    place = table_place(spark, data_dir, "retailer_report")
    sales = publish(D.implied_sales(s.rs), f"{place}_sales")
    history = _nest(D.stock_history(sales), "retailer", "stock_history", "position", "as_on_date",
                    "stock_units", "sales_units")
    rfc = _nest(_retailer_forecast(sales), "retailer", "stock_forecasts", "measure", "h", "period", "qty", "method")
    totals = publish(D.product_totals(s.rr, s.fm), f"{place}_totals")
    ranked = publish(D.product_ranking(totals), f"{place}_ranking")
    ranking = _nest(ranked, "retailer", "product_ranking", "list", "rank", "product", "total_qty")
    pfc = _nest(_product_forecast(s, totals, ranked), "retailer", "product_forecasts", "product", "h", "period", "qty", "method",
                "history_total", "trend", "advice")
    mover = D.top_mover(totals).select("retailer", F.struct("top_product", "top_qty", "share_pct").alias("top_mover"))
    report = retailers
    for part in (history, rfc, ranking, pfc, mover):
        report = report.join(part, "retailer", "left")
    return publish(report, place)
