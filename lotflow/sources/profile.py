"""Stage profiling for ingest: previews, entity pickers, quality counts, conformed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import clean_key, parse_date, quantity_is_junk, trim_blanks
from lotflow.sources.stages import (CONFORMED_COLUMNS, FIELD_SOURCES, STAGE_NAMES,
                                    conform, display_name)


def describe_stages(raw: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Per stage: display name, raw columns, and its first `n` rows (by line_no) as text."""
    parts = []
    for stage in STAGE_NAMES:
        df = raw[stage]
        cols = df.columns
        top = df.orderBy("line_no").limit(n)  # per-task top-n, then a merge of n rows each
        parts.append(top.select(
            F.lit(stage).alias("stage"),
            F.lit(display_name(stage)).alias("display_name"),
            F.lit(len(cols)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).alias("columns"),
            "line_no",
            F.array(*[F.col(c).cast("string") for c in cols]).alias("values"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    rank = F.row_number().over(Window.partitionBy("stage").orderBy("line_no")).cast("int")
    return out.select("stage", "display_name", "column_count", "columns", rank.alias("rank"),
                      "line_no", "values")


def distinct_values(df: DataFrame, column: str, page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of a column's sorted distinct non-null values with 1-based positions.

    Values are exact strings in code-point order. Only `page * per_page` values per task reach
    the final merge (ordered limit with offset), so the full distinct set is never gathered.
    """
    skip = (page - 1) * per_page
    values = (df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
              .distinct().orderBy("value").offset(skip).limit(per_page))
    pos = F.row_number().over(Window.orderBy("value")) + F.lit(skip)
    return values.select(pos.cast("long").alias("position"), "value")


def stage_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Per stage: rows, null keys, bad and null dates, zeroed quantities, repeats, padding.

    All stages go through one grouped aggregation keyed by stage. A repeated row equals an
    earlier one in every column but line_no, so each row's other columns are encoded as JSON
    text (exact and injective for one stage's fixed columns) and counted distinct.
    """
    parts = []
    for stage in STAGE_NAMES:
        df = raw[stage]
        src = FIELD_SOURCES[stage]
        date_raw = F.col(src["date"])
        date_txt = trim_blanks(date_raw)
        parts.append(df.select(
            F.lit(stage).alias("stage"),
            clean_key(F.col("batch_id")).isNull().alias("null_batch"),
            (date_txt.isNotNull() & (date_txt != "") & parse_date(date_raw).isNull()).alias("bad_date"),
            parse_date(date_raw).isNull().alias("null_date"),
            quantity_is_junk(F.col(src["qty"])).alias("junk_qty"),
            (F.col("batch_id").isNotNull() & (F.col("batch_id") != trim_blanks("batch_id"))).alias("padded"),
            F.to_json(F.struct(*[c for c in df.columns if c != "line_no"])).alias("row_text"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    g = rows.groupBy("stage").agg(
        F.count("*").alias("rows"), F.count_if("null_batch").alias("null_batch_ids"),
        F.count_if("bad_date").alias("bad_dates"), F.count_if("null_date").alias("null_dates"),
        F.count_if("junk_qty").alias("zeroed_quantities"), F.count_if("padded").alias("padded_keys"),
        F.count_distinct("row_text").alias("distinct_rows"))
    return g.select("stage", "rows", "null_batch_ids", "bad_dates", "null_dates", "zeroed_quantities",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "padded_keys")


def conform_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per stage: rows whose date or quantity did not parse (present text, null or junk result)."""
    v = stage_validation(raw)
    return v.select("stage", "rows", "bad_dates", "zeroed_quantities")


def entity_scan(events: DataFrame, column: str, value: str) -> DataFrame:
    """Every conformed stage row whose `column` equals the trimmed `value` (case-sensitive)."""
    if column not in ("batch_id", "dealer", "retailer", "city"):
        raise ValueError(f"entity column must be batch_id, dealer, retailer or city, not {column}")
    wanted = value.strip(" \t")
    return events.where(F.col(column) == F.lit(wanted)).select(*CONFORMED_COLUMNS)


def export_stage_rows(events: DataFrame, batches: DataFrame, path: str) -> None:
    """Write the chosen batches' stage rows as JSON records, one folder per stage, into a new folder."""
    rows = events.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
    (rows.select("stage", "line_no", "batch_id", "dealer", "retailer", "city", "product", "category",
                 F.date_format("event_date", "yyyy-MM-dd").alias("event_date"), "qty", "stock")
     .write.partitionBy("stage").json(path))


