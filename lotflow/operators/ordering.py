"""Row numbering and previous-row values in date order, safe for hot keys.

A window over a whole key (`partitionBy(retailer).orderBy(date)`) puts every row of that key
in one task; when one retailer owns a large share of the rows that task holds it all. Here the
rows are instead windowed per (key, day), and a per-(key, day) summary - at most one row per
calendar day, so bounded by the date span rather than the data - carries the counts and last
values across days. Rows without a date have no day; they are windowed by ranges of their file
lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NO_DATE = 2**31  # rows without a date sort after every dated row
_LINE_BITS = 16  # file lines in one range of undated rows, as a power of two


def number_by_date(df: DataFrame, keys: list[str], date_col: str, tiebreak: list[str],
                   lag_cols: tuple[str, ...] = (), line_col: str | None = None) -> DataFrame:
    """Adds `row_no` (1-based, date ascending with nulls last, then `tiebreak`) per `keys`, and
    for each column c in `lag_cols` a column `prev_c` holding the previous row's value (null on
    the first row). `tiebreak` must order the rows of a key and day completely. If it begins with
    the number of a file line, `line_col` names that column, and undated rows are split by it.
    """
    undated = F.lit(_NO_DATE) + (F.shiftright(line_col, _LINE_BITS) if line_col else F.lit(0))
    rows = df.withColumn("_dk", F.coalesce(F.unix_date(F.col(date_col).cast("date")).cast("long"), undated))
    in_day = Window.partitionBy(*keys, "_dk").orderBy(*tiebreak)
    rows = rows.withColumn("_k", F.row_number().over(in_day))
    for c in lag_cols:
        rows = rows.withColumn(f"_in_{c}", F.lag(c).over(in_day))
    last = F.struct(*tiebreak)
    days = rows.groupBy(*keys, "_dk").agg(F.count("*").alias("_n"), *[F.max_by(c, last).alias(f"_last_{c}") for c in lag_cols])
    by_day = Window.partitionBy(*keys).orderBy("_dk")
    days = days.select(*keys, "_dk",
                       F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                       *[F.lag(f"_last_{c}").over(by_day).alias(f"_day_{c}") for c in lag_cols])
    out = rows.join(days, [*keys, "_dk"]).withColumn("row_no", (F.col("_before") + F.col("_k")).cast("long"))
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_k") == 1, F.col(f"_day_{c}")).otherwise(F.col(f"_in_{c}")))
    helper = ["_dk", "_k", "_before"] + [f"_{p}_{c}" for c in lag_cols for p in ("in", "day")]
    return out.drop(*helper)
