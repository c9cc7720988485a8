"""Day-split numbering equals a plain window over the whole key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotflow.operators import ordering


@pytest.mark.parametrize("line_col, bits", [(None, 16), ("line", 16), ("line", 3)])
def test_matches_whole_key_window(spark, monkeypatch, line_col, bits):
    monkeypatch.setattr(ordering, "_LINE_BITS", bits)
    rnd = random.Random(7)
    rows = []
    for line in range(2, 3002):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 30)}"
        day = None if rnd.random() < 0.3 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((key, line, day, float(rnd.randint(0, 100))))
    df = spark.createDataFrame(rows, "k string, line long, d date, v double")
    got = ordering.number_by_date(df, ["k"], "d", ["line"], lag_cols=("v",), line_col=line_col).select("k", "line", "row_no", "prev_v")
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last(), "line")
    want = df.select("k", "line", F.row_number().over(w).cast("long").alias("row_no"), F.lag("v").over(w).alias("prev_v"))
    assert got.count() == want.count() == len(rows)
    assert got.exceptAll(want).count() == 0
