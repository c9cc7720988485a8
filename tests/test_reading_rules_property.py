"""Date and quantity parsing agree with a plain-Python statement of the reading rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotflow.functions.columns import parse_date, to_quantity


def _date_rule(text):
    if text is None:
        return None
    t = text.strip(" \t")
    m = re.fullmatch(r"([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})", t)
    if m:
        d, mo, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


def _qty_rule(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if t == "" or t.lower() == "nan":
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return 0.0


pieces = st.sampled_from(["1", "01", "4", "12", "13", "29", "30", "31", "2024", "1999", "0000", "-", "/", " ", "\t", "a", "."])
date_like = st.one_of(
    st.builds(lambda d, s, m, y, pad: f"{pad}{d}{s}{m}{s}{y}{pad}",
              st.integers(0, 35), st.sampled_from(["-", "/"]), st.integers(0, 14), st.integers(1900, 2100), st.sampled_from(["", " ", "\t"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 14), st.integers(0, 35)),
    st.lists(pieces, max_size=6).map("".join),
    st.none())
qty_like = st.one_of(
    st.sampled_from(["120", "120.0", " 7 ", "abc", "1,200", "nan", "NaN", "", "12 units", "-", ".5", "5.", "+3", "-2.25"]),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6).map(lambda x: f"{x:.3f}"),
    st.text(alphabet="0123456789.,- a", max_size=6),
    st.none())


@settings(max_examples=5, deadline=None)
@given(dates=st.lists(date_like, min_size=200, max_size=200), qtys=st.lists(qty_like, min_size=200, max_size=200))
def test_parsing_matches_the_rules(spark, dates, qtys):
    df = spark.createDataFrame([(a, b) for a, b in zip(dates, qtys)], "d string, q string")
    got = df.select(parse_date(F.col("d")).alias("pd"), to_quantity(F.col("q")).alias("pq")).collect()
    for (d, q), row in zip(zip(dates, qtys), got):
        assert row.pd == _date_rule(d), d
        assert row.pq == _qty_rule(q), q
