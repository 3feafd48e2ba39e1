"""Approximate distinct counts on large groups, and time parsing against a plain statement."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcensus.functions.timeparse import parse_iso_timestamp
from cellcensus.operators import analytics as A


def test_approximate_counts_within_five_percent_on_large_groups(spark):
    sizes = {0: 20_000, 1: 3_000, 2: 150, 3: 40, 4: 1}
    rows = spark.range(0, sum(sizes.values())).select(
        F.col("id"),
        F.when(F.col("id") < 20_000, 0)
        .when(F.col("id") < 23_000, 1)
        .when(F.col("id") < 23_150, 2)
        .when(F.col("id") < 23_190, 3)
        .otherwise(4)
        .alias("h"),
    )
    events = rows.select(
        F.make_timestamp_ntz(F.lit(2024), F.lit(10), F.lit(1), F.col("h"), F.lit(5), F.lit(0)).alias("timestamp"),
        F.encode(F.concat(F.lit("u"), F.col("id").cast("string")), "UTF-8").alias("user_id"),
    )
    doubled = events.unionByName(events)
    got = {r.hour.hour: r.user_count for r in A.approx_users_per_hour(doubled).collect()}
    assert set(got) == set(sizes)
    for h, n in sizes.items():
        assert abs(got[h] - n) <= 0.05 * n
    assert got[3] == 40 and got[4] == 1


_LOCAL = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?")
_ZONED = re.compile(r"(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}(?::?\d{2})?)")
_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def plain_parse(text):
    """The accepted grammar stated with Python's datetime, for comparison."""
    if text is None:
        return None
    try:
        if _DATE.fullmatch(text):
            return dt.datetime.fromisoformat(text)
        if _LOCAL.fullmatch(text):
            return dt.datetime.fromisoformat(_pad(text.replace(" ", "T")))
        m = _ZONED.fullmatch(text)
        if m:
            zone = "+00:00" if m.group(2) == "Z" else m.group(2)
            if len(zone) == 3:
                zone += ":00"
            elif ":" not in zone:
                zone = zone[:3] + ":" + zone[3:]
            aware = dt.datetime.fromisoformat(_pad(m.group(1).replace(" ", "T")) + zone)
            return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None
    return None


def _pad(text):
    if "." in text:
        head, frac = text.split(".")
        return f"{head}.{frac[:6].ljust(6, '0')}"
    return text


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
years = st.integers(min_value=1, max_value=9999).map(lambda n: f"{n:04d}")
zones = st.sampled_from(["", "Z", "+03:00", "+02:00", "-01:30", "+0300", "+05", "UTC", " "])
fractions = st.sampled_from(["", ".5", ".123", ".130910", ".1234567"])
times = st.tuples(digits, digits, st.sampled_from(["", ":"]), digits, fractions)


@st.composite
def stamps(draw):
    y, m, d = draw(years), draw(digits), draw(digits)
    date = f"{y}-{m}-{d}"
    if draw(st.booleans()):
        return date + draw(st.sampled_from(["", " ", "Z", "T"]))
    hh, mm, sep, ss, frac = draw(times)
    body = f"{date}{draw(st.sampled_from(['T', ' ', '_']))}{hh}:{mm}"
    if sep:
        body += f":{ss}{frac}"
    return body + draw(zones)


@settings(max_examples=60, deadline=None)
@given(st.lists(stamps(), min_size=20, max_size=40))
def test_parse_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [plain_parse(t) for t in texts]
