"""parse_utc agrees with a plain Python reading of the same text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightdeck.functions import parse_utc

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(?:\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?\Z", re.ASCII)


def python_reading(text):
    """UTC wall-clock time of ISO 8601 text by the same rules, or None."""
    m = SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, zh, zm = m.groups()
    if zone and zone != "Z" and int(zm) > 59:
        return None
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")[:6]))
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        offset = (int(zh) * 60 + int(zm)) * (-1 if sign == "-" else 1)
    try:
        return local - dt.timedelta(minutes=offset)
    except OverflowError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}T{h}:{mi}:{s}{frac}{zone}",
        st.integers(1900, 2100), two(0, 13), two(0, 32), two(0, 25), two(0, 60), two(0, 61),
        st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=10).map(lambda f: "." + f)),
        st.one_of(st.just(""), st.just("Z"), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two(0, 25), two(0, 61))),
    ),
    st.text(max_size=30),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=300))
def test_parse_utc_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_utc(F.col("t"))).collect()]
    assert got == [python_reading(v) for v in values]
