"""Staged CSV folders give back exactly the made-up text written to them."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightdeck.schemas import DETAIL_COLUMNS
from flightdeck.sinks.csv import NULL_MARKER, write_staged
from flightdeck.sources.staged import read_staged

ALPHABET = st.sampled_from(list('ab Z0,;"\'\n\r\t\\Nł😀é ') + ["  "])
TEXT = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join)).filter(lambda v: v != NULL_MARKER)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[TEXT for _ in DETAIL_COLUMNS]), min_size=1, max_size=25))
def test_csv_round_trip(spark, scratch, rows):
    import uuid

    folder = f"{scratch}/{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in DETAIL_COLUMNS))
    write_staged(df, folder, "detailed_flights", "2025-03-01")
    back = read_staged(spark, folder).select(*DETAIL_COLUMNS).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, rows))
