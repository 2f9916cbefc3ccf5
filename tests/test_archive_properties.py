"""The JSON archive gives back exactly the made-up records written to it."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightdeck.operators.feed import airport_feed
from flightdeck.sinks.json_archive import land_snapshots
from flightdeck.sources.snapshots import read_snapshots
from tests.builders import HUB, endpoint, records_frame

TEXT = st.one_of(st.none(), st.lists(st.sampled_from(list('ab ,"\'\n\r\t\\{}[]:ł😀') + ["", "  "]), max_size=6).map("".join))

record = st.builds(
    lambda day, direction, name, gate, number, status, delay: (
        1, day, dt.datetime(2025, 3, 1, 6), "2025-03-01", status,
        endpoint(HUB if direction == "dep" else "XREM", "A", "2025-03-01T06:00:00Z", name, gate, delay),
        endpoint(HUB if direction == "arr" else "XREM", "B", None, name, None, None),
        (name, None, None), (number, None, None, None),
    ),
    st.sampled_from([dt.date(2025, 3, 1), dt.date(2025, 3, 2)]), st.sampled_from(["dep", "arr"]),
    TEXT, TEXT, TEXT, TEXT, st.one_of(st.none(), st.integers(-5, 5)),
)

COLUMNS = ["run_date", "direction", "flight_date", "flight_status", "departure", "arrival", "airline", "flight"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=30))
def test_archive_round_trip(spark, scratch, rows):
    import uuid

    folder = f"{scratch}/{uuid.uuid4().hex[:8]}"
    feed = airport_feed(records_frame(spark, rows), HUB)
    land_snapshots(feed, folder, page_size=4)
    back = read_snapshots(spark, folder).select(*COLUMNS).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, feed.select(*COLUMNS).collect()))
