"""The README's examples run as they are written, over a small made-up bucket."""

import json
import os
import re
import shlex

import pytest

from flightdeck import __main__ as command_line
from flightdeck.operators.feed import airport_feed, flight_details
from flightdeck.plans.warehouse import Warehouse
from tests.builders import HUB, record, records_frame

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


@pytest.fixture()
def examples(spark, scratch):
    """Code blocks by language, reading and writing under the scratch folder, and the names they take as given."""
    bucket = scratch.removeprefix("file:")
    records = records_frame(spark, [
        record("2025-03-13", "dep", "1", "2025-03-14T06:10:00Z", gate="A"),
        record("2025-03-14", "dep", "1", "2025-03-14T06:10:00Z", flight_date="2025-03-14", gate="B"),
        record("2025-03-14", "arr", "2", "2025-03-14T07:20:00Z"),
    ])
    records.write.parquet(f"{bucket}/raw/flight_records")
    os.makedirs(f"{bucket}/ref")
    with open(f"{bucket}/ref/airports.csv", "w") as fh:
        fh.write("iata_code,iso_country\nA01,NA\n")
    os.makedirs(f"{bucket}/raw/{HUB}")
    flight = {"flight_date": "2025-03-14", "departure": {"icao": HUB, "scheduled": "2025-03-14T09:00:00Z"},
              "arrival": {"iata": "A01"}, "flight": {"number": "3"}}
    for name, body in {"dep": {"data": [flight]}, "arr": {"error": "made up"}}.items():
        with open(f"{bucket}/raw/{HUB}/flights_{name}_2025-03-14.json", "w") as fh:
            json.dump(body, fh)
    with open(README) as fh:
        text = fh.read().replace("s3://bucket", bucket).replace("ABCD", HUB)
    database = f"readme_{abs(hash(scratch))}"
    text = text.replace('"hub"', f'"{database}"').replace("--database hub", f"--database {database}")
    blocks = re.findall(r"^```(\w*)\n(.*?)^```", text, re.S | re.M)
    names = {"records_schema": records.schema, "some_rows": flight_details(airport_feed(records, HUB))}
    return blocks, names, database, f"{bucket}/warehouse/hub"


def test_python_examples_run_in_order(spark, examples):
    blocks, names, _, _ = examples
    # The text corpora have their own tests.
    code = [body for language, body in blocks if language == "python" and "corpus_pipeline" not in body]
    assert len(code) == 3
    tables, staged, stream = code
    exec(tables, names)
    flights = {r["flight_number"]: r for r in names["wh"].flights().collect()}
    assert set(flights) == {"1", "2"} and flights["1"]["arrival_country"] == "NA"
    exec(staged, names)
    assert names["records"].count() == 1
    assert [r["reason"] for r in names["broken"].collect()] == ["no_data_array"]
    assert names["staged"].count() == 3
    exec(stream, names)
    assert {r["flight_number"] for r in names["wh"].flights().collect()} == {"1", "2"}


def test_the_command_line_example_runs(spark, examples):
    blocks, _, database, location = examples
    command, = [body for _, body in blocks if body.startswith("python -m flightdeck")]
    args = shlex.split(command.replace("\\\n", " "))[3:]
    assert command_line.run(spark, command_line.parse(args)) == 2
    assert Warehouse.open(spark, database, location).traffic().count() == 2
