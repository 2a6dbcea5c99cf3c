"""Landing preparation: schema alignment, names, text times, lineage, fingerprints, loads."""

import datetime as dt

import pytest
from tripkit.functions.columns import snake_case
from tripkit.plans import landing_sql as sql


def test_snake_case_rule():
    assert [snake_case(n) for n in ["VendorID", "RatecodeID", "PULocationID", "DOLocationID",
                                    "trip_distance", "HTTPStatus", "lpep_pickup_datetime"]] == [
        "vendor_id", "ratecode_id", "pu_location_id", "do_location_id", "trip_distance",
        "http_status", "lpep_pickup_datetime"]
