"""Distance joins and hotspot planning against brute force over small tables."""

import datetime as dt
import math
import random

import pytest
from gridcover.operators import survey as U

PEOPLE = "h3_index string, population bigint, lon double, lat double"


@pytest.fixture(scope="module")
def cells():
    """Cells around the 180th meridian, a pole and a place in between."""
    rng = random.Random(5)
    spots = [(179.99, 10.0), (30.0, 89.97), (-60.0, -33.0)]
    out = []
    for i in range(150):
        lon, lat = spots[i % 3]
        lon, lat = lon + rng.uniform(-0.15, 0.15) * (400 if lat > 80 else 1), min(90.0, lat + rng.uniform(-0.1, 0.1))
        out.append((f"c{i:03d}", rng.randint(0, 9), (lon + 180) % 360 - 180, lat))
    return out


def test_uplink_signal(spark):
    """The reply bodies are made up for the test."""
    body = '{"uplinks":[{"id":"u1","hotspot_name":"h","rssi":-60.5,"snr":"bad","timestamp":"2026-01-02T03:04:05Z"},{"id":"u2","hotspot_name":null,"rssi":-50,"snr":1.5,"timestamp":"?"},{"rssi":0},null,7]}'
    rows = [(1, 200, body), (2, 200, body), (3, 500, body), (4, 200, '{"uplinks":[]}'), (5, 200, '{"uplin')]
    replies = spark.createDataFrame([(i, "89259802423ffff", s, b) for i, s, b in rows], "reply_id long, child_index string, status int, body string")
    got = U.uplink_signal_by_cell(replies).collect()
    heard = dt.datetime(2026, 1, 2, 3, 4, 5)
    assert [tuple(r)[1:] for r in got] == [(2, 1, -50.0, 1.5, heard, heard)]
