"""Revisit records against the expected responses of small archives."""

import datetime as dt
import random

from wordloom.llm import revisits

SCHEMA = ("record_id long, url string, captured_at timestamp, record_type string, headers map<string,string>, "
          "body string, outcome string")


def at(hours):
    return None if hours is None else dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)


def resolve(spark, rows):
    frame = spark.createDataFrame([(i, u, at(h), t, g, b, "x") for i, u, h, t, g, b in rows], SCHEMA)
    return {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}


def test_validators_headers_and_odd_rows(spark):
    url = "https://www.Site.example:443/a/#top"
    got = resolve(spark, [
        (1, url, 0, "response", {"ETag": '"1"', "Content-Length": "9", "Server": "old"}, "first"),
        (2, "http://site.example/a", 30, "revisit", {"etag": 'W/"1"', "content-length": "0", "server": "new"}, None),
        (3, url, 31, "response", {"Last-Modified": "Monday"}, "second"),
        (4, url, 32, "revisit", {"Last-Modified": "Tuesday"}, None),
        (5, url, 33, "revisit", None, None),
        (6, "http://site.example/b", 33, "revisit", {}, None),
        (7, None, 33, "revisit", {}, None),
        (8, url, None, "revisit", {}, None),
    ])
    assert {i: (r.outcome, r.response_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "first"), 4: ("changed", 3, None), 5: ("resolved", 3, "second"),
        6: ("no response", None, None), 7: ("no response", None, None), 8: ("no response", None, None)}
    assert got[2].headers == {"etag": 'W/"1"', "content-length": "9", "server": "new"}


def test_latest_earlier_response_over_many_slices(spark):
    rng = random.Random(8)
    rows = [(i, f"http://h.example/{rng.randrange(3)}", rng.randrange(90), rng.choice(["response", "revisit"]), {}, str(i))
            for i in range(300)]
    got = resolve(spark, rows)
    for i, url, hour, kind, _, _ in rows:
        if kind == "revisit":
            earlier = [(h, j) for j, u, h, k, _, _ in rows if k == "response" and u == url and (h, j) < (hour, i)]
            assert got[i].response_id == (max(earlier)[1] if earlier else None)


def test_no_records(spark):
    assert resolve(spark, []) == {}
