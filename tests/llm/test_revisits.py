"""Revisits of a small made-up crawl."""

from __future__ import annotations

from dispatchlens.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, fetched_at long, status int, headers map<string,string>"


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.example/x#top", 10, 200, {"ETag": "1", "Content-Length": "9", "Date": "mon"}),
        (2, "https://a.example/x?utm_source=feed", 20, 304, {"etag": "1", "content-length": "0", "Date": "tue"}),
        (3, "http://a.example/x", 30, 200, {"ETag": "2"}),
        (4, "http://a.example/x", 40, 304, {"ETag": "1"}),
        (5, "http://a.example/x", 5, 304, None),
        (6, None, 50, 304, None),
        (7, "http://a.example/x", 60, 304, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("resolved", 3),
    }
    assert found[2].headers == {"etag": "1", "content-length": "9", "date": "tue"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_validators_compare_as_http_defines(spark):
    rows = [
        (1, "http://a.example/x", 10, 200, {"ETag": 'W/"1"', "Last-Modified": "mon"}),
        (2, "http://a.example/x", 20, 304, {"ETag": '"1"', "Last-Modified": "tue"}),
        (3, "http://a.example/x", 30, 304, {"Last-Modified": "tue"}),
        (4, "http://a.example/x", 40, 304, {"Last-Modified": "mon"}),
    ]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: r.outcome for r in found} == {2: "resolved", 3: "changed", 4: "resolved"}
