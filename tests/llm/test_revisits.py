"""Revisit resolution on a hand-worked archive (made up for the test)."""

from datetime import datetime, timedelta

from chairside.llm.revisits import resolve_revisits

SCHEMA = "record_id long, kind string, url string, fetched timestamp, headers map<string,string>, response_id string"


def test_hand_worked_archive(spark):
    t = [datetime(2024, 1, 1) + timedelta(hours=11 * i) for i in range(9)]
    url = "http://Shop.example:80/a#top"
    rows = [(1, "response", url, t[0], {"etag": "x", "server": "s", "date": "0"}, "?"),
            (2, "response", "http://shop.example/a", t[2], {"etag": "y", "date": "2"}, "?"),
            (3, "revisit", "http://www.shop.example/a", t[1], {"etag": "W/x", "date": "1", "server": "no"}, "?"),
            (4, "revisit", "http://shop.example/a", t[8], {"date": "8"}, "?"),
            (5, "revisit", url, t[6], {"etag": "z"}, "?"), (6, "revisit", url, t[0], None, "?"),
            (7, "revisit", None, t[3], {}, "?"), (8, "revisit", url, None, {}, "?"), (9, "revisit", "", t[3], {}, "?"),
            (4, "revisit", "http://shop.example/a", t[8], {"date": "8"}, "?")]
    got = sorted(((r.record_id, r.outcome, r.response_id, r.headers) for r in
                  resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[0])
    four = (4, "resolved", 2, {"etag": "y", "date": "8"})
    assert got == [(3, "resolved", 1, {"etag": "W/x", "server": "s", "date": "1"}), four, four, (5, "changed", None, None),
                   *((i, "missing", None, None) for i in (6, 7, 8, 9))]


def test_no_records(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
