from datetime import datetime as at

from streamfold.llm.revisits import resolve_revisits

SCHEMA = "record_id long, record_type string, url string, crawled_at timestamp, headers map<string,string>, body string, status string, page int"
# A made-up crawl.
RECORDS = [
    (1, "response", "http://www.a.org/x/?b=2&a=1", at(2025, 1, 1), {"ETag": '"1"', "Content-Length": "9", "Expires": "old"}, "first"),
    (2, "response", "https://a.org/x?a=1&b=2#top", at(2025, 1, 3), {"ETag": '"2"'}, "second"),
    (3, "revisit", "https://A.org:443/x?b=2&a=1", at(2025, 1, 2), {"etag": 'W/"1"', "content-length": "0", "EXPIRES": "new", "X-Own": "1"}, None),
    (4, "revisit", "https://a.org/x?a=1&b=2", at(2025, 1, 3), {"etag": '"1"'}, None),
    (5, "revisit", "https://a.org/x?a=1&b=2", at(2025, 1, 4), {"etag": '"1"'}, None),
    (6, "revisit", "https://a.org/x?a=1&b=2", at(2025, 1, 4), None, None),
    (7, "revisit", "https://a.org/other", at(2025, 1, 4), {"etag": '"1"'}, None),
    (8, "revisit", None, at(2025, 1, 4), {}, None),
    (9, "revisit", "https://a.org/x?a=1&b=2", None, {}, None),
    (10, "request", "https://a.org/x?a=1&b=2", at(2025, 1, 3), {}, None),
    (11, "response", "https://a.org/x?a=1&b=2", at(2025, 1, 5), None, "late"),
]


def test_latest_earlier_response_with_the_same_validators(spark):
    records = spark.createDataFrame([(*r, "s", 1) for r in RECORDS], SCHEMA)
    rows = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.status, r.response_id, r.body) for i, r in rows.items()} == {
        3: ("resolved", 1, "first"),
        4: ("resolved", 1, "first"),  # a response at the same instant is not earlier
        5: ("changed", 2, None),
        6: ("resolved", 2, "second"),
        7: ("missing", None, None),
        8: ("missing", None, None),
        9: ("missing", None, None),
    }
    assert rows[3].headers == {"etag": 'W/"1"', "content-length": "9", "expires": "new"}


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
