"""Parsing landed pages: defaults, nulls, rejects and the record types."""

import datetime as dt
import json

from tidewatch.sources import pages as P

T0 = dt.datetime(2026, 12, 29, 1, 0, 0)
POST_PAGE = "page_id bigint, community string, listing string, fetched_at timestamp_ntz, landed_at timestamp_ntz, " \
            "http_status int, body string"
COIN_PAGE = "page_id bigint, vs_currency string, page int, fetched_at timestamp_ntz, landed_at timestamp_ntz, " \
            "http_status int, body string"
REPO_PAGE = "page_id bigint, search_query string, page int, fetched_at timestamp_ntz, landed_at timestamp_ntz, " \
            "http_status int, body string"


def _post(**fields):
    base = {"id": "p1", "title": "Title", "score": 3, "num_comments": 1, "created_utc": 1798346604.5,
            "subreddit": "tensor_tavern"}
    base.update(fields)
    return {"kind": "t3", "data": {k: v for k, v in base.items() if v is not ...}}


def _listing(*children):
    return json.dumps({"kind": "Listing", "data": {"children": list(children)}})


def test_posts_defaults_nulls_and_rejects(spark):
    # Made-up listing pages for the test, including a truncated body and a rate-limit page.
    good = _listing(_post(author=..., selftext=..., url=...), _post(id="p2", author=None, selftext="Ünï ✓"),
                    _post(id="p3", score=...), _post(id="p4", score=None))
    rows = [
        (1, "c", "hot", T0, T0, 200, good),
        (1, "c", "hot", T0, T0, 200, good),  # exact replay
        (2, "c", "hot", T0, T0, 200, good[:40]),
        (3, "c", "hot", T0, T0, 429, json.dumps({"message": "Too Many Requests"})),
        (4, "c", "hot", T0, T0, 503, None),
        (5, "c", "hot", T0, T0, 200, json.dumps({"data": {"after": None}})),
    ]
    pages = spark.createDataFrame(rows, POST_PAGE)
    good_rows, rejects = P.parse_pages(pages, P.POST_FORMAT)
    got = {r.id: r for r in good_rows.collect()}
    assert sorted(got) == ["p1", "p2", "p4"]
    assert (got["p1"].author, got["p1"].selftext, got["p1"].url) == ("[deleted]", "", "")
    assert got["p2"].author is None and got["p2"].selftext == "Ünï ✓"
    assert got["p4"].score is None
    assert got["p1"].created_utc == dt.datetime(2026, 12, 27, 4, 43, 24, 500000)
    assert got["p1"].record_index == 0 and got["p4"].record_index == 3
    assert sorted((r.page_id, r.record_index, r.reason) for r in rejects.collect()) == [
        (1, 2, "missing_field"), (2, None, "unparsable"), (3, None, "http_status"), (4, None, "http_status"),
        (5, None, "shape")]


def test_coins_rounding_and_optional_changes(spark):
    # A made-up market page.
    records = [
        {"id": "a-bot", "symbol": "abot", "name": "A Bot", "current_price": 0.123456785, "market_cap": 1000.5,
         "market_cap_rank": None, "total_volume": 12.7, "price_change_percentage_24h": -1.23455,
         "last_updated": "2026-12-29T01:14:18.123Z"},
        {"id": "b", "symbol": "b", "name": "B", "market_cap": 1, "market_cap_rank": 2, "total_volume": 1,
         "last_updated": "2026-12-29T01:14:18.000Z"},
        {"id": "c", "symbol": "c", "name": "C", "current_price": 1.5e-05, "market_cap": 1, "market_cap_rank": 3,
         "total_volume": 1, "price_change_percentage_7d_in_currency": 2.5, "last_updated": "2026-12-29T01:14:18Z"},
    ]
    pages = spark.createDataFrame([(9, "usd", 1, T0, T0, 200, json.dumps(records))], COIN_PAGE)
    good_rows, rejects = P.parse_pages(pages, P.COIN_FORMAT)
    got = {r.id: r for r in good_rows.collect()}
    a = got["a-bot"]
    assert str(a.current_price) == "0.12345679"
    assert (a.market_cap, a.volume_24h, a.market_cap_rank) == (1001, 13, None)
    assert str(a.price_change_24h) == "-1.2346" and a.price_change_7d is None
    assert a.last_updated == dt.datetime(2026, 12, 29, 1, 14, 18, 123000)
    assert str(got["c"].current_price) == "0.00001500" and str(got["c"].price_change_7d) == "2.5000"
    assert [(r.record_index, r.reason) for r in rejects.collect()] == [(1, "missing_field")]


def test_repos_defaults_and_bad_dates(spark):
    item = {"id": 10, "name": "n", "full_name": "o/n", "stargazers_count": 5, "forks_count": 1,
            "watchers_count": 5, "size": 3, "open_issues_count": 0, "created_at": "not a date",
            "updated_at": "2026-12-18T17:14:35Z"}
    other = dict(item, id=11, description=None, language=None, topics=["ml", "ml"])
    wrong_type = dict(item, id="eleven")
    pages = spark.createDataFrame([(7, "q", 2, T0, T0, 200, json.dumps({"items": [item, other, wrong_type]}))],
                                  REPO_PAGE)
    good_rows, rejects = P.parse_pages(pages, P.REPO_FORMAT)
    got = {r.id: r for r in good_rows.collect()}
    assert (got[10].description, got[10].language, got[10].topics, got[10].created_at) == ("", "", [], None)
    assert got[10].updated_at == dt.datetime(2026, 12, 18, 17, 14, 35)
    assert (got[11].description, got[11].language, got[11].topics) == (None, None, ["ml", "ml"])
    assert (got[10].search_query, got[10].stars) == ("q", 5)
    assert [(r.record_index, r.reason) for r in rejects.collect()] == [(2, "missing_field")]


def test_fields_must_have_their_json_type(spark):
    import json

    good = {"id": 1, "name": "n", "full_name": "o/n", "stargazers_count": 1, "forks_count": 1, "watchers_count": 1, "size": 1,
            "open_issues_count": 1, "created_at": "2026-01-02T03:04:05Z", "updated_at": "2026-01-02T03:04:05+02:00"}
    wrong = [{"stargazers_count": "12"}, {"stargazers_count": 12.7}, {"stargazers_count": True}, {"name": 5}, {"name": False},
             {"id": "1"}, {"size": 3_000_000_000}, {"created_at": 2026}]
    accepted = [{}, {"created_at": "2026"}, {"id": None}]
    body = json.dumps({"items": [{**good, **change} for change in accepted + wrong]})
    pages = spark.createDataFrame([(1, "q", dt.datetime(2026, 1, 3), 200, body)],
                                  "page_id long, search_query string, fetched_at timestamp_ntz, http_status int, body string")
    rows, rejects = P.parse_pages(pages, P.REPO_FORMAT)
    assert sorted(r.record_index for r in rejects.collect()) == list(range(len(accepted), len(accepted) + len(wrong)))
    got = {r.record_index: r for r in rows.collect()}
    assert got[0].created_at == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert got[0].updated_at == dt.datetime(2026, 1, 2, 1, 4, 5)
    assert got[1].created_at is None and got[2].id is None
