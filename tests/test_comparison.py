"""Rank drift between adjacent pages; snapshot comparisons are held against SQL in test_oracles."""

import json

from tidewatch.operators.comparison import rank_drift


def page(page_id, crawl, number, coins, status=200):
    record = {"symbol": "s", "name": "n", "current_price": 1.5, "market_cap": 10, "total_volume": 1, "last_updated": "2026-12-01T00:00:00.000Z"}
    body = json.dumps([{**record, "id": i, "market_cap_rank": rank} for i, rank in coins])
    return page_id, crawl, number, status, body


def test_coins_on_adjacent_pages(spark):
    # Made-up market pages.
    rows = [
        page(1, 1, 1, [("a", 1), ("b", 2), ("b", 9), (None, 3)]),
        page(1, 1, 1, [("a", 1), ("b", 2), ("b", 9), (None, 3)]),
        page(2, 1, 2, [("b", 7), ("c", 4)]),
        page(3, 1, 2, [("b", 3), ("c", None), (None, 3)]),
        page(4, 1, 2, [("a", 5)], status=429),
        page(5, 1, 3, [("c", 6), ("b", 1)]),
        page(6, 1, 5, [("c", 6)]),
        page(7, 2, 2, [("a", 2)]),
    ]
    crawls = spark.createDataFrame(rows, "page_id long, crawl_id long, page int, http_status int, body string")
    got = sorted(map(tuple, rank_drift(crawls).collect()))
    assert got == [(1, 1, "b", 2, 3, 1), (1, 2, "b", 3, 1, -2), (1, 2, "c", None, 6, None)]
