"""The scrape from ticker lists to messages, over a made-up site and over the fetch log."""

from __future__ import annotations

import json
from collections import Counter

from quotelake.operators.extract import page_cells
from quotelake.plans import pages, scrape
from quotelake.plans.common import fund_pages, stock_contract
from quotelake.tables import read_table

# A made-up page with one data table.
PAGE = '<table class="w728"><tr><td><span>Papel</span></td><td><span>{}</span></td></tr></table>'


def made_up_site(url):
    """Knows two tickers; one page is empty, one always fails, one can't be reached."""
    ticker = url.rsplit("/", 1)[1]
    if ticker in ("GOOD3", "good3"):
        return 200, PAGE.format(ticker)
    return {"EMPTY3": (200, "<p>nothing</p>"), "BUSY3": (503, None)}.get(ticker, (None, None))


def test_one_bad_page_never_stops_the_others(spark, tables):
    rows = [(1, "GOOD3, good3 ,,EMPTY3,BUSY3,GONE3,GOOD3,", "http://site.test/{}", "stock"), (2, "", "http://site.test/{}", "other")]
    requests = spark.createDataFrame(rows, "request_id long, stocks string, url_template string, kafka_topic string")
    contract = stock_contract(spark, tables("sf0.001"))
    out = scrape.scraped(requests, contract, scrape.live_site(made_up_site, connections=2)).collect()
    got = {(r.request_id, r.position, r.papel, r.attempts, r.topic, json.loads(r.value)["papel"]) for r in out}
    assert got == {(1, i, t, 1, "stock", t) for i, t in [(0, "GOOD3"), (1, "good3"), (6, "GOOD3")]}
    assert len(out) == 3


def test_scrape_follows_the_fetch_log(spark, tables):
    folder = tables("odd")
    log = {}
    for r in fund_pages(spark, folder).orderBy("page_id").collect():
        log.setdefault((r.request_id, r.papel, r.attempt), r)
    values = {(r.request_id, r.papel): r.value for r in pages.scrape_to_topic(spark, folder).collect()}
    want, compared = Counter(), 0
    for request in read_table(spark, folder, "scrape_requests").collect():
        for position, item in enumerate(request.stocks.split(",")):
            for attempt in (1, 2, 3):
                answer = log.get((request.request_id, item.strip(), attempt))
                if answer is None or answer.http_status in (None, 200):
                    break
            if item.strip() and answer and answer.http_status == 200 and page_cells(answer.html)[0]:
                want[(request.request_id, position, item.strip(), attempt, request.kafka_topic)] += 1
    got = scrape.live_scrape(spark, folder).collect()
    assert Counter((r.request_id, r.position, r.papel, r.attempts, r.topic) for r in got) == want
    for r in got:
        if (r.request_id, r.papel) in values:
            compared += json.loads(r.value) == json.loads(values[r.request_id, r.papel])
    assert compared
