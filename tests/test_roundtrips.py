"""Round trips and stream-versus-batch laws on the test tables and small made-up inputs."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from quotelake.operators import fetch, payload, upsert, validate
from quotelake.plans import datasets, history, pages, streams, zones
from quotelake.plans.common import stock_contract
from quotelake.presets import stock

COLUMNS = list(stock.REPORT_COLUMNS)


def test_scraped_messages_hold_the_typed_records(spark, tables):
    folder = tables("sf0.01")
    contract = stock_contract(spark, folder)
    messages = pages.scrape_to_topic(spark, folder)
    typed = payload.cast_to_contract(
        messages.withColumn("msg_partition", F.lit(0)).withColumn("msg_offset", F.lit(0)), contract
    )
    assert typed.where(F.size("cast_errors") > 0).count() == 0
    from_pages = Counter(tuple(r) for r in pages.typed_records(spark, folder).select(*COLUMNS).collect())
    from_messages = Counter(tuple(r) for r in typed.select(*COLUMNS).collect())
    assert from_messages <= from_pages
    assert sum(from_messages.values()) == messages.count()


def test_stream_state_equals_batch_upsert(spark, tables):
    folder = tables("sf0.01")
    streamed = {r.papel: tuple(r) for r in streams.stream_current_state(spark, folder).collect()}
    contract = stock_contract(spark, folder)
    accepted = zones.accepted_messages(spark, folder, contract)
    merged = upsert.merge_current(None, upsert.with_order(accepted, upsert.MESSAGE_SOURCE), stock.KEY, contract.names)
    batch = {r.papel: tuple(r) for r in upsert.with_state_key(merged, streams.NAMESPACE, stock.KEY).select("_key", *COLUMNS).collect()}
    assert streamed == batch


def test_stream_reject_counts_equal_routing(spark, tables):
    folder = tables("sf0.01")
    got = {r.reason: r.messages for r in streams.stream_dead_letter_counts(spark, folder).collect()}
    contract = stock_contract(spark, folder)
    routed = validate.routed(zones.quote_messages(spark, folder), contract, keep=["msg_time"], typed=False)
    want = {r.reason: r["count"] for r in routed.where(~F.col("accepted")).groupBy("reason").count().collect()}
    assert got == want


def test_quantiles_within_five_percent(spark, tables):
    folder = tables("sf0.01")
    values = {}
    for r in history.raw_history(spark, folder).select("setor", "cotacao").collect():
        if r.cotacao is not None:
            values.setdefault(r.setor, []).append(float(r.cotacao))
    for row in history.approx_price_quantiles_by_sector(spark, folder).collect():
        xs = sorted(values[row.setor])
        assert row.n == len(xs)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            exact = xs[math.ceil(q * len(xs)) - 1]
            assert abs(got - exact) <= 0.05 * abs(exact)


def test_fetch_retries_with_a_fake_transport(spark):
    # A made-up transport: one URL fails twice then works, one never works, one has no connection.
    calls = {}

    def transport(url):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("A"):
            return (200, "<html>A</html>") if calls[url] == 3 else (500, None)
        if url.endswith("B"):
            return (503, None)
        return (None, None)

    urls = spark.createDataFrame([("u/A",), ("u/B",), ("u/C",)], "url string").coalesce(1)
    log = fetch.fetch_pages(urls, transport).collect()
    attempts = Counter(r.url for r in log)
    assert attempts == {"u/A": 3, "u/B": 3, "u/C": 1}
    assert [r.html for r in log if r.http_status == 200] == ["<html>A</html>"]


def test_page_urls_keep_items_as_written(spark):
    requests = spark.createDataFrame(
        [(1, "ZQXA3, abcd3,,ZQXA3,", "https://site.test/p={}")], "request_id long, stocks string, url_template string"
    )
    got = [(r.position, r.item, r.url) for r in fetch.page_urls(requests).orderBy("position").collect()]
    assert got == [
        (0, "ZQXA3", "https://site.test/p=ZQXA3"),
        (1, " abcd3", "https://site.test/p= abcd3"),
        (2, "", "https://site.test/p="),
        (3, "ZQXA3", "https://site.test/p=ZQXA3"),
        (4, "", "https://site.test/p="),
    ]


def test_request_coverage_agrees_with_the_jobs(spark, tables):
    folder = tables("odd")
    coverage = {r.request_id: r for r in pages.request_coverage(spark, folder).collect()}
    sent = {r.request_id: r["count"] for r in pages.scrape_to_topic(spark, folder).groupBy("request_id").count().collect()}
    outcomes = pages.fetch_pages(spark, folder)
    fetched = {r.request_id: r["count"] for r in outcomes.groupBy("request_id").count().collect()}
    ok = {r.request_id: r["count"] for r in outcomes.where("ok").groupBy("request_id").count().collect()}
    items = {r.request_id: r["count"] for r in pages.page_urls(spark, folder).groupBy("request_id").count().collect()}
    for request_id, row in coverage.items():
        assert row.messages == sent.get(request_id, 0)
        assert row.fetched == fetched.get(request_id, 0)
        assert row.ok == ok.get(request_id, 0)
        assert row.items == items.get(request_id, 0)


def test_spec_transforms_and_partitioning(spark, tables):
    folder = tables("sf0.001")
    spec = datasets.load_spec(spark, folder, "stock-by-sector")
    assert spec.partition_by == "setor" and datasets.parse_arguments(spec.script_arguments) == {"ties": "first"}
    rows = datasets.custom_transform(spark, folder)
    assert rows.count() == rows.select("papel").distinct().count()

    @datasets.register_transform("made_up_for_the_test.py")
    def keyed_rows(history, key):
        return history.where(history[key].isNotNull())

    assert "made_up_for_the_test.py" in datasets.TRANSFORMS
    datasets.TRANSFORMS.pop("made_up_for_the_test.py")
