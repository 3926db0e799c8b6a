"""As-of and interval joins, silences and resends against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotelake.operators.asof import last_before
from quotelake.operators.intervals import overlapping
from quotelake.plans import monitoring
from quotelake.plans.common import quote_messages

START = datetime(2020, 1, 1)


def test_as_of_join_equals_brute_force(spark):
    random.seed(1)

    def at(hours: int):
        return None if hours == 7 else START + timedelta(hours=hours)

    keys = ["hot"] * 8 + ["a", "b", None]
    known = [(random.choice(keys), at(random.randint(0, 300)), random.randint(0, 9)) for _ in range(400)]
    asked = [(i, random.choice([*keys, "never seen"]), at(random.randint(0, 400)), -1) for i in range(300)]
    rows = last_before(
        spark.createDataFrame(asked, "id int, k string, t timestamp, v int").repartition(3),
        spark.createDataFrame(known * 2, "k string, t timestamp, v int"), "k", "t", ["v"],
    )
    found = {r.id: (r.last_t, r.last_v) for r in rows.collect()}
    for i, key, time, _ in asked:
        before = [(t, v) for k, t, v in known if k is not None and k == key and t and time and t < time]
        assert found[i] == max(before, default=(None, None))
    assert len(found) == len(asked)


def test_interval_join_gives_each_overlap_once(spark):
    random.seed(2)

    def spans(count: int):
        starts = [START + timedelta(hours=random.randint(0, 2000)) for _ in range(count)]
        return [(random.choice("ab"), i, s, s + timedelta(hours=random.choice([0, 1, 50, 1500]))) for i, s in enumerate(starts)]

    left, right = spans(60), spans(60)
    found = overlapping(
        spark.createDataFrame(left, "k string, l int, ls timestamp, le timestamp"),
        spark.createDataFrame(right, "k string, r int, rs timestamp, re timestamp"), "k", ("ls", "le"), ("rs", "re"), days=3,
    )
    expected = [
        (i, j, int((min(b, d) - max(a, c)).total_seconds())) for k, i, a, b in left for m, j, c, d in right if k == m and max(a, c) < min(b, d)
    ]
    assert sorted((r.l, r.r, r.overlap_seconds) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_alerts_equal_the_finished_topic(spark, tables, scale):
    streamed = {(r.papel, r.last_seen, r.alert_at) for r in monitoring.silent_tickers(spark, tables(scale)).collect()}
    finished = {(r.papel, r.last_seen, r.last_seen + timedelta(hours=168)) for r in monitoring.ticker_silences(spark, tables(scale)).collect()}
    assert streamed == finished and streamed
    causes = monitoring.silence_causes(spark, tables(scale)).collect()
    assert {(r.papel, r.last_seen) for r in causes} == {one[:2] for one in finished}
    assert len({(r.papel, r.last_seen, r.outage_start) for r in causes}) == len(causes)


def test_a_message_at_the_last_moment_prevents_an_alert(spark, tables, tmp_path):
    good = quote_messages(spark, tables("sf0.01")).filter("value LIKE '%ZQXA3%'")
    value = monitoring.validate.routed(good, monitoring.stock_contract(spark, tables("sf0.01")), typed=False).filter("accepted").first().value
    hours = [0, 168, 336 + 1, 337 + 170]  # made-up times: the second gap is too long, the last message is rejected
    rows = [("stock", 0, i, START + timedelta(hours=h), None, value if i < 3 else "{}", "f") for i, h in enumerate(hours)]
    frame = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_time timestamp, msg_key string, value string, landing_file string")
    frame.write.parquet(f"{tmp_path}/quote_messages.parquet")
    spark.read.parquet(f"{tables('sf0.01')}/dataset_contracts.parquet").write.parquet(f"{tmp_path}/dataset_contracts.parquet")
    found = sorted(r.last_seen for r in monitoring.silent_tickers(spark, str(tmp_path)).collect())
    assert found == [START + timedelta(hours=168), START + timedelta(hours=337)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resends_are_dropped_once_seen(spark, tables, scale):
    columns = ["topic", "msg_partition", "msg_offset", "msg_time", "value"]
    rows = {tuple(r) for r in quote_messages(spark, tables(scale)).select(*columns).collect()}
    last, expected = {}, []
    for row in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        before = last.get((row[0], row[4]))
        if row[4] is None or before is None or row[3] - before > timedelta(hours=1):
            expected.append(row)
        last[row[0], row[4]] = row[3]
    found = [tuple(r) for r in monitoring.deduplicated_topic(spark, tables(scale)).select(*columns).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len(expected) < len(rows)


def test_scraped_prices_follow_their_history(spark, tables):
    rows = monitoring.scraped_price_check(spark, tables("sf0.01"))
    assert rows.count() == monitoring.pages.scrape_to_topic(spark, tables("sf0.01")).count()
    assert rows.filter(F.col("last_process_date") >= F.col("process_date")).isEmpty()
    assert rows.filter("last_cotacao IS NOT NULL AND age_seconds > 0").count() > 0
