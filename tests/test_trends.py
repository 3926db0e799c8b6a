"""Rolling figures, table changes, sketches and run sessions against plain Python."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from quotelake.operators import validate
from quotelake.plans import history, trends
from quotelake.plans.common import stock_contract
from quotelake.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_risk(spark, tables, scale):
    series = defaultdict(list)
    for row in history.daily_close(spark, tables(scale)).orderBy("papel", "day").collect():
        series[row.papel].append((row.day, float(row.close)))
    rows = trends.rolling_risk(spark, tables(scale)).collect()
    assert len(rows) == sum(map(len, series.values()))
    for row in rows:
        own = series[row.papel]
        returns = {d: 100 * (c - p) / p for (_, p), (d, c) in zip(own, own[1:], strict=False) if p}
        window = [(d, c) for d, c in own if timedelta(0) <= row.day - d < timedelta(30)]
        known = [returns[d] for d, _ in window if d in returns]
        high = max(c for _, c in window)
        assert row.days == len(window) and float(row.high) == high
        assert (row.volatility_pct is None) == (len(known) < 2)
        assert len(known) < 2 or row.volatility_pct == pytest.approx(statistics.stdev(known), abs=1e-6)
        assert row.drawdown_pct == (pytest.approx(100 * (float(row.close) - high) / high) if high else None)


def test_changes_turn_the_old_table_into_the_new(spark):
    schema = "k string, a int, b string"
    old = [("x", 1, None), ("x", 1, None), ("y", 2, "p"), ("gone", 3, "q"), (None, 4, "r"), ("same", 5, None)]
    new = [("x", 1, None), ("y", None, "p"), ("y", 2, "q"), ("new", 6, "s"), (None, 4, None), ("same", 5, None)]
    rows = trends.table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k").collect()
    result = Counter(old)
    for row in rows:
        result[row.k, row.a, row.b] += row.copies if row.change == "added" else -row.copies
    assert +result == Counter(new) and min(result.values()) == 0
    fields = {row.k: row.changed_fields for row in rows}
    assert fields == {"x": [], "y": ["a", "b"], "gone": [], "new": [], None: ["b"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_processed_changes_follow_the_snapshot(spark, tables, scale):
    contract = stock_contract(spark, tables(scale))
    before = history.raw_history(spark, tables(scale), contract)
    after = before.unionByName(trends.landed_runs(spark, tables(scale), contract))
    counts = [Counter(map(tuple, history.snapshot(rows).collect())) for rows in (before, after)]
    copies = Counter()
    for row in trends.processed_changes(spark, tables(scale)).collect():
        copies[row.change] += row.copies
    assert copies == {"added": (counts[1] - counts[0]).total(), "removed": (counts[0] - counts[1]).total()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_answer_any_range(spark, tables, scale):
    daily = defaultdict(list)
    for row in history.raw_history(spark, tables(scale)).select("setor", "papel", "process_date").collect():
        if row.process_date:
            daily[row.setor, row.process_date.date()].append(row.papel)
    first, last = min(d for _, d in daily), max(d for _, d in daily)
    expected = {}
    for sector in {s for s, _ in daily}:
        for number in range((last - first).days + 1):
            day = first + timedelta(number)
            for length in (7, 30, 90):
                seen = [p for back in range(length) for p in daily.get((sector, day - timedelta(back)), [])]
                if seen:
                    expected[sector, day, length] = len(seen), len(set(seen) - {None})
    rows = trends.active_tickers(spark, tables(scale)).collect()
    assert {(r.setor, r.day, r.window_days): r.rows for r in rows} == {key: n for key, (n, _) in expected.items()}
    assert all(r.approx_tickers == pytest.approx(expected[r.setor, r.day, r.window_days][1], rel=0.05) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_are_the_longest_series(spark, tables, scale):
    routed = validate.routed(read_table(spark, tables(scale), "topic_runs"), stock_contract(spark, tables(scale)))
    messages = {(r.topic, r.msg_time, r.msg_partition, r.msg_offset, r.accepted, r.papel if r.accepted else None) for r in routed.collect()}
    runs: list[list] = []
    for message in sorted(messages, key=lambda m: m[:4]):
        if not runs or runs[-1][-1][0] != message[0] or message[1] - runs[-1][-1][1] > timedelta(minutes=5):
            runs.append([])
        runs[-1].append(message)
    expected = [(r[0][0], r[0][1], r[-1][1], len(r), sum(not m[4] for m in r), len({m[5] for m in r} - {None})) for r in runs]
    assert sorted(map(tuple, trends.scrape_runs(spark, tables(scale)).collect())) == sorted(expected)
