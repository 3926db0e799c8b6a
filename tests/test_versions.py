"""Latest-per-key and current-state merge rules on made-up versions of two keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quotelake.operators import upsert
from quotelake.operators.latest import latest_per_key

T = dt.datetime
# Rows in arrival order: (papel, process_date, cotacao, msg_time, msg_offset).
ROWS = [
    ("A", T(2020, 10, 9, 12, 0), "10.00", T(2020, 10, 9, 12, 1), 1),
    ("A", T(2020, 10, 9, 12, 5), "11.00", T(2020, 10, 9, 12, 6), 2),
    ("A", T(2020, 10, 9, 11, 0), "9.00", T(2020, 10, 9, 12, 7), 3),
    ("B", T(2020, 10, 9, 12, 0), "20.00", T(2020, 10, 9, 12, 8), 4),
    ("B", T(2020, 10, 9, 12, 0), "21.00", T(2020, 10, 9, 12, 9), 5),
]


def _frame(spark):
    df = spark.createDataFrame(
        ROWS, "papel string, process_date timestamp, cotacao string, msg_time timestamp, msg_offset long"
    )
    return df.select(
        "papel", "process_date", F.col("cotacao").cast("decimal(10,2)").alias("cotacao"),
        "msg_time", F.lit(0).alias("msg_partition"), "msg_offset",
    )


def test_latest_keeps_ties(spark):
    got = sorted((r.papel, r.cotacao) for r in latest_per_key(_frame(spark), "papel", "process_date").collect())
    assert got == [("A", Decimal("11.00")), ("B", Decimal("20.00")), ("B", Decimal("21.00"))]


def test_latest_first_keeps_one_real_row(spark):
    got = latest_per_key(_frame(spark), "papel", "process_date", ties="first").collect()
    assert sorted(r.papel for r in got) == ["A", "B"]
    assert {(r.papel, r.cotacao) for r in got} <= {("A", Decimal("11.00")), ("B", Decimal("20.00")), ("B", Decimal("21.00"))}


def test_latest_is_idempotent(spark):
    once = latest_per_key(_frame(spark), "papel", "process_date")
    twice = latest_per_key(once, "papel", "process_date")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _merge(spark, rule, split=None):
    rows = upsert.with_order(_frame(spark), upsert.MESSAGE_SOURCE)
    columns = ["papel", "process_date", "cotacao"]
    if split is None:
        return upsert.merge_current(None, rows, "papel", columns, rule)
    first = upsert.merge_current(None, rows.where(F.col("msg_offset") <= split), "papel", columns, rule)
    return upsert.merge_current(first, rows.where(F.col("msg_offset") > split), "papel", columns, rule)


def test_state_by_version_and_by_arrival(spark):
    by_version = {r.papel: r.cotacao for r in _merge(spark, "version").collect()}
    by_arrival = {r.papel: r.cotacao for r in _merge(spark, "arrival").collect()}
    assert by_version == {"A": Decimal("11.00"), "B": Decimal("21.00")}
    assert by_arrival == {"A": Decimal("9.00"), "B": Decimal("21.00")}


def test_state_does_not_depend_on_batch_split(spark):
    for rule in ("version", "arrival", "fields"):
        whole = sorted(tuple(r)[:3] for r in _merge(spark, rule).collect())
        for split in (1, 2, 3, 4):
            assert sorted(tuple(r)[:3] for r in _merge(spark, rule, split).collect()) == whole
