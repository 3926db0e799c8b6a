"""Generated messages: Spark routing and casting agree with the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.functions import ptbr
from quotelake.operators import payload, validate
from quotelake.plans.common import stock_contract
from tests.brute import route

FIELDS = ["papel", "empresa", "cotacao", "process_date", "nro_acoes"]

# Made-up field values covering every JSON kind the topic can carry.
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False, allow_infinity=False),
    st.sampled_from(["abc", "1,5", "12.5", "-7", "007", " 7", "2020-10-09 12:00:00", "2020-02-31 00:00:00",
                     "2020-10-09", "09/10/2020", "2020-10-09 12:00:00.123", "", "Ação SA"]),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2),
)
messages = st.lists(
    st.dictionaries(st.sampled_from(FIELDS + ["Papel", "extra"]), values, max_size=7),
    min_size=1,
    max_size=60,
)


def _render(obj) -> str:
    def default(v):
        if isinstance(v, decimal.Decimal):
            return float(v)
        raise TypeError

    return json.dumps(obj, default=default)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(objs=messages, junk=st.lists(st.sampled_from(["{oops", "[1, 2]", "7", "null"]), max_size=3))
def test_generated_messages_route_like_the_rules(spark, tables, objs, junk):
    contract = stock_contract(spark, tables("sf0.001"), "stock_min")
    texts = [_render(o) for o in objs] + junk + [None]
    rows = [(0, i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value string")
    want_route = Counter()
    want_cast = Counter()
    for _, offset, text in rows:
        reason, columns, typed = route(text, contract)
        want_route[(offset, reason is None, reason, tuple(columns))] += 1
        if reason != "malformed":
            obj = json.loads(text, parse_float=decimal.Decimal)
            errors = tuple(sorted(n for n in contract.names if obj.get(n) is not None and typed[n] is None))
            want_cast[(offset, *[typed[n] for n in contract.names], errors)] += 1
    got_route = Counter(
        (r.msg_offset, r.accepted, r.reason, tuple(r.columns)) for r in validate.route_records(df, contract).collect()
    )
    got_cast = Counter(
        (r.msg_offset, *[r[n] for n in contract.names], tuple(r.cast_errors))
        for r in payload.cast_to_contract(df, contract).collect()
    )
    assert got_route == want_route
    assert got_cast == want_cast
    assert sum(want_route.values()) == len(rows)


def _grouped(n: int) -> str:
    return f"{abs(n):,}".replace(",", ".")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    decimals=st.lists(st.decimals(min_value=-99999999, max_value=99999999, places=2, allow_nan=False), min_size=1, max_size=40),
    integers=st.lists(st.integers(min_value=-(2**63) + 1, max_value=2**63 - 1), min_size=1, max_size=40),
    dates=st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=40),
    percent=st.booleans(),
    padded=st.booleans(),
)
def test_ptbr_text_round_trips(spark, decimals, integers, dates, percent, padded):
    def dec_text(d):
        whole, _, frac = f"{abs(d):.2f}".partition(".")
        return ("-" if d < 0 else "") + _grouped(int(whole)) + "," + frac + ("%" if percent else "")

    def date_text(d):
        return d.strftime("%d/%m/%Y") if padded else f"{d.day}/{d.month}/{d.year}"

    rows = [(dec_text(d), None, None) for d in decimals]
    rows += [(None, ("-" if n < 0 else "") + _grouped(n), None) for n in integers]
    rows += [(None, None, date_text(d)) for d in dates]
    df = spark.createDataFrame(rows, "d string, i string, t string")
    out = df.select(ptbr.parse_decimal("d").alias("d"), ptbr.parse_integer("i").alias("i"), ptbr.parse_date("t").alias("t")).collect()
    assert [r.d for r in out[: len(decimals)]] == [decimal.Decimal(d).quantize(decimal.Decimal("0.01")) for d in decimals]
    assert [r.i for r in out[len(decimals) : len(decimals) + len(integers)]] == integers
    assert [r.t for r in out[len(decimals) + len(integers) :]] == [dt.datetime(d.year, d.month, d.day) for d in dates]
