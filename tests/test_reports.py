"""Topic reports and upserts checked against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import shutil
from collections import Counter

import pytest

from quotelake.plans import zones
from quotelake.plans.common import stock_contract
from quotelake.presets import stock
from quotelake.tables import read_table
from tests.brute import route, to_type

COLUMNS = list(stock.REPORT_COLUMNS)


def _routed(spark, folder):
    contract = stock_contract(spark, folder)
    rows = read_table(spark, folder, "quote_messages").collect()
    out = []
    for m in rows:
        reason, columns, typed = route(m["value"], contract)
        out.append((m, reason, columns, typed))
    return contract, out


def _state_rows(spark, folder, contract):
    rows = []
    for e in read_table(spark, folder, "state_entries").collect():
        if not e["redis_key"].startswith("quotesrc:stock:"):
            continue
        row = {"papel": e["redis_key"][len("quotesrc:stock:"):]}
        for n in contract.names:
            if n != "papel":
                text = (e["fields"] or {}).get(n)
                value = None
                if text is not None:
                    dtype = contract.type_of(n)
                    if dtype.simpleString() == "timestamp":
                        value = to_type(text, dtype)
                    elif dtype.simpleString() == "string":
                        value = text
                    else:
                        value = to_type(text, dtype)
                row[n] = value
        rows.append(row)
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_current_by_version(spark, tables, scale):
    folder = tables(scale)
    contract, routed = _routed(spark, folder)
    best = {}
    for r in _state_rows(spark, folder, contract):
        order = (r["process_date"] or dt.datetime.min, 0, dt.datetime.min, -1, -1)
        if r["papel"] not in best or order > best[r["papel"]][0]:
            best[r["papel"]] = (order, r)
    for m, reason, _, t in routed:
        if reason is None:
            order = (t["process_date"], 1, m["msg_time"], m["msg_partition"], m["msg_offset"])
            if t["papel"] not in best or order > best[t["papel"]][0]:
                best[t["papel"]] = (order, t)
    expected = {k: tuple(v[1][c] for c in COLUMNS) for k, v in best.items()}
    got = {r.papel: tuple(r[c] for c in COLUMNS) for r in zones.upsert_current(spark, folder).collect()}
    assert got == expected
    assert all(r._key == "quotesrc:stock:" + r.papel for r in zones.upsert_current(spark, folder).collect())


def test_legacy_state_keys_statuses(spark, tables, tmp_path):
    folder = tables("sf0.001")
    target = tmp_path / "tables"
    target.mkdir()
    for name in ("dataset_contracts.parquet",):
        shutil.copy(f"{folder}/{name}", target / name)
    # Made-up state entries: one orphan, one older and one newer legacy entry.
    rows = [
        ("quotesrc:stock:AAAA3", {"process_date": "2020-09-01 10:00:00.0", "empresa": "A"}),
        ("quotesrc.stock.AAAA3", {"process_date": "2020-08-01 10:00:00.0"}),
        ("quotesrc:stock:BBBB4", {"process_date": "2020-09-01 10:00:00.0"}),
        ("quotesrc.stock.BBBB4", {"process_date": "2020-09-02 10:00:00.0"}),
        ("quotesrc.stock.CCCC3", {}),
    ]
    spark.createDataFrame(rows, "redis_key string, fields map<string,string>").write.parquet(
        str(target / "state_entries.parquet")
    )
    got = {r.papel: r.status for r in zones.legacy_state_keys(spark, str(target)).collect()}
    assert got == {"AAAA3": "current_newer", "BBBB4": "legacy_newer", "CCCC3": "orphan"}


def _versions_in_order(spark, folder, contract, by_arrival):
    """State entries and accepted messages, each with its merge order."""
    out = []
    for r in _state_rows(spark, folder, contract):
        order = (0, dt.datetime.min, -1, -1) if by_arrival else (r["process_date"] or dt.datetime.min, 0, dt.datetime.min, -1, -1)
        out.append((order, r))
    _, routed = _routed(spark, folder)
    for m, reason, _, t in routed:
        if reason is None:
            arrival = (m["msg_time"], m["msg_partition"], m["msg_offset"])
            order = (1, *arrival) if by_arrival else (t["process_date"], 1, *arrival)
            out.append((order, t))
    return sorted(out, key=lambda x: x[0])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_current_fields_and_arrival(spark, tables, scale):
    folder = tables(scale)
    contract = stock_contract(spark, folder)
    fields_want, arrival_want = {}, {}
    for _, row in _versions_in_order(spark, folder, contract, by_arrival=False):
        merged = fields_want.setdefault(row["papel"], {c: None for c in COLUMNS})
        for c in COLUMNS:
            if row[c] is not None:
                merged[c] = row[c]
    for _, row in _versions_in_order(spark, folder, contract, by_arrival=True):
        arrival_want[row["papel"]] = {c: row[c] for c in COLUMNS}
    got_fields = {r.papel: {c: r[c] for c in COLUMNS} for r in zones.upsert_current_fields(spark, folder).collect()}
    got_arrival = {r.papel: {c: r[c] for c in COLUMNS} for r in zones.upsert_current_arrival(spark, folder).collect()}
    assert got_fields == fields_want
    assert got_arrival == arrival_want


def _strict(v, sql_type):
    if v is None:
        return None
    if sql_type == "BIGINT":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None
    if sql_type == "DOUBLE":
        return float(v) if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool) else None
    if sql_type == "TIMESTAMP":
        if not isinstance(v, str):
            return None
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if len(v) == 19 else None
        except ValueError:
            return None
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_table_reads_by_descriptor(spark, tables, scale):
    folder = tables(scale)
    types = {"papel": "VARCHAR", "process_date": "TIMESTAMP", "empresa": "VARCHAR", "setor": "VARCHAR",
             "cotacao": "DOUBLE", "nro_acoes": "BIGINT", "data_ult_cot": "TIMESTAMP",
             "indicadores_fundamentalistas_div_yield_perc": "DOUBLE"}
    want = Counter()
    for m in read_table(spark, folder, "quote_messages").collect():
        try:
            obj = json.loads(m["value"], parse_float=decimal.Decimal) if m["value"] is not None else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        want[(m["msg_partition"], m["msg_offset"], *[_strict(obj.get(c), types[c]) for c in COLUMNS])] += 1
    got = Counter((r.msg_partition, r.msg_offset, *[r[c] for c in COLUMNS]) for r in zones.topic_table(spark, folder).collect())
    assert got == want


def test_current_table_reads_by_descriptor(spark, tables):
    folder = tables("odd")
    want = {}
    for e in read_table(spark, folder, "state_entries").collect():
        if not e["redis_key"].startswith("quotesrc:stock:"):
            continue
        f = e["fields"] or {}

        def num(t, kind):
            if t is None:
                return None
            try:
                return int(t) if kind is int and t.lstrip("-").isdigit() else (float(t) if kind is float else None)
            except ValueError:
                return None

        want[e["redis_key"]] = (
            e["redis_key"][len("quotesrc:stock:"):], f.get("process_date"), f.get("empresa"), f.get("setor"),
            num(f.get("cotacao"), float), num(f.get("nro_acoes"), int), f.get("data_ult_cot"),
            num(f.get("indicadores_fundamentalistas_div_yield_perc"), float),
        )
    got = {r._key: tuple(r[c] for c in COLUMNS) for r in zones.current_table(spark, folder).collect()}
    assert got == want
