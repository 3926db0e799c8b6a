"""Whole results of jobs that SQL can't state, worked out anew in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.types import TimestampType

from quotelake.plans import datasets, pages, streams, zones
from quotelake.plans.common import stock_contract
from quotelake.presets import stock
from quotelake.tables import read_table
from tests.brute import parse, route, to_type

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
STATE_PREFIX = "quotesrc:stock:"


def _newest_versions(rows) -> dict:
    """Each ticker's greatest version time; null only where it has no other."""
    newest = {}
    for row in rows:
        known, version = newest.get(row["papel"]), row["process_date"]
        newest[row["papel"]] = max((v for v in (known, version) if v is not None), default=None)
    return newest


@SCALES
def test_read_topic_passes_every_message(spark, tables, scale):
    folder = tables(scale)
    columns = ["msg_partition", "msg_offset", "msg_time", "value"]
    expected = Counter(map(tuple, read_table(spark, folder, "quote_messages").select(*columns).collect()))
    assert Counter(map(tuple, streams.read_topic(spark, folder).select(*columns).collect())) == expected


@SCALES
def test_dataset_run_adds_clean_files_to_the_history(spark, tables, tmp_path, scale):
    # later scrape runs stand in as the topic, as about half of their files are clean
    for path in Path(tables(scale)).glob("*.parquet"):
        if path.stem not in ("quote_messages", "topic_runs"):
            (tmp_path / path.name).symlink_to(path)
    (tmp_path / "quote_messages.parquet").symlink_to(Path(tables(scale), "topic_runs.parquet"))
    folder = str(tmp_path)
    contract = stock_contract(spark, folder)
    files = defaultdict(list)
    for m in read_table(spark, folder, "quote_messages").collect():
        files[m.landing_file].append(route(m.value, contract))
    landed = [typed for file in files.values() if all(reason is None for reason, _, _ in file) for _, _, typed in file]
    assert landed
    rows = [*read_table(spark, folder, "raw_quotes").collect(), *landed]
    newest = _newest_versions(rows)
    expected = Counter(tuple(r[c] for c in datasets.COLUMNS) for r in rows if r["process_date"] == newest[r["papel"]])
    assert Counter(map(tuple, datasets.run_dataset(spark, folder).select(*datasets.COLUMNS).collect())) == expected


@SCALES
def test_missing_tickers_are_those_without_a_message(spark, tables, scale):
    folder = tables(scale)
    sent = {(r.request_id, r.papel) for r in pages.scrape_to_topic(spark, folder).select("request_id", "papel").collect()}
    outcomes = pages.fetch_pages(spark, folder).select("request_id", "papel", "http_status").collect()
    expected = {
        (r.request_id, r.papel, "not_found" if r.http_status == 200 else "fetch_failed")
        for r in outcomes if (r.request_id, r.papel) not in sent
    }
    found = [tuple(r) for r in pages.missing_tickers(spark, folder).select("request_id", "papel", "reason").collect()]
    assert len(found) == len(expected) and set(found) == expected


@SCALES
def test_label_drift_counts_unknown_fields(spark, tables, scale):
    folder = tables(scale)
    carriers = defaultdict(list)
    for record in pages.extract_records(spark, folder).collect():
        for field in record.extras:
            carriers[field].append(record)
    expected = {
        field: (len(own), len({r.papel for r in own} - {None}), min(r.process_date for r in own), max(r.process_date for r in own))
        for field, own in carriers.items()
    }
    found = pages.label_drift_report(spark, folder).collect()
    assert {r.field: (r.pages, r.tickers, r.first_seen, r.last_seen) for r in found} == expected


@SCALES
def test_page_errors_are_those_of_the_single_steps(spark, tables, scale):
    folder = tables(scale)
    expected = defaultdict(set)
    for page in read_table(spark, folder, "fund_pages").filter("http_status = 200").collect():
        count = len(re.findall(r"<table[^>]*\bw728\b", page.html or ""))
        if count == 0 or count > 5:
            expected[page.page_id].add("extra_table" if count else "not_found")
    for job, value, error in [
        (pages.parse_dates, "ts", "bad_date"), (pages.parse_integers, "n", "bad_integer"), (pages.parse_decimals, "x", "bad_decimal")
    ]:
        for row in job(spark, folder).filter(f"text IS NOT NULL AND {value} IS NULL").collect():
            expected[row.page_id].add(error)
    for row in pages.extract_records(spark, folder).filter("papel IS NULL").collect():
        expected[row.page_id].add("missing_papel")
    found = {r.page_id: r.errors for r in pages.page_extraction_errors(spark, folder).collect()}
    assert found == {page: sorted(errors) for page, errors in expected.items()}


def _state_versions(spark, folder: str) -> dict:
    entries = read_table(spark, folder, "state_entries").collect()
    return {
        e.redis_key.removeprefix(STATE_PREFIX): to_type(e.fields.get("process_date"), TimestampType())
        for e in entries if e.redis_key.startswith(STATE_PREFIX)
    }


@SCALES
def test_state_and_table_are_compared_by_version(spark, tables, scale):
    folder = tables(scale)
    state, table = _state_versions(spark, folder), _newest_versions(read_table(spark, folder, "raw_quotes").collect())

    def status(papel: str) -> str:
        if papel not in table or papel not in state:
            return "processed_only" if papel in table else "state_only"
        ours, theirs = ((version is not None, version) for version in (state[papel], table[papel]))
        return "same_version" if ours == theirs else "state_newer" if ours > theirs else "processed_newer"

    found = zones.state_vs_processed_diff(spark, folder).collect()
    assert len(found) == len(state.keys() | table.keys())
    for r in found:
        assert (r.state_process_date, r.processed_process_date) == (state.get(r.papel), table.get(r.papel))
        assert r.status == status(r.papel)


@SCALES
def test_one_query_reads_all_zones(spark, tables, scale):
    folder = tables(scale)
    table = _newest_versions(read_table(spark, folder, "raw_quotes").collect())
    parsed = (parse(m.value) or {} for m in read_table(spark, folder, "quote_messages").collect())
    messages = Counter(m["papel"] for m in parsed if isinstance(m.get("papel"), str))
    found = zones.sql_over_zones(spark, folder).collect()
    assert {r.papel: (r.processed_version, r.topic_messages) for r in found} == {p: (v, messages.get(p)) for p, v in table.items()}
    state = zones.sql_over_zones(spark, folder, f"SELECT {stock.KEY} FROM current_state").collect()
    assert {r.papel for r in state} == set(_state_versions(spark, folder))
