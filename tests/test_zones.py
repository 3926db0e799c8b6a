"""Raw zone, processed table and ingest stream behaviour on the test tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from quotelake.operators import validate
from quotelake.plans import history, streams
from quotelake.plans.common import quote_messages, stock_contract
from quotelake.plans.zones import state_rows
from quotelake.presets import stock
from quotelake.session import run_dir
from quotelake.sources import raw
from quotelake.sources.state import StateStore
from quotelake.streaming.ingest import IngestJob, Zones
from quotelake.tables import read_table

COLUMNS = list(stock.REPORT_COLUMNS)


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_replayed_batch_adds_nothing(spark, tables):
    folder = tables("sf0.001")
    contract = stock_contract(spark, folder)
    root = run_dir(spark, "replay-test")
    batch = history.raw_history(spark, folder, contract)
    raw.append_raw(batch, root, "b1")
    raw.append_raw(batch, root, "b1")
    assert rows_of(raw.read_raw(spark, root, contract)) == rows_of(batch)


def test_publish_twice_holds_one_copy(spark, tables):
    folder = tables("sf0.001")
    once = rows_of(history.publish_table(spark, folder))
    assert once == rows_of(history.snapshot_processed(spark, folder))


def _newest(stored, added):
    both = added if stored is None else stored.unionByName(added)
    return both.groupBy("k").agg(F.max("v").alias("v"))


def test_state_update_rewrites_only_touched_buckets(spark):
    store = StateStore(run_dir(spark, "state-test"), "k", buckets=16)
    assert store.read(spark) is None
    store.update(spark.range(100).select(F.col("id").alias("k"), F.lit(0).alias("v")), _newest, "first")
    files = set(store.read(spark).inputFiles())
    change = spark.createDataFrame([(7, 5)], "k long, v int")
    for _ in range(2):  # the second time is a replay
        store.update(change, _newest, "second")
    touched = change.select(store.bucket()).first()[0]
    rows = store.read(spark)
    assert {r._bucket for r in rows.collect() if r._update == "second"} == {touched}
    assert all(f"_bucket={touched}/" in name for name in files ^ set(rows.inputFiles()))
    assert {r.k: r.v for r in rows.collect()} == {k: 5 if k == 7 else 0 for k in range(100)}


def test_raw_zone_keeps_empty_tickers_apart_from_null(spark, tables):
    contract = stock_contract(spark, tables("sf0.001"))
    root = run_dir(spark, "empty-ticker")
    rows = spark.createDataFrame([("",), (None,), ("ZQXA3",), ("ZQXA3",)], "papel string")
    rows = rows.select("papel", *[F.lit(None).cast(contract.type_of(n)).alias(n) for n in contract.names if n != "papel"])
    raw.append_raw(rows, f"{root}/zone", "b1")
    assert Counter(r.papel for r in raw.read_raw(spark, f"{root}/zone", contract).collect()) == {"": 1, None: 1, "ZQXA3": 2}
    for _ in range(2):
        compacted = raw.compact_raw(spark, f"{root}/zone", f"{root}/compacted", contract)
        assert Counter(r.papel for r in compacted.collect()) == {"": 1, None: 1, "ZQXA3": 1}


def test_record_stream_equals_static_routing(spark, tables):
    folder = tables("sf0.01")
    contract = stock_contract(spark, folder)
    streamed = rows_of(streams.ingest_stream_by_record(spark, folder))
    static = rows_of(validate.accepted_rows(quote_messages(spark, folder), contract))
    assert streamed == static


def test_batch_stream_keeps_clean_files_and_sends_the_others_back(spark, tables):
    folder = tables("sf0.001")
    contract = stock_contract(spark, folder)
    messages = read_table(spark, folder, "topic_runs")
    routed = validate.routed(messages, contract, keep=["landing_file", "value"]).collect()
    bad = {r.landing_file for r in routed if not r.accepted}
    landed = Counter(tuple(r[c] for c in COLUMNS) for r in routed if r.landing_file not in bad)
    sent = Counter(
        ("stockFallback", r.value, r.reason or validate.BATCH_REJECTED) for r in routed if r.landing_file in bad
    )
    assert landed and sent
    assert rows_of(streams.ingest(spark, folder, "batch", "clean-files", table="topic_runs").raw_history(spark)) == landed
    assert Counter(map(tuple, streams.stream_fallback_topic(spark, folder).collect())) == sent


def test_bucketed_state_equals_one_merge(spark, tables):
    folder = tables("sf0.001")
    contract = stock_contract(spark, folder)
    rows = {r.papel: r for r in streams.state_bucketed_upsert(spark, folder).collect()}
    newest = {r.papel: ((r.process_date or datetime.min), 0, r.cotacao) for r in state_rows(spark, folder, contract).collect()}
    accepted = validate.accepted_rows(read_table(spark, folder, "topic_runs"), contract).collect()
    for r in accepted:
        found = (r.process_date, 1, r.msg_time, r.msg_partition, r.msg_offset, r.cotacao)
        newest[r.papel] = max(newest.get(r.papel, (datetime.min, 0)), found)
    assert {k: r.cotacao for k, r in rows.items()} == {k: v[-1] for k, v in newest.items()}
    touched = {rows[r.papel].bucket for r in accepted}
    assert all(r.rewritten == (r.bucket in touched) for r in rows.values())


def test_stream_sinks_survive_a_replay(spark, tables):
    folder = tables("sf0.001")
    contract = stock_contract(spark, folder)
    root = run_dir(spark, "stream-replay")
    job = IngestJob(contract, Zones(f"{root}/zones"), streams.NAMESPACE, policy="record")
    routed = job.route(quote_messages(spark, folder))
    job.process_batch(routed, 0)
    job.process_batch(routed, 0)
    once = rows_of(job.raw_history(spark))
    assert once == rows_of(validate.accepted_rows(quote_messages(spark, folder), contract))
    dead = job.dead_letters(spark)
    assert dead.count() == routed.where(~F.col("accepted")).count()


def test_batches_appended_together_share_a_file_and_replace_themselves(spark):
    root = f"{run_dir(spark, 'together')}/raw"
    rows = [(key, batch, version) for key in ("A", "", None) for batch in ("b1", "b2", None) for version in (1, 2)]
    frame = spark.createDataFrame(rows, "papel string, batch string, version int")
    for part in (frame, frame, frame.filter("batch = 'b1' AND papel = 'A'")):
        raw.append_raw(part.coalesce(1), root, None)
    stored = spark.read.parquet(root)
    assert Counter((r.papel, r._row_batch, r.version) for r in stored.collect()) == Counter(rows)
    assert len(stored.inputFiles()) == 2  # one for A, one for keys without text


def test_ingest_types_only_what_it_lands(spark, tables):
    contract = stock_contract(spark, tables("sf0.001"))
    job = IngestJob(contract, Zones(f"{run_dir(spark, 'narrow')}/zones"), "quotesrc:stock")
    routed = job.route(spark.createDataFrame([("{}",)], "value string"))
    assert set(contract.names) & set(routed.columns) == {"papel", "process_date"}


def test_a_batch_is_one_directory_below_the_raw_zone(spark):
    root = f"{run_dir(spark, 'one-directory')}/raw"
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "papel string, version int")
    raw.append_raw(rows, root, "b1")
    assert [d.name for d in Path(root).iterdir() if d.is_dir()] == ["batch=b1"]
    assert sorted(d.name for d in Path(root, "batch=b1").iterdir()) == ["papel_dir=A", "papel_dir=B"]
