"""Dead letters that a wider contract accepts are landed once, and only those."""

from __future__ import annotations

from collections import Counter

import pytest

from quotelake.operators import validate
from quotelake.plans import streams
from quotelake.streaming.reprocess import raw_history_by_pass, reprocess
from quotelake.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reprocessing_equals_the_wider_contract_from_the_start(spark, tables, scale):
    job = streams.ingest(spark, tables(scale), "batch", "reprocess-test", table="topic_runs")
    wider = job.contract.with_field(*streams.NEW_FIELD)
    first = job.raw_history(spark).count()
    letters = {(r.msg_partition, r.msg_offset): r.value for r in job.dead_letters(spark).collect()}

    messages = read_table(spark, tables(scale), "topic_runs")
    judged = validate.routed(messages, wider)
    expected = Counter(tuple(r) for r in judged.filter("accepted").select(*wider.names).collect())
    rejected = Counter((r.msg_partition, r.msg_offset, r.reason) for r in judged.filter("NOT accepted").collect())
    newest = {r.papel: r.v for r in judged.filter("accepted").groupBy("papel").agg({"process_date": "max"}).toDF("papel", "v").collect()}

    for _ in range(2):  # the second run finds nothing more
        job = reprocess(spark, job, wider)
        landed = raw_history_by_pass(spark, job)
        assert Counter(tuple(r) for r in landed.drop("recovered").collect()) == expected
        assert landed.filter("NOT recovered").count() == first and landed.filter("recovered").count() > 0
        rest = job.dead_letters(spark).collect()
        assert Counter((r.msg_partition, r.msg_offset, r.reason) for r in rest) == rejected
        assert all(r.value == letters[r.msg_partition, r.msg_offset] for r in rest)
        assert {r.papel: r.process_date for r in job.current_state(spark).collect()} == newest
