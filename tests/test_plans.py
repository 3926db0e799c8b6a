"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

import re

from quotelake.plans import history, pages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_its_single_shuffle(spark, tables):
    plan = plan_text(history.latest_per_key(spark, tables("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_raw_scan_prunes_columns(spark, tables):
    plan = plan_text(history.read_raw(spark, tables("sf0.001")))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert len(scanned.split(",")) == 8


def test_page_records_need_one_shuffle_and_one_parse(spark, tables):
    plan = plan_text(pages.extract_records(spark, tables("sf0.001")))
    assert plan.count("MapInArrow") == 1 and "MapInPandas" not in plan
    # besides the one that spreads the pages before the parse
    assert [part.count("Exchange hashpartitioning") for part in plan.split("MapInArrow")] == [1, 1]
    assert "ArrowEvalPython" not in plan
