"""One run from ticker lists to the processed table, and transforms loaded from files."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quotelake.operators import validate
from quotelake.plans import datasets, history, scrape
from quotelake.plans.common import fund_pages, raw_quotes, stock_contract
from quotelake.presets import stock
from quotelake.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_holds_the_newest_of_history_and_scrape(spark, tables, scale):
    folder = tables(scale)
    contract, spec = stock_contract(spark, folder), datasets.load_spec(spark, folder, "stock-ingest")
    requests = read_table(spark, folder, "scrape_requests")
    table, job = datasets.refresh(
        spark, spec, contract, requests, lambda wanted: fund_pages(spark, folder), raw_quotes(spark, folder)
    )
    published = scrape.live_scrape(spark, folder).filter("topic = 'stock'")
    accepted = validate.routed(published, contract, keep=[]).filter("accepted").select(*stock.REPORT_COLUMNS).collect()
    before = history.raw_history(spark, folder).select(*stock.REPORT_COLUMNS).collect()
    versions = defaultdict(list)
    for row in [*before, *accepted]:
        if row.process_date is not None:
            versions[row.papel].append(row)
    newest = Counter()
    for rows in versions.values():
        last = max(row.process_date for row in rows)
        newest.update(tuple(row) for row in rows if row.process_date == last)
    dated = table.select(*stock.REPORT_COLUMNS).filter("process_date IS NOT NULL")
    assert accepted and Counter(map(tuple, dated.collect())) == newest

    letters = job.dead_letters(spark)
    rejected = letters.count() if letters is not None else 0
    landed = job.raw_history(spark).count()
    assert landed - len(before) + rejected == published.count()
    job.run(spark, f"{job.zones.root.removesuffix('/zones')}/topic/stock")
    assert job.raw_history(spark).count() == landed


def test_a_spec_may_name_a_script_in_a_folder(spark, tables, tmp_path):
    # a script made up for the test, under the name that a registered transform has too
    (tmp_path / "latest_by_sector.py").write_text(
        "def transform(rows, key, ties):\n    return rows.filter(rows[key].isNotNull()).limit(2 if ties == 'first' else 0)\n"
    )
    folder = tables("sf0.001")
    assert datasets.custom_transform(spark, folder, scripts=str(tmp_path)).count() == 2
    assert datasets.custom_transform(spark, folder).count() > 2
    with pytest.raises(ValueError, match="outside"):
        datasets.load_script(str(tmp_path), "../other.py")
