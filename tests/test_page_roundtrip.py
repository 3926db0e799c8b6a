"""Raw rows rendered as quote pages and extracted again give back the same typed rows."""

from __future__ import annotations

import html
from decimal import Decimal

import pytest

from pyspark.sql.types import DecimalType, LongType, TimestampType

from quotelake.operators import extract, treat
from quotelake.plans.common import stock_contract
from quotelake.plans.history import raw_history
from quotelake.presets import stock

PERC = "_perc"


def _ptbr_number(value, decimals: int) -> str:
    sign = "-" if value < 0 else ""
    whole, _, frac = f"{abs(value):.{decimals}f}".partition(".")
    grouped = f"{int(whole):,}".replace(",", ".")
    return sign + grouped + ("," + frac if decimals else "")


def _render_value(value, dtype, percent: bool) -> str:
    if value is None:
        return "-"
    if isinstance(dtype, DecimalType):
        return _ptbr_number(Decimal(value), 2) + ("%" if percent else "")
    if isinstance(dtype, LongType):
        return _ptbr_number(int(value), 0)
    if isinstance(dtype, TimestampType):
        return value.strftime("%d/%m/%Y")
    return html.escape(value)


def _cell(text: str) -> str:
    return f"<td><span>?</span><span>{html.escape(text)}</span></td>"


def _value(text: str) -> str:
    return f"<td><span>\n {text} </span></td>"


def _table(pairs_by_row, header_rows: int) -> str:
    head = "<tr><td>header</td></tr>" * header_rows
    body = "".join("<tr>" + "".join(_cell(label) + _value(v) for label, v in row) + "</tr>" for row in pairs_by_row)
    return f'<table class="w728">{head}{body}</table>'


def render_page(row: dict, contract) -> str:
    """A made-up quote page holding one stored row, in the site's five-table layout."""
    plain, changes, ratios, balance, year, quarter = [], [], [], [], [], []
    for name in contract.names:
        if name == stock.VERSION:
            continue
        key = treat.scraped_name(name, stock.STOCK_RULES)
        text = _render_value(row[name], contract.type_of(name), key != name)
        if key.startswith("oscilacoes_"):
            changes.append((key[len("oscilacoes_"):].replace("_", " "), text))
        elif key.startswith("indicadores_fundamentalistas_"):
            ratios.append((key[len("indicadores_fundamentalistas_"):].replace("_", " "), text))
        elif key.startswith("balanco_patrimonial_"):
            balance.append((key[len("balanco_patrimonial_"):].replace("_", " "), text))
        elif key.endswith("_ultimos_12_meses"):
            year.append((key[: -len("_ultimos_12_meses")].replace("_", " "), text))
        elif key.endswith("_ultimos_3_meses"):
            quarter.append((key[: -len("_ultimos_3_meses")].replace("_", " "), text))
        else:
            plain.append((key.replace("_", " "), text))
    half = len(plain) // 2
    t0 = [plain[i : i + 2] for i in range(0, half, 2)]
    t1 = [plain[i : i + 2] for i in range(half, len(plain), 2)]
    # A ratio without a change beside it sits after a blank label, whose key is dropped.
    t2 = [[c, r] for c, r in zip(changes, ratios)] + [[("", "-"), r] for r in ratios[len(changes):]]
    t2 = [[c] for c in changes[len(ratios):]] + t2
    t3 = [balance[i : i + 2] for i in range(0, len(balance), 2)]
    t4 = [[y, q] for y, q in zip(year, quarter)]
    return _table(t0, 0) + _table(t1, 0) + _table(t2, 1) + _table(t3, 1) + _table(t4, 2)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_pages_round_trip_to_stored_rows(spark, tables, scale):
    folder = tables(scale)
    contract = stock_contract(spark, folder)
    rows = [
        r.asDict()
        for r in raw_history(spark, folder, contract).collect()
        if r[stock.VERSION] is not None and all(r[n] != "" for n in stock.TEXT_FIELDS)
    ]
    pages = spark.createDataFrame(
        [(i, render_page(r, contract), r[stock.VERSION]) for i, r in enumerate(rows)],
        "page_id long, html string, fetched_at timestamp",
    )
    cells = extract.page_rows(extract.parse_pages(pages))
    fields = extract.assemble_records(extract.pair_cells(cells, stock.PAGE_LAYOUTS, markers=True))
    records = extract.apply_template(extract.drop_blank_labels(fields), stock.TEMPLATE_FIELDS)
    typed = {r.page_id: r.asDict() for r in treat.treat_fields(records, contract, stock.STOCK_RULES).collect()}
    assert len(typed) == len(rows)
    for i, row in enumerate(rows):
        got = typed[i]
        for name in contract.names:
            assert got[name] == row[name], (i, name, got[name], row[name])
