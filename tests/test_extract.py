"""Extraction of a made-up quote page, following the site's five-table layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa

from quotelake.contract import contract_from_json
from quotelake.operators import extract, treat
from quotelake.presets import stock

# A made-up page: five data tables, a blank label, a dash, a span-less label cell.
PAGE = """
<table class="w728 extra"><tr>
  <td><span>?</span><span>Papel</span></td><td><span>TEST3</span></td>
  <td><span>Cotação</span></td><td><span>1.234,56</span></td></tr><tr>
  <td><span>Empresa</span></td><td><span>Ação S.A.</span></td>
  <td><span>Data últ cot</span></td><td><span>09/10/2020</span></td></tr></table>
<table class="w728"><tr>
  <td><span>Últ balanço processado</span></td><td><span>30/06/2020</span></td>
  <td><span>Nro. Ações</span></td><td><span><font>13.044.500.000</font></span></td></tr></table>
<table class="w728"><tr><td>header</td></tr><tr>
  <td><span>Dia</span></td><td><span>-3,5%</span></td>
  <td><span>P/L</span></td><td><span>-</span></td></tr><tr>
  <td><span></span></td><td><span>9</span></td></tr></table>
<table class="w728"><tr><td>header</td></tr><tr>
  <td><span>Dív. Bruta</span></td><td><span>2.000</span></td>
  <td>no span</td><td><span>\n 3.000 </span></td></tr></table>
<table class="w728"><tr><td>header</td></tr><tr><td>header</td></tr><tr>
  <td><span>EBIT</span></td><td><span>4.800</span></td>
  <td><span>EBIT</span></td><td><span>-1.200</span></td></tr></table>
<table class="other"><tr><td><span>Ignored</span></td><td><span>1</span></td></tr></table>
"""


def _contract():
    fields = []
    for name in ["papel", "empresa", "cotacao", "data_ult_cot", "ult_balanco_processado", "nro_acoes",
                 "oscilacoes_dia_perc", "indicadores_fundamentalistas_pl", "balanco_patrimonial_div_bruta",
                 "ebit_ultimos_12_meses", "ebit_ultimos_3_meses", "process_date"]:
        kind = "string"
        if name in ("cotacao", "oscilacoes_dia_perc", "indicadores_fundamentalistas_pl"):
            kind = "decimal(10,2)"
        elif name in ("data_ult_cot", "ult_balanco_processado", "process_date"):
            kind = "timestamp"
        elif name in ("nro_acoes", "balanco_patrimonial_div_bruta", "ebit_ultimos_12_meses", "ebit_ultimos_3_meses"):
            kind = "long"
        fields.append(f'{{"name": "{name}", "type": "{kind}", "nullable": true, "metadata": {{}}}}')
    return contract_from_json("quotesrc", "stock", '{"type": "struct", "fields": [' + ", ".join(fields) + "]}")


def test_page_cells_positions():
    tables, cells = extract.page_cells(PAGE)
    assert tables == 5
    first = cells[0]
    assert (first["tbl"], first["row"], first["col"], first["spans"]) == (0, 0, 0, ["?", "Papel"])
    assert any(c["spans"] == ["13.044.500.000"] for c in cells)
    assert not any("Ignored" in c["spans"] for c in cells)


def test_cells_are_handed_on_a_few_pages_at_a_time():
    count = 3 * extract.PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_arrays([pa.array(range(count)), pa.array([0] * count), pa.array([PAGE] * count)], ["page_id", "fetched_us", "html"])
    parts = list(extract.parsed_batches(iter([batch])))
    assert max(part.num_rows for part in parts) == extract.PAGES_AT_ONCE
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(count))
    assert {part.column(2)[0].as_py() for part in parts} == {5}


def test_page_record_and_typing(spark):
    pages = spark.createDataFrame(
        [(1, PAGE, dt.datetime(2020, 10, 9, 12, 0, 0, 500000)), (2, "<p>not found</p>", dt.datetime(2020, 10, 9))],
        "page_id long, html string, fetched_at timestamp",
    )
    rows = extract.page_rows(extract.parse_pages(pages))
    fields = extract.assemble_records(extract.pair_cells(rows, stock.PAGE_LAYOUTS, markers=True))
    kept = fields.where(fields.field.isNull() | ~fields.field.isin(*stock.BLANK_LABEL_KEYS))
    records = extract.apply_template(kept, stock.TEMPLATE_FIELDS)
    rows = records.collect()
    assert [r["page_id"] for r in rows] == [1]
    record = rows[0]["record"]
    assert record["papel"] == "TEST3"
    assert record["empresa"] == "Acao SA"
    assert record["balanco_patrimonial_div_bruta"] == "3000"
    assert record["indicadores_fundamentalistas_pl"] == "-"
    assert rows[0]["process_date"] == dt.datetime(2020, 10, 9, 12)
    assert "9" not in record.values()
    typed = treat.treat_fields(records, _contract(), stock.STOCK_RULES).collect()[0]
    assert typed["cotacao"] == Decimal("1234.56")
    assert typed["data_ult_cot"] == dt.datetime(2020, 10, 9)
    assert typed["ult_balanco_processado"] == dt.datetime(2020, 6, 30)
    assert typed["nro_acoes"] == 13044500000
    assert typed["oscilacoes_dia_perc"] == Decimal("-3.50")
    assert typed["indicadores_fundamentalistas_pl"] is None
    assert typed["ebit_ultimos_12_meses"] == 4800
    assert typed["ebit_ultimos_3_meses"] == -1200


def test_data_tables_inside_others_or_after_unclosed_ones_are_their_own():
    cell = "<td><span>{}</span></td>"
    inner = f'<table class="w728"><tr>{cell.format("in")}</tr></table>'
    nested = f'<table class="w728"><tr>{cell.format("a")}<td>{inner}</td>{cell.format("b")}</tr></table>'
    unclosed = f'<table class="w728"><tr>{cell.format("a")}</tr><table class="w728"><tr>{cell.format("b")}</tr>'

    def read(html):
        tables, cells = extract.page_cells(html)
        return tables, [(c["tbl"], c["row"], c["col"], c["spans"]) for c in cells]

    assert read(nested) == (2, [(0, 0, 0, ["a"]), (0, 0, 1, []), (1, 0, 0, ["in"]), (0, 0, 2, ["b"])])
    assert read(unclosed) == (2, [(0, 0, 0, ["a"]), (1, 0, 0, ["b"])])
