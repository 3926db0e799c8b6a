"""Label/value extraction from quote pages, as a job over a table of pages.

Only the HTML parse runs in Python (``mapInArrow`` over the standard
library's parser, a few pages at a time). Pairing labels with
values, prefixes, deduplication and the record template are DataFrame
operations: windows over one page table, a partial aggregate per page and
field, and map functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import clean_text, fold_text, normalize_label
from quotelake.presets.stock import BLANK_LABEL_KEYS, DATA_TABLE_CLASS, TableLayout

CELL_TYPE = "struct<tbl:int,row:int,col:int,spans:array<string>,label:string,value:string>"
CELLS_SCHEMA = f"page_id long, fetched_us long, tables int, cells array<{CELL_TYPE}>"
_ARROW_CELL = pa.struct(
    [("tbl", pa.int32()), ("row", pa.int32()), ("col", pa.int32()), ("spans", pa.list_(pa.string())), ("label", pa.string()), ("value", pa.string())]
)
#: Pages whose cells a worker builds before it hands them on; parsed cells take many times their page's size.
PAGES_AT_ONCE = 32


@dataclass
class _OpenTable:
    """A data table being read: its number and the current row, cell and spans."""

    number: int
    row: int = -1
    col: int = -1
    cell: dict | None = None
    spans: list[int] = field(default_factory=list)


class _CellParser(HTMLParser):
    """Collects the cells of data tables: table, row and cell positions and span texts.

    Cells belong to the innermost open data table, also where one lies inside
    another or follows one that was never closed.
    """

    def __init__(self, table_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.cells: list[dict] = []
        self.tables = 0
        self._open: list[_OpenTable | None] = []  # None: a table without data

    def _current(self) -> _OpenTable | None:
        return next((t for t in reversed(self._open) if t), None)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            is_data = self.table_class in (dict(attrs).get("class") or "").split()
            self._open.append(_OpenTable(self.tables) if is_data else None)
            self.tables += is_data
            return
        table = self._current()
        if table is None:
            return
        if tag == "tr":
            table.row, table.col, table.cell, table.spans = table.row + 1, -1, None, []
        elif tag == "td":
            table.col += 1
            table.cell = {"tbl": table.number, "row": max(table.row, 0), "col": table.col, "spans": []}
            table.spans = []
            self.cells.append(table.cell)
        elif tag == "span" and table.cell is not None:
            table.cell["spans"].append("")
            table.spans.append(len(table.cell["spans"]) - 1)

    def handle_endtag(self, tag):
        if tag == "table":
            if self._open:
                self._open.pop()
            return
        table = self._current()
        if table is None:
            return
        if tag == "td":
            table.cell, table.spans = None, []
        elif tag == "span" and table.spans:
            table.spans.pop()

    def handle_data(self, data):
        table = self._current()
        if table is not None and table.cell is not None:
            for i in table.spans:
                table.cell["spans"][i] += data


def page_cells(html: str | None, table_class: str = DATA_TABLE_CLASS) -> tuple[int, list[dict]]:
    """Parse one page: the number of data tables and their cells in document order.

    Each cell also carries its folded label text (the last span) and its
    folded value text (the last span that is non-empty once cleaned), the
    two texts pairing needs, so no later step calls back into Python.
    """
    if html is None:
        return 0, []
    parser = _CellParser(table_class)
    parser.feed(html)
    parser.close()
    for cell in parser.cells:
        spans = cell["spans"]
        cell["label"] = fold_text(spans[-1]) if spans else None
        cleaned = [c for c in (clean_text(t) for t in spans) if c is not None]
        cell["value"] = fold_text(cleaned[-1]) if cleaned else None
    return parser.tables, parser.cells


def parsed_batches(batches: Iterator[pa.RecordBatch], table_class: str = DATA_TABLE_CLASS) -> Iterator[pa.RecordBatch]:
    """Pages (id, time, html) with their tables and cells, handed on ``PAGES_AT_ONCE`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            ids, times, texts = batch.slice(start, PAGES_AT_ONCE).columns
            found = [page_cells(html.as_py(), table_class) for html in texts]
            tables = pa.array([count for count, _ in found], pa.int32())
            cells = pa.array([cells for _, cells in found], pa.list_(_ARROW_CELL))
            yield pa.RecordBatch.from_arrays([ids, times, tables, cells], ["page_id", "fetched_us", "tables", "cells"])


def parse_pages(pages: DataFrame, table_class: str = DATA_TABLE_CLASS) -> DataFrame:
    """One row per page with html: fetch time, data-table count and nested cells.

    The fetch time travels as microseconds so the page needs no join back
    to its metadata after the parse. Pages are spread over the cluster first, as
    a small compressed file holds many of them.
    """
    source = pages.where(F.col("html").isNotNull()).select(
        "page_id", F.unix_micros("fetched_at").alias("fetched_us"), "html"
    )
    return source.repartition("page_id").mapInArrow(lambda batches: parsed_batches(batches, table_class), CELLS_SCHEMA)


def page_rows(parsed_pages: DataFrame) -> DataFrame:
    """One row per cell plus one marker row per page (its cell columns null).

    Page-level columns ride on every row, so records can be assembled in one
    pass from the parse, without joining back to the pages.
    """
    marker = F.array(F.lit(None).cast(CELL_TYPE))
    return parsed_pages.select(
        "page_id", "fetched_us", "tables", F.inline_outer(F.concat("cells", marker))
    )


def html_cells(parsed_pages: DataFrame) -> DataFrame:
    """One row per data-table cell: page_id, tbl, row, col and span texts."""
    return parsed_pages.select("page_id", F.inline("cells")).select("page_id", "tbl", "row", "col", "spans")


def _by_table(layouts: tuple[TableLayout, ...], value) -> Column:
    """A column choosing, per row, ``value(layout)`` of the row's table."""
    out = None
    for layout in layouts:
        test = F.col("tbl") == layout.tbl
        out = F.when(test, value(layout)) if out is None else out.when(test, value(layout))
    return out


def _affixed(layouts: tuple[TableLayout, ...], raw: Column) -> Column:
    first = F.col("col") == 0

    def prefix(layout: TableLayout) -> Column:
        return F.when(first, F.lit(layout.prefix_first)).otherwise(F.lit(layout.prefix_other))

    def suffix(layout: TableLayout) -> Column:
        return F.when(first, F.lit(layout.suffix_first)).otherwise(F.lit(layout.suffix_other))

    return F.concat(_by_table(layouts, prefix), raw, _by_table(layouts, suffix))


def pair_cells(
    cells: DataFrame, layouts: tuple[TableLayout, ...] | TableLayout, markers: bool = False
) -> DataFrame:
    """Pair label and value cells of page tables into field names and values.

    Each layout names a table position, the header rows it skips and the
    label affixes. Even cells are labels: the last span, with the affix,
    folded and normalised; a label cell without spans keeps the table's
    previous label. Odd cells are values: the last span that is non-empty
    once cleaned, then folded; a value cell without one gives no pair, and
    so does a value before any label. The folded texts come with the cells
    (see :func:`page_cells`); affixes are plain ASCII without dots, so
    folding the affixed label equals affixing the folded one. All layouts
    are paired in one pass over the cells, with no shuffle beyond the
    cells' own partitioning by page; tables without a layout are not read. With ``markers``
    the page marker rows of :func:`page_rows` pass through with a null field,
    and every page-level column is kept.
    """
    layouts = (layouts,) if isinstance(layouts, TableLayout) else tuple(layouts)
    first_row = _by_table(layouts, lambda layout: F.lit(layout.first_row))
    in_layout = F.col("tbl").isin(*[layout.tbl for layout in layouts]) & (F.col("row") >= first_row)
    is_marker = F.col("tbl").isNull()
    rows = cells.where(in_layout | is_marker) if markers else cells.where(in_layout)
    page_cols = [c for c in ("fetched_us", "tables") if markers and c in cells.columns]
    is_label = F.col("col") % 2 == 0
    named = rows.select(
        "page_id",
        *page_cols,
        "tbl",
        "row",
        "col",
        is_marker.alias("_is_marker"),
        is_label.alias("_is_label"),
        F.when(is_label, normalize_label(_affixed(layouts, F.col("label")))).alias("_label"),
        F.when(~is_label, F.col("value")).alias("_value"),
    )
    window = Window.partitionBy("page_id", "tbl").orderBy("row", "col").rowsBetween(Window.unboundedPreceding, 0)
    current = named.withColumn("field", F.last("_label", ignorenulls=True).over(window))
    is_pair = ~F.col("_is_label") & F.col("_value").isNotNull() & F.col("field").isNotNull()
    keep = (is_pair | F.col("_is_marker")) if markers else is_pair
    return current.where(keep).select(
        "page_id", *page_cols, "tbl", "row", "col", F.when(is_pair, F.col("field")).alias("field"),
        F.col("_value").alias("value")
    )


def assemble_records(pairs: DataFrame) -> DataFrame:
    """One value per (page, field): the pair latest in (tbl, row, col) order.

    A partial aggregate, so repeated labels collapse before the shuffle.
    Page-level columns (and marker rows, with a null field) pass through.
    """
    page_cols = [F.first(c).alias(c) for c in ("fetched_us", "tables") if c in pairs.columns]
    return pairs.groupBy("page_id", "field").agg(
        F.max_by("value", F.struct("tbl", "row", "col")).alias("value"), *page_cols
    )


def drop_blank_labels(fields: DataFrame, blank_keys: tuple[str, ...] = BLANK_LABEL_KEYS) -> DataFrame:
    """Drop keys produced by blank labels in the headerless and price-change tables."""
    return fields.where(~F.col("field").isin(*blank_keys))


def apply_template(
    fields: DataFrame,
    template: tuple[str, ...],
    version: str = "process_date",
) -> DataFrame:
    """One record per page with a data table: every template key plus extras.

    ``fields`` is (page_id, field, value, fetched_us, tables) with one marker
    row per page (null field). ``record`` maps each template name except
    ``version`` to its value or null; ``extras`` holds the page's other
    fields; the version is the fetch time truncated to the second.
    """
    names = [n for n in template if n != version]
    entry = F.when(F.col("field").isNotNull(), F.struct("field", "value"))
    per_page = fields.groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_fields"),
        F.max("tables").alias("tables"),
        F.max("fetched_us").alias("fetched_us"),
    )
    known = F.array(*[F.lit(n) for n in names])
    page_fields = F.col("_fields")
    record = F.map_from_arrays(known, F.transform(known, lambda n: F.try_element_at(page_fields, n)))
    extras = F.map_filter(page_fields, lambda k, v: ~F.array_contains(known, k))
    return per_page.where(F.col("tables") > 0).select(
        "page_id",
        record.alias("record"),
        extras.alias("extras"),
        F.date_trunc("second", F.timestamp_micros("fetched_us")).alias(version),
    )
