"""Jobs over fetched pages: cells, label/value pairs, records, typing, messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.ptbr import (
    null_sentinel,
    null_sentinel_sql,
    parse_date,
    parse_date_sql,
    parse_decimal,
    parse_decimal_sql,
    parse_integer,
    parse_integer_sql,
)
from quotelake.functions import text as textfn
from quotelake.operators import extract, fetch, treat
from quotelake.plans.common import fund_pages, stock_contract
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import topic
from quotelake.tables import read_table


# Reference SQL (DuckDB, tables as views) for the jobs of this module.
PAGE_URLS_SQL = """
SELECT request_id, i::INT AS position, string_split(stocks, ',')[i + 1] AS item,
       replace(url_template, '{}', string_split(stocks, ',')[i + 1]) AS url
FROM scrape_requests, range(len(string_split(stocks, ','))) AS r(i)
"""

FETCH_PAGES_SQL = """
SELECT request_id, papel, url, attempts::INT AS attempts, http_status, fetched_at,
       coalesce(http_status = 200, false) AS ok, CASE WHEN http_status = 200 THEN html END AS html
FROM (SELECT *, count(*) OVER k AS attempts, row_number() OVER (k ORDER BY attempt DESC) AS last
      FROM fund_pages WINDOW k AS (PARTITION BY request_id, papel))
WHERE last = 1
"""

FETCH_FAILURE_REPORT_SQL = f"""
WITH o AS ({FETCH_PAGES_SQL})
SELECT papel, count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried, sum(attempts)::BIGINT AS attempts,
       first(http_status ORDER BY fetched_at DESC) AS last_status
FROM o GROUP BY papel
"""


@dataclass(frozen=True)
class PageModel:
    """The extraction of one set of pages, parsed once.

    The parse's rows are hash-partitioned by page_id and carry their page's
    fetch time and table count, so every job above them (cells, pairs,
    fields, records) is one linear pipeline over a single parse.
    """

    pages: DataFrame
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        return extract.page_rows(self.parsed).repartition("page_id")

    @property
    def cells(self) -> DataFrame:
        return extract.html_cells(self.parsed)

    def pairs(self, layouts=stock.PAGE_LAYOUTS) -> DataFrame:
        return extract.pair_cells(self.rows.where(F.col("tbl").isNotNull()), layouts)

    def _fields(self) -> DataFrame:
        return extract.assemble_records(extract.pair_cells(self.rows, stock.PAGE_LAYOUTS, markers=True))

    @property
    def fields(self) -> DataFrame:
        return self._fields().where(F.col("field").isNotNull()).select("page_id", "field", "value")

    @property
    def kept_fields(self) -> DataFrame:
        return extract.drop_blank_labels(self.fields)

    def kept_fields_with_markers(self) -> DataFrame:
        """Assembled fields without blank-label keys, with each page's marker row."""
        fields = self._fields()
        return fields.where(F.col("field").isNull() | ~F.col("field").isin(*stock.BLANK_LABEL_KEYS))

    def template(self, drop_blank: bool) -> DataFrame:
        fields = self.kept_fields_with_markers() if drop_blank else self._fields()
        return extract.apply_template(fields, stock.TEMPLATE_FIELDS, stock.VERSION)

    @property
    def records(self) -> DataFrame:
        out = self.template(drop_blank=True)
        return out.select(
            "page_id",
            F.try_element_at("record", F.lit(stock.KEY)).alias(stock.KEY),
            "record",
            "extras",
            stock.VERSION,
        )

    @property
    def page_info(self) -> DataFrame:
        return self.parsed.select("page_id", "tables")


def page_model(spark: SparkSession, tables_dir: str) -> PageModel:
    """The pages of the fetch log, parsed once, ready for every page job."""
    pages = fund_pages(spark, tables_dir)
    return PageModel(pages, extract.parse_pages(pages))


def html_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every data table: page, table, row and cell positions and span texts."""
    return page_model(spark, tables_dir).cells


def pair_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label/value pairs of the two headerless tables."""
    return page_model(spark, tables_dir).pairs(stock.HEADERLESS)


def pair_cells_column_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the price-change and ratio table, labels prefixed by column."""
    return page_model(spark, tables_dir).pairs((stock.COLUMN_PREFIX,))


def pair_cells_fixed_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the balance-sheet table, with a fixed label prefix."""
    return page_model(spark, tables_dir).pairs((stock.FIXED_PREFIX,))


def pair_cells_period_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the results table, labels suffixed by period."""
    return page_model(spark, tables_dir).pairs((stock.PERIOD_SUFFIX,))


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per page and field, the later duplicate label winning."""
    return page_model(spark, tables_dir).fields


def drop_blank_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page fields without the keys blank labels produce in tables 0 to 2."""
    return page_model(spark, tables_dir).kept_fields


def apply_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page record with all template keys, extras and its scrape time."""
    return page_model(spark, tables_dir).template(drop_blank=False)


def extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text record per page with a data table, ready for typing."""
    return page_model(spark, tables_dir).records


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct span text and its accent-folded, dot-free form."""
    texts = page_model(spark, tables_dir).cells.select(F.explode("spans").alias("text")).distinct()
    return texts.select("text", textfn.fold_accents("text").alias("folded"))


def normalize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct folded label text and the field name it becomes."""
    cells = page_model(spark, tables_dir).cells
    labels = cells.where((F.col("col") % 2 == 0) & (F.size("spans") > 0)).select(
        textfn.fold_accents(F.element_at("spans", -1)).alias("text")
    )
    return labels.distinct().select("text", textfn.normalize_label("text").alias("name"))


def clean_cell_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value-cell span text and its cleaned form."""
    cells = page_model(spark, tables_dir).cells
    texts = cells.where(F.col("col") % 2 == 1).select(F.explode("spans").alias("text")).distinct()
    return texts.select("text", textfn.clean_cell_text("text").alias("cleaned"))


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page fields with the site's dash for a missing value turned into null."""
    fields = page_model(spark, tables_dir).kept_fields
    return fields.select("page_id", "field", null_sentinel("value").alias("value"))


def _fields_of(records: DataFrame, maps: tuple[str, ...] = ("record", "extras")) -> DataFrame:
    parts = [records.select("page_id", F.explode(m).alias("field", "raw")) for m in maps]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.select("page_id", "field", null_sentinel("raw").alias("text"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day/month/year text of the two date fields as midnight timestamps."""
    records = page_model(spark, tables_dir).records
    rows = [
        records.select("page_id", F.lit(name).alias("field"), null_sentinel(F.col("record")[name]).alias("text"))
        for name in stock.DATE_FIELDS
    ]
    return rows[0].unionByName(rows[1]).select("*", parse_date("text").alias("ts"))


def _starts_with_any(c: Column, prefixes: tuple[str, ...]) -> Column:
    test = F.lit(False)
    for prefix in prefixes:
        test = test | c.startswith(prefix)
    return test


def parse_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pt-BR integer text of every integer-prefixed field as a long."""
    fields = _fields_of(page_model(spark, tables_dir).records)
    chosen = fields.where(_starts_with_any(F.col("field"), stock.INTEGER_PREFIXES))
    return chosen.select("*", parse_integer("text").alias("n"))


def parse_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pt-BR decimal and percent text of every decimal-prefixed field as decimal(10,2)."""
    fields = _fields_of(page_model(spark, tables_dir).records)
    chosen = fields.where(_starts_with_any(F.col("field"), stock.DECIMAL_PREFIXES))
    return chosen.select("*", parse_decimal("text").alias("x"))


def rename_percent_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record key and the field name it gets: percent fields gain _perc."""
    records = page_model(spark, tables_dir).records
    keys = records.select("page_id", F.explode(F.map_keys("record")).alias("key"))
    percent = F.array(*[F.lit(n) for n in stock.STOCK_RULES.percent_fields])
    field = F.when(F.array_contains(percent, F.col("key")), F.concat("key", F.lit(treat.PERC))).otherwise(F.col("key"))
    return keys.select("page_id", "key", field.alias("field"))


def typed_records(spark: SparkSession, tables_dir: str, model: PageModel | None = None) -> DataFrame:
    """Every page record typed into all contract columns, extras kept beside."""
    contract = stock_contract(spark, tables_dir)
    model = model or page_model(spark, tables_dir)
    return treat.treat_fields(model.records, contract, stock.STOCK_RULES, keep=["page_id", "extras"])


def treat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page record typed into the contract's columns by the pt-BR rules."""
    return typed_records(spark, tables_dir).select("page_id", *stock.REPORT_COLUMNS)


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every request's ticker list with its URL."""
    use_utc(spark)
    return fetch.page_urls(read_table(spark, tables_dir, "scrape_requests"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per requested ticker, without the page's text."""
    return fetch.resolve_fetches(fund_pages(spark, tables_dir).drop("html"), carry=["page_id"])


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per requested ticker from the fetch log."""
    return fetch.resolve_fetches(fund_pages(spark, tables_dir))


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested ticker: outcomes, failures, retries, attempts and last status."""
    outcomes = _outcomes(spark, tables_dir)
    return outcomes.groupBy("papel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.max_by("http_status", "fetched_at").alias("last_status"),
    )


def scraped_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed JSON message per successful fetch whose page has a data table.

    ``papel`` is the ticker as requested; the message carries the page's own
    typed record.
    """
    contract = stock_contract(spark, tables_dir)
    model = page_model(spark, tables_dir)
    typed = treat.treat_fields(model.records, contract, stock.STOCK_RULES, keep=["page_id", "extras"])
    outcomes = (
        _outcomes(spark, tables_dir)
        .where("ok")
        .select("request_id", F.col("papel").alias("_requested"), "page_id")
    )
    joined = outcomes.join(typed, "page_id")
    value = topic.render_messages(joined, contract, extras="extras")
    return joined.select("request_id", F.col("_requested").alias("papel"), value.alias("value"))


def scrape_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages to typed JSON stock messages, published to a topic folder."""
    messages = scraped_messages(spark, tables_dir)
    folder = f"{run_dir(spark, 'scraped-topic')}/{stock.TOPIC}"
    topic.write_messages(messages, folder)
    return topic.read_messages(spark, folder).select("request_id", "papel", "value")


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested tickers that gave no topic message, and why."""
    outcomes = _outcomes(spark, tables_dir)
    model = page_model(spark, tables_dir)
    found = model.page_info.where(F.col("tables") > 0).select("page_id")
    sent = outcomes.where("ok").join(found, "page_id", "left_semi").select("request_id", "papel")
    missing = outcomes.join(sent, ["request_id", "papel"], "left_anti")
    reason = F.when(~F.col("ok"), F.lit("fetch_failed")).otherwise(F.lit("not_found"))
    return missing.select("request_id", "papel", reason.alias("reason"))


def _any_field(prefixes: tuple[str, ...], bad) -> str:
    """SQL: some page field whose name starts with a prefix has text failing ``bad``."""
    starts = " OR ".join(f"startswith(e.key, '{p}')" for p in prefixes)
    text = null_sentinel_sql("e.value")
    return f"exists(map_entries(`_fields`), e -> ({starts}) AND {text} IS NOT NULL AND {bad(text)} IS NULL)"


def page_extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages that extract badly, with every problem found.

    Errors come from the one-pass per-page field map (which carries the
    page's data-table count), so the pages are parsed once.
    """
    model = page_model(spark, tables_dir)
    fields = model.kept_fields_with_markers()
    per_page = fields.groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value")))).alias(
            "_fields"
        ),
        F.max("tables").alias("tables"),
    )
    dates = " OR ".join(
        f"({null_sentinel_sql(f'try_element_at(`_fields`, {chr(39)}{n}{chr(39)})')} IS NOT NULL AND "
        f"{parse_date_sql(null_sentinel_sql(f'try_element_at(`_fields`, {chr(39)}{n}{chr(39)})'))} IS NULL)"
        for n in stock.DATE_FIELDS
    )
    checks = [
        ("not_found", "tables = 0"),
        ("extra_table", "tables > 5"),
        ("bad_date", f"tables > 0 AND ({dates})"),
        ("bad_integer", f"tables > 0 AND {_any_field(stock.INTEGER_PREFIXES, parse_integer_sql)}"),
        ("bad_decimal", f"tables > 0 AND {_any_field(stock.DECIMAL_PREFIXES, parse_decimal_sql)}"),
        ("missing_papel", f"tables > 0 AND try_element_at(`_fields`, '{stock.KEY}') IS NULL"),
    ]
    flags = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in checks)
    errors = per_page.select("page_id", F.expr(f"array_sort(array_compact(array({flags})))").alias("errors"))
    pages = model.pages.where(F.col("http_status") == 200).select("page_id", "request_id", "papel")
    # a page without text was never parsed, so it has no data table either
    found = F.coalesce("errors", F.array(F.lit("not_found")))
    reported = pages.join(errors, "page_id", "left").withColumn("errors", found).where(F.size("errors") > 0)
    return reported.select("page_id", "request_id", "papel", "errors")


def label_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted field names the template does not know, with spread and time range."""
    records = page_model(spark, tables_dir).records
    extras = records.select("page_id", stock.KEY, stock.VERSION, F.explode(F.map_keys("extras")).alias("field"))
    return extras.groupBy("field").agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct(stock.KEY).alias("tickers"),
        F.min(stock.VERSION).alias("first_seen"),
        F.max(stock.VERSION).alias("last_seen"),
    )


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape request: how much of its ticker list became topic messages.

    ``items`` counts list items as written (empty ones included) and
    ``tickers`` the distinct non-empty trimmed codes; ``fetched`` counts the
    request's fetch outcomes, ``ok`` the successful ones and ``messages`` the
    outcomes whose page held a data table (one message each).
    """
    use_utc(spark)
    requests = read_table(spark, tables_dir, "scrape_requests")
    items = fetch.page_urls(requests).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.when(F.trim("item") != "", F.trim("item"))).alias("tickers"),
    )
    model = page_model(spark, tables_dir)
    with_table = model.page_info.where(F.col("tables") > 0).select("page_id", F.lit(True).alias("_table"))
    outcomes = _outcomes(spark, tables_dir).join(with_table, "page_id", "left")
    per_request = outcomes.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if("ok").alias("ok"),
        F.count_if(F.col("ok") & F.col("_table").isNotNull()).alias("messages"),
    )
    return (
        requests.select("request_id", "requested_at", "spec_name")
        .join(items, "request_id", "left")
        .join(per_request, "request_id", "left")
        .select(
            "request_id", "requested_at", "spec_name",
            F.coalesce("items", F.lit(0)).alias("items"),
            F.coalesce("tickers", F.lit(0)).alias("tickers"),
            F.coalesce("fetched", F.lit(0)).alias("fetched"),
            F.coalesce("ok", F.lit(0)).alias("ok"),
            F.coalesce("messages", F.lit(0)).alias("messages"),
        )
    )
