"""Jobs over the raw history: scans, snapshots, the processed table and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.operators.latest import latest_per_key as keep_latest
from quotelake.plans.common import raw_quotes, stock_contract
from quotelake.presets import stock
from quotelake.session import run_dir, shared_root, use_utc
from quotelake.sources import catalog, raw

COLUMNS = list(stock.REPORT_COLUMNS)

# Reference SQL (DuckDB, tables as views) for the jobs of this module.
_REPORT = ", ".join(stock.REPORT_COLUMNS)

RAW_COLUMNS_SQL = f"SELECT {_REPORT} FROM raw_quotes"

DISTINCT_RAW_SQL = f"SELECT {_REPORT} FROM (SELECT DISTINCT * FROM raw_quotes)"

LATEST_PER_KEY_SQL = f"""
SELECT {_REPORT} FROM raw_quotes
QUALIFY rank() OVER (PARTITION BY papel ORDER BY process_date DESC NULLS LAST) = 1
"""

SECTOR_SUMMARY_SQL = f"""
WITH s AS ({LATEST_PER_KEY_SQL.replace(_REPORT, '*')})
SELECT setor, count(*) AS rows, count(DISTINCT papel) AS tickers,
       avg(indicadores_fundamentalistas_pl)::DOUBLE AS avg_pl,
       avg(indicadores_fundamentalistas_div_yield_perc)::DOUBLE AS avg_div_yield_perc,
       sum(valor_de_mercado)::BIGINT AS market_value
FROM s GROUP BY setor
"""

TOP_DIVIDEND_YIELD_SQL = f"""
WITH s AS ({LATEST_PER_KEY_SQL}),
     t AS (SELECT papel, max(indicadores_fundamentalistas_div_yield_perc) AS v FROM s
           WHERE indicadores_fundamentalistas_div_yield_perc IS NOT NULL GROUP BY papel)
SELECT (row_number() OVER (ORDER BY v DESC, papel))::INT AS rank, papel, v AS div_yield_perc
FROM t ORDER BY v DESC, papel LIMIT 10
"""

TICKER_VERSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_quotes),
     v AS (SELECT papel, process_date, count(*) AS n FROM d GROUP BY papel, process_date),
     t AS (SELECT papel, count(*) AS rows, min(process_date) AS first_version,
                  max(process_date) AS last_version FROM raw_quotes GROUP BY papel),
     x AS (SELECT papel, sum(n)::BIGINT AS distinct_rows, count(process_date) AS versions,
                  count(*) FILTER (WHERE process_date IS NOT NULL AND n >= 2) AS tied_versions
           FROM v GROUP BY papel)
SELECT t.papel, rows, distinct_rows, versions, tied_versions, first_version, last_version
FROM t JOIN x ON t.papel = x.papel
"""

PRICE_CHANGE_SERIES_SQL = """
WITH v AS (SELECT papel, process_date, max(cotacao) AS cotacao FROM raw_quotes
           WHERE papel IS NOT NULL AND process_date IS NOT NULL AND cotacao IS NOT NULL
           GROUP BY papel, process_date),
     l AS (SELECT *, lag(process_date) OVER w AS prev_process_date, lag(cotacao) OVER w AS prev_cotacao
           FROM v WINDOW w AS (PARTITION BY papel ORDER BY process_date))
SELECT papel, process_date, cotacao, prev_process_date, prev_cotacao,
       (cotacao - prev_cotacao)::DECIMAL(11,2) AS change,
       CASE WHEN prev_cotacao <> 0 THEN 100.0 * (cotacao - prev_cotacao)::DOUBLE / prev_cotacao::DOUBLE END AS change_pct
FROM l
"""

DAILY_CLOSE_SQL = """
WITH r AS (SELECT papel, process_date, cotacao, (process_date AT TIME ZONE 'UTC')::DATE AS day
           FROM raw_quotes
           WHERE papel IS NOT NULL AND process_date IS NOT NULL AND cotacao IS NOT NULL),
     m AS (SELECT papel, day, max(process_date) AS last_version FROM r GROUP BY papel, day)
SELECT r.papel, r.day, max(cotacao) FILTER (WHERE r.process_date = m.last_version) AS close,
       min(cotacao) AS low, max(cotacao) AS high, count(DISTINCT r.process_date) AS versions
FROM r JOIN m ON r.papel = m.papel AND r.day = m.day
GROUP BY r.papel, r.day
"""


MONTHLY_PANEL_SQL = """
WITH r AS (SELECT *, date_trunc('month', process_date AT TIME ZONE 'UTC')::DATE AS month
           FROM raw_quotes WHERE process_date IS NOT NULL),
     v AS (SELECT papel, month, process_date, max(cotacao) AS cotacao, max(valor_de_mercado) AS valor_de_mercado,
                  max(indicadores_fundamentalistas_pl) AS indicadores_fundamentalistas_pl
           FROM r GROUP BY ALL),
     m AS (SELECT papel, unnest(generate_series(min(month), (SELECT max(month) FROM r), INTERVAL 1 MONTH))::DATE AS month
           FROM r GROUP BY papel),
     p AS (SELECT m.papel, m.month, v.process_date, v.cotacao, v.valor_de_mercado, v.indicadores_fundamentalistas_pl,
                  (SELECT count(*) FROM v w WHERE w.papel = m.papel AND w.month = m.month) AS versions
           FROM m JOIN v ON v.papel = m.papel AND v.process_date =
                (SELECT max(process_date) FROM v w WHERE w.papel = m.papel AND w.month <= m.month))
SELECT *, 100 * (cotacao::DOUBLE - (lag(cotacao) OVER k)::DOUBLE) / nullif(lag(cotacao) OVER k, 0)::DOUBLE AS return_pct
FROM p WINDOW k AS (PARTITION BY papel ORDER BY month)
"""


def raw_quotes_path(tables_dir: str) -> str:
    """Where the existing raw history lies among the input tables."""
    return f"{tables_dir.rstrip('/')}/raw_quotes.parquet"


def warehouse(spark: SparkSession) -> str:
    """The processed zone's database folder, below the shared folder."""
    return f"{shared_root(spark)}/warehouse/{stock.SOURCE}.db"


def raw_history(spark: SparkSession, tables_dir: str, contract: Contract | None = None) -> DataFrame:
    """The raw history with the stock contract's names and types."""
    use_utc(spark)
    contract = contract or stock_contract(spark, tables_dir)
    return raw.read_raw(spark, raw_quotes_path(tables_dir), contract)


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the whole raw history with the contract's names and types."""
    return raw_history(spark, tables_dir).select(*COLUMNS)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row at its ticker's greatest process_date; ties all survive."""
    return keep_latest(raw_quotes(spark, tables_dir), stock.KEY, stock.VERSION).select(*COLUMNS)


def latest_per_key_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one whole row per ticker at its greatest process_date."""
    return keep_latest(raw_quotes(spark, tables_dir), stock.KEY, stock.VERSION, ties="first").select(*COLUMNS)


def snapshot(history: DataFrame, key: str = stock.KEY, ties: str = "all") -> DataFrame:
    """The default raw-to-processed transform: the latest version of each key."""
    return keep_latest(history, key, stock.VERSION, ties=ties)


def publish_snapshot(spark: SparkSession, rows: DataFrame) -> None:
    """Replace the processed table with ``rows``."""
    catalog.publish_table(rows, stock.SOURCE, stock.DATASET, warehouse(spark))


def processed(spark: SparkSession) -> DataFrame:
    """The processed table read back by name, compact columns selected by name."""
    return catalog.read_table_by_name(spark, stock.SOURCE, stock.DATASET, COLUMNS)


def snapshot_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild quotesrc.stock from the whole raw history and read it back."""
    publish_snapshot(spark, snapshot(raw_history(spark, tables_dir)))
    return processed(spark)


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshot twice; the table holds exactly one copy of it."""
    rows = snapshot(raw_history(spark, tables_dir))
    publish_snapshot(spark, rows)
    publish_snapshot(spark, rows)
    return processed(spark)


def processed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the published processed table by name, columns matched by name.

    The snapshot is written with its columns in reverse order, so the read
    shows that columns are matched by name and not by file position.
    """
    rows = snapshot(raw_history(spark, tables_dir))
    publish_snapshot(spark, rows.select(*reversed(rows.columns)))
    return processed(spark)


def month_batches(history: DataFrame) -> DataFrame:
    """Tag rows with a batch id: the UTC calendar month of process_date."""
    return history.withColumn(
        raw.BATCH, F.coalesce(F.date_format(stock.VERSION, "yyyy-MM"), F.lit("no-version"))
    )


def append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append monthly batches to an empty raw zone, replay them all, read back."""
    contract = stock_contract(spark, tables_dir)
    root = f"{run_dir(spark, 'raw-zone')}/{stock.SOURCE}/{stock.DATASET}"
    batches = month_batches(raw_history(spark, tables_dir, contract))
    for _ in range(2):
        raw.append_raw(batches, root, None)
    return raw.read_raw(spark, root, contract).select(*COLUMNS)


def compact_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the history into few files per ticker, without replayed repeats."""
    contract = stock_contract(spark, tables_dir)
    target = f"{run_dir(spark, 'raw-compacted')}/{stock.SOURCE}/{stock.DATASET}"
    return raw.compact_raw(spark, raw_quotes_path(tables_dir), target, contract).select(*COLUMNS)


def _snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot(raw_history(spark, tables_dir))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fundamentals per sector: rows, tickers, mean P/L and yield, market value."""
    rows = _snapshot_rows(spark, tables_dir)
    return rows.groupBy("setor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(stock.KEY).alias("tickers"),
        F.avg(F.col("indicadores_fundamentalistas_pl").cast("double")).alias("avg_pl"),
        F.avg(F.col("indicadores_fundamentalistas_div_yield_perc").cast("double")).alias("avg_div_yield_perc"),
        F.sum("valor_de_mercado").cast("bigint").alias("market_value"),
    )


def top_dividend_yield(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` tickers by dividend yield in the latest snapshot."""
    rows = _snapshot_rows(spark, tables_dir)
    per_ticker = (
        rows.where(F.col("indicadores_fundamentalistas_div_yield_perc").isNotNull())
        .groupBy(stock.KEY)
        .agg(F.max("indicadores_fundamentalistas_div_yield_perc").alias("div_yield_perc"))
    )
    best = per_ticker.orderBy(F.col("div_yield_perc").desc(), F.col(stock.KEY).asc()).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("div_yield_perc").desc(), F.col(stock.KEY).asc())),
    )
    return ranked.select(F.col("rank").cast("int"), stock.KEY, "div_yield_perc")


def approx_price_quantiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per sector over the history."""
    rows = raw_history(spark, tables_dir).where(F.col("cotacao").isNotNull())
    quantiles = F.percentile_approx("cotacao", [0.5, 0.9], 10000)
    return (
        rows.groupBy("setor")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select("setor", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )


def ticker_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: rows, distinct rows, versions, tied versions and time range."""
    history = raw_history(spark, tables_dir)
    totals = history.groupBy(stock.KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(stock.VERSION).alias("first_version"),
        F.max(stock.VERSION).alias("last_version"),
    )
    per_version = history.distinct().groupBy(stock.KEY, stock.VERSION).agg(F.count(F.lit(1)).alias("n"))
    versions = per_version.groupBy(stock.KEY).agg(
        F.sum("n").alias("distinct_rows"),
        F.count(stock.VERSION).alias("versions"),
        F.count_if(F.col(stock.VERSION).isNotNull() & (F.col("n") >= 2)).alias("tied_versions"),
    )
    return totals.join(versions, stock.KEY).select(
        stock.KEY,
        "rows",
        "distinct_rows",
        "versions",
        "tied_versions",
        "first_version",
        "last_version",
    )


def _versions(history: DataFrame) -> DataFrame:
    """One price per (ticker, version): the greatest among its rows.

    The partial aggregate collapses repeats and ties before the shuffle, and
    a ticker has at most one version per second, which bounds what a window
    over one ticker's versions holds.
    """
    known = history.where(
        F.col(stock.KEY).isNotNull() & F.col(stock.VERSION).isNotNull() & F.col("cotacao").isNotNull()
    )
    return known.groupBy(stock.KEY, stock.VERSION).agg(F.max("cotacao").alias("cotacao"))


def price_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change between consecutive versions of each ticker.

    The previous version is found in two levels, so no task holds a whole
    ticker's history: inside one (ticker, UTC day) by a window, and for a
    day's first version from the last version of the ticker's previous day,
    taken from a window over one row per (ticker, day).
    """
    versions = (
        _versions(raw_history(spark, tables_dir))
        .withColumn("_day", F.to_date(stock.VERSION))
        .repartition(stock.KEY, "_day")
    )
    in_day = Window.partitionBy(stock.KEY, "_day").orderBy(stock.VERSION)
    rows = versions.select(
        "*",
        F.lag(F.struct(F.col(stock.VERSION).alias("v"), F.col("cotacao").alias("c"))).over(in_day).alias("_prev"),
    )
    last_of_day = versions.groupBy(stock.KEY, "_day").agg(
        F.max_by(F.struct(F.col(stock.VERSION).alias("v"), F.col("cotacao").alias("c")), stock.VERSION).alias("_last")
    )
    by_day = Window.partitionBy(stock.KEY).orderBy("_day")
    before_day = last_of_day.select(stock.KEY, "_day", F.lag("_last").over(by_day).alias("_day_prev"))
    joined = rows.join(before_day, [stock.KEY, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_day_prev"))
    with_prev = joined.select(
        stock.KEY,
        stock.VERSION,
        "cotacao",
        prev.getField("v").alias("prev_process_date"),
        prev.getField("c").alias("prev_cotacao"),
    )
    change = (F.col("cotacao") - F.col("prev_cotacao")).cast("decimal(11,2)")
    pct = F.when(F.col("prev_cotacao") != 0, F.lit(100.0) * change.cast("double") / F.col("prev_cotacao").cast("double"))
    return with_prev.select("*", change.alias("change"), pct.alias("change_pct"))


def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and UTC day: closing price at the day's latest version, low and high."""
    history = raw_history(spark, tables_dir).where(
        F.col(stock.KEY).isNotNull() & F.col(stock.VERSION).isNotNull() & F.col("cotacao").isNotNull()
    )
    return (
        history.withColumn("day", F.to_date(stock.VERSION))
        .groupBy(stock.KEY, "day")
        .agg(
            F.max_by("cotacao", F.struct(stock.VERSION, "cotacao")).alias("close"),
            F.min("cotacao").alias("low"),
            F.max("cotacao").alias("high"),
            F.countDistinct(stock.VERSION).alias("versions"),
        )
    )


PANEL_VALUES = ["cotacao", "valor_de_mercado", "indicadores_fundamentalistas_pl"]


def monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end price and valuation per ticker and UTC month, without gaps.

    A month without a version repeats the one before it, up to the newest month of
    any ticker. Two partial aggregates leave one row per ticker and month before
    the window that fills the gaps.
    """
    history = raw_history(spark, tables_dir).where(F.col(stock.VERSION).isNotNull())
    versions = history.groupBy(stock.KEY, stock.VERSION).agg(*[F.max(c).alias(c) for c in PANEL_VALUES])
    month = F.to_date(F.date_trunc("month", stock.VERSION))
    months = versions.groupBy(stock.KEY, month.alias("_from")).agg(
        F.max_by(F.struct(stock.VERSION, *PANEL_VALUES), stock.VERSION).alias("_last"),
        F.count(F.lit(1)).alias("_versions"),
    )
    by_month = Window.partitionBy(stock.KEY).orderBy("_from")
    newest = history.select(F.to_date(F.date_trunc("month", F.max(stock.VERSION)))).scalar()
    until = F.coalesce(F.add_months(F.lead("_from").over(by_month), -1), newest)
    spans = months.withColumn("_until", until)
    filled = spans.select("*", F.explode(F.expr("sequence(_from, _until, interval 1 month)")).alias("month"))
    before = F.lag("_last.cotacao").over(Window.partitionBy(stock.KEY).orderBy("month")).cast("double")
    price = F.col("_last.cotacao").cast("double")
    return filled.select(
        stock.KEY,
        "month",
        "_last.*",
        F.when(F.col("month") == F.col("_from"), F.col("_versions")).otherwise(0).alias("versions"),
        F.try_divide(100 * (price - before), before).alias("return_pct"),
    )
