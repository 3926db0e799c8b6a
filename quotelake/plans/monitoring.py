"""Jobs that watch the feed: scraped prices against history, silent tickers and their causes, resends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import validate
from quotelake.operators.asof import last_before
from quotelake.operators.intervals import overlapping
from quotelake.plans import pages
from quotelake.plans.common import quote_messages, stock_contract
from quotelake.plans.history import raw_history
from quotelake.presets import stock
from quotelake.session import run_dir
from quotelake.sources import topic
from quotelake.streaming import alerts

#: Hours without a message after which a ticker counts as silent: the topic keeps messages that long.
SILENT_HOURS = 168
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def scraped_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scraped price beside the stock's last price known before, with age and change in percent."""
    contract = stock_contract(spark, tables_dir)
    price = [stock.KEY, stock.VERSION, "cotacao"]
    accepted = validate.routed(quote_messages(spark, tables_dir), contract, keep=[], typed=price).filter("accepted")
    known = raw_history(spark, tables_dir, contract).select(*price).unionByName(accepted.select(*price)).filter("cotacao IS NOT NULL")
    said = F.from_json("value", f"{stock.KEY} string, {stock.VERSION} string, cotacao decimal(10,2)")
    scraped = pages.scrape_to_topic(spark, tables_dir).select("request_id", F.col(stock.KEY).alias("requested"), said.alias("m"))
    scraped = scraped.select("request_id", "requested", "m.*").withColumn(stock.VERSION, F.try_to_timestamp(stock.VERSION))
    compared = last_before(scraped, known, stock.KEY, stock.VERSION, ["cotacao"])
    age = F.floor((F.unix_micros(stock.VERSION) - F.unix_micros(f"last_{stock.VERSION}")) / 1_000_000)
    now, last = F.col("cotacao").cast("double"), F.col("last_cotacao").cast("double")
    return compared.select(
        "request_id", F.col("requested").alias(stock.KEY), stock.VERSION, "cotacao", f"last_{stock.VERSION}", "last_cotacao",
        age.cast("long").alias("age_seconds"), F.try_divide(100 * (now - last), last).alias("change_pct"),
    )


def _watch_topic(spark: SparkSession, messages: DataFrame, root: str, watch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Land messages in order of time, run what ``watch`` makes of the topic's stream after each slice, and read its sink.

    Each run takes up from the checkpoint of the one before. Only the last one needs a batch
    without data, which reports what ended with the topic; the others leave that to the next slice.
    """
    before = spark.conf.get(EMPTY_BATCHES)
    try:
        for is_last in topic.land_by_time(messages, f"{root}/topic"):
            spark.conf.set(EMPTY_BATCHES, is_last)
            stream = watch(topic.read_topic_stream(spark, f"{root}/topic", None))
            sink = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
            sink.option("path", f"{root}/sink").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)
    return spark.read.schema(stream.schema).parquet(f"{root}/sink")


def silent_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each time a ticker stopped appearing in the topic, found while the topic streams by."""
    contract = stock_contract(spark, tables_dir)
    return _watch_topic(
        spark, quote_messages(spark, tables_dir), run_dir(spark, "silent-tickers"),
        lambda messages: alerts.silences(messages, contract, hours=SILENT_HOURS),
    )


def deduplicated_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic streamed again without the producer's resends."""
    return _watch_topic(spark, quote_messages(spark, tables_dir), run_dir(spark, "deduplicated-topic"), alerts.without_resends)


def ticker_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silences of a finished topic, each until the ticker's next message or the topic's end.

    Messages are reduced to one row per ticker and hour before a ticker's gaps are looked for.
    """
    messages = quote_messages(spark, tables_dir)
    accepted = validate.accepted_rows(messages, stock_contract(spark, tables_dir), keep=["msg_time"])
    hourly = accepted.groupBy(stock.KEY, F.date_trunc("hour", "msg_time").alias("hour")).agg(
        F.min("msg_time").alias("first"), F.max("msg_time").alias("last_seen")
    )
    following = F.lead("first").over(Window.partitionBy(stock.KEY).orderBy("hour"))
    until = F.coalesce(following, messages.select(F.max("msg_time")).scalar())
    gaps = hourly.withColumn("silent_until", until).filter(F.col("silent_until") > F.col("last_seen") + F.expr(f"INTERVAL {SILENT_HOURS} HOURS"))
    return gaps.select(stock.KEY, "last_seen", "silent_until")


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of failed fetches of a stock (``stock``, upper case) up to its next successful one."""
    outcomes = pages.fetch_pages(spark, tables_dir).select(
        F.upper(stock.KEY).alias("stock"), "fetched_at", F.coalesce("ok", F.lit(False)).alias("ok")
    )
    later = Window.partitionBy("stock").orderBy(-F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    ends = outcomes.withColumn("outage_end", F.min(F.when(F.col("ok"), F.col("fetched_at"))).over(later))
    return ends.filter("NOT ok").groupBy("stock", "outage_end").agg(
        F.min("fetched_at").alias("outage_start"), F.count(F.lit(1)).alias("failed_fetches")
    )


def silence_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's silences with the fetch outages that overlap them; a silence without one has a row too."""
    silent = ticker_silences(spark, tables_dir)
    outages = fetch_outages(spark, tables_dir)
    newest = quote_messages(spark, tables_dir).select(F.max("msg_time")).scalar()
    ended = outages.withColumn("until", F.coalesce("outage_end", newest))
    found = overlapping(
        silent.withColumn("stock", F.upper(stock.KEY)), ended, "stock", ("last_seen", "silent_until"), ("outage_start", "until")
    )
    causes = found.select(stock.KEY, "last_seen", "outage_start", "outage_end", "failed_fetches", "overlap_seconds")
    return silent.join(causes, [stock.KEY, "last_seen"], "left").select(
        stock.KEY, "last_seen", "silent_until", "outage_start", "outage_end", "failed_fetches",
        F.coalesce("overlap_seconds", F.lit(0)).cast("long").alias("overlap_seconds"),
    )
