"""The scrape in one job: ticker lists to fetched pages to published messages.

The site is a function from wanted tickers to a log of fetch attempts, so the same
job runs on the live site and on a log that is already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.operators import extract, fetch, treat
from quotelake.plans.common import fund_pages, stock_contract
from quotelake.plans.pages import PageModel
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import topic
from quotelake.tables import read_table

# Takes (request_id, papel, url) rows and gives their attempts: request_id, papel,
# attempt, page_id, fetched_at, http_status and html. Other rows do no harm.
Site = Callable[[DataFrame], DataFrame]

OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def live_site(transport: fetch.Transport | None = None, connections: int = 8) -> Site:
    """Fetch over the network, ``connections`` pages at a time.

    The log is written to the shared folder first, so no page is fetched twice.
    """

    def answer(wanted: DataFrame) -> DataFrame:
        spark = wanted.sparkSession
        folder = run_dir(spark, "fetch-log")
        log = fetch.fetch_pages(wanted.repartition(connections), transport)
        log.withColumn("page_id", F.monotonically_increasing_id()).write.parquet(folder)
        return spark.read.parquet(folder)

    return answer


def wanted_tickers(requests: DataFrame) -> DataFrame:
    """Each non-empty item of the requests' ticker lists, trimmed, with its place, URL and topic."""
    items = requests.select(
        "request_id", "url_template", "kafka_topic", F.posexplode(F.split("stocks", ",", -1)).alias("position", "item")
    )
    papel = F.regexp_replace("item", OUTER_SPACE, "")
    named = items.withColumn("papel", papel).where(F.col("papel") != "")
    url = F.replace("url_template", F.lit("{}"), F.col("papel"))
    return named.select("request_id", "position", "papel", url.alias("url"), F.col("kafka_topic").alias("topic"))


def scraped(requests: DataFrame, contract: Contract, site: Site) -> DataFrame:
    """One typed JSON message per wanted ticker whose page was fetched and has a data table.

    A ticker that a request lists twice is fetched once and gives two messages.
    Failed fetches and pages without data give none and stop nothing. Page texts
    are parsed where they lie; only their records are joined.
    """
    wanted = wanted_tickers(requests)
    log = site(wanted.select("request_id", "papel", "url").dropDuplicates(["request_id", "papel"]))
    pages = log.where(F.col("http_status") == 200)
    records = PageModel(pages, extract.parse_pages(pages)).records
    typed = treat.treat_fields(records, contract, stock.STOCK_RULES, keep=["page_id", "extras"])
    values = typed.select("page_id", topic.render_messages(typed, contract, extras="extras").alias("value"))
    fetched = fetch.last_attempts(log.drop("html")).where(F.col("http_status") == 200)
    messages = fetched.join(values, "page_id")
    return wanted.join(messages, ["request_id", "papel"]).select(
        "request_id", "position", "papel", "attempts", "topic", "value"
    )


def live_scrape(spark: SparkSession, tables_dir: str, site: Site | None = None) -> DataFrame:
    """Scrape every requested ticker and publish its message to the request's topic.

    Without ``site``, the fetch log among the tables answers.
    """
    use_utc(spark)
    requests = read_table(spark, tables_dir, "scrape_requests")
    messages = scraped(requests, stock_contract(spark, tables_dir), site or (lambda wanted: fund_pages(spark, tables_dir)))
    folder = run_dir(spark, "scraped-topics")
    messages.write.partitionBy("topic").parquet(folder)
    return spark.read.schema(messages.schema).parquet(folder).select(messages.columns)
