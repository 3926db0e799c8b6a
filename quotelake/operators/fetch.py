"""Scrape requests: ticker lists to URLs, and fetching pages with retries."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_AGENT = "quotelake/1.0"
MAX_ATTEMPTS = 3
FETCH_COLUMNS = "attempt int, http_status int, fetched_at timestamp, html string"

# A transport fetches one URL and gives (status, text); a connection error
# gives (None, None) and is not retried.
Transport = Callable[[str], tuple[int | None, str | None]]


def page_urls(requests: DataFrame, list_col: str = "stocks", template_col: str = "url_template") -> DataFrame:
    """One row per comma-separated item of each request's ticker list.

    Items are kept exactly as written (no trimming, empty items and repeats
    kept); ``position`` is the 0-based place in the list and ``url`` fills
    the template's ``{}`` with the item.
    """
    items = requests.select(
        "request_id", template_col, F.posexplode(F.split(F.col(list_col), ",", -1)).alias("position", "item")
    )
    return items.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "item",
        F.replace(F.col(template_col), F.lit("{}"), F.col("item")).alias("url"),
    )


def urllib_transport(timeout: float = 30.0) -> Transport:
    """Fetch with the standard library and a timeout."""

    def get(url: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    return get


def fetch_pages(urls: DataFrame, transport: Transport | None = None, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch every row's ``url``: one log row per attempt, with the row's own columns.

    A non-200 status is retried up to ``max_attempts`` attempts in all; a
    connection error is not retried. Fetching runs on the executors, one page in
    memory at a time; write the result before reading it twice, so pages are not
    fetched again.
    """
    get = transport or urllib_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, url in enumerate(batch["url"]):
                for attempt in range(1, max_attempts + 1):
                    status, html = get(url)
                    now, page = pd.Timestamp.now(tz="UTC"), html if status == 200 else None
                    yield batch.iloc[[i]].assign(attempt=attempt, http_status=status, fetched_at=now, html=page)
                    if status is None or status == 200:
                        break

    columns = ", ".join(f"`{name}` {kind}" for name, kind in urls.dtypes)
    return urls.mapInPandas(fetch, f"{columns}, {FETCH_COLUMNS}")


def last_attempts(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Where fetching each requested ticker ended: ``attempts``, ``http_status`` and ``page_id``.

    Attempts follow one another from 1 until a status of 200, a connection error
    (a null status, or no such row in the log) or the last one allowed.
    """
    known = log.where(F.col("attempt").between(1, max_attempts))
    each = known.groupBy("request_id", "papel", "attempt").agg(
        F.min_by(F.struct("http_status", "page_id"), "page_id").alias("answer")
    )
    answers = F.map_from_entries(F.collect_list(F.struct("attempt", "answer")))
    found = each.groupBy("request_id", "papel").agg(answers.alias("answers"))
    attempts = F.lit(max_attempts)
    for n in range(max_attempts - 1, 0, -1):
        retried = F.coalesce(F.try_element_at("answers", F.lit(n))["http_status"] != 200, F.lit(False))
        attempts = F.when(retried, attempts).otherwise(n)
    ended = found.select("*", attempts.alias("attempts"))
    return ended.select("request_id", "papel", "attempts", F.try_element_at("answers", F.col("attempts")).alias("last")).select(
        "request_id", "papel", "attempts", "last.http_status", "last.page_id"
    )


def resolve_fetches(log: DataFrame, keys: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """One outcome per requested ticker from the attempt log.

    ``attempts`` counts logged attempts; status, time and page are the last
    attempt's; ``ok`` is a 200 status. A log without ``html`` gives outcomes
    without it, so pages aren't shuffled where only outcomes count. ``carry`` adds more columns of the
    last attempt. A partial aggregate per key.
    """
    keys = ["request_id", "papel"] if keys is None else keys
    carry = [] if carry is None else carry
    page = ["html"] if "html" in log.columns else []
    last = F.max_by(F.struct("http_status", "fetched_at", *page, "url", *carry), "attempt")
    out = log.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("attempts"), last.alias("_last"))
    status = F.col("_last.http_status")
    return out.select(
        *keys,
        F.col("_last.url").alias("url"),
        "attempts",
        status.alias("http_status"),
        F.col("_last.fetched_at").alias("fetched_at"),
        F.coalesce(status == 200, F.lit(False)).alias("ok"),
        *[F.when(status == 200, F.col(f"_last.{c}")).alias(c) for c in page],
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )
