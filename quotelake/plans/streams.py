"""Streaming jobs: the topic read as a stream and ingested into the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import upsert
from quotelake.plans.common import stock_contract
from quotelake.plans.zones import state_rows
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import raw, topic
from quotelake.sources.state import BUCKET, UPDATE
from quotelake.streaming.ingest import FALLBACK_SUFFIX, SEED, FallbackSink, IngestJob, Zones
from quotelake.streaming.reprocess import raw_history_by_pass, reprocess
from quotelake.tables import read_table

NAMESPACE = f"{stock.SOURCE}:{stock.DATASET}"
COLUMNS = list(stock.REPORT_COLUMNS)


def landed_topic(spark: SparkSession, tables_dir: str, folder: str, table: str = "quote_messages") -> str:
    """Restore the landed topic from a table of messages."""
    topic.land_topic(read_table(spark, tables_dir, table), folder)
    return folder


def ingest(
    spark: SparkSession,
    tables_dir: str,
    policy: str,
    name: str,
    seed_raw: DataFrame | None = None,
    seed_state: DataFrame | None = None,
    key: str = stock.KEY,
    partition_by: str = stock.KEY,
    table: str = "quote_messages",
    fallback: FallbackSink | None = None,
) -> IngestJob:
    """Land the topic, then run the ingest stream over it to the end.

    ``seed_raw`` and ``seed_state`` are typed rows the raw zone and the
    current state start from; ``key`` is the upsert key and ``partition_by``
    the raw zone's directory column. ``table`` holds the messages to land. ``fallback``
    is handed the rejected messages.
    """
    use_utc(spark)
    contract = stock_contract(spark, tables_dir)
    root = run_dir(spark, name)
    job = IngestJob(contract, Zones(f"{root}/zones"), NAMESPACE, key, partition_by, policy, fallback=fallback)
    folder = landed_topic(spark, tables_dir, f"{root}/topic/{stock.TOPIC}", table)
    if seed_raw is not None:
        raw.append_raw(seed_raw.select(*contract.names), job.zones.raw, "seed", job.partition_by)
    if seed_state is not None:
        job.seed_state(seed_state)
    job.run(spark, folder)
    return job


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history after streaming the topic with whole-batch validation."""
    job = ingest(spark, tables_dir, "batch", "ingest-batch")
    return job.raw_history(spark).select(*COLUMNS)


def ingest_stream_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history after streaming the topic, each message judged alone."""
    job = ingest(spark, tables_dir, "record", "ingest-record")
    return job.raw_history(spark).select(*COLUMNS)


def stream_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state maintained from the topic stream alone, newest version winning."""
    job = ingest(spark, tables_dir, "record", "stream-state")
    return upsert.with_state_key(job.current_state(spark), NAMESPACE, stock.KEY).select("_key", *COLUMNS)


def stream_dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason, counted by the record-policy stream."""
    job = ingest(spark, tables_dir, "record", "stream-rejects")
    return job.reject_counts(spark)


def stream_fallback_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of later scrape runs that the ingest stream sent to the fallback topic.

    One invalid message sends its whole landed file there, each message unchanged
    and with its reason beside it.
    """
    folder = f"{run_dir(spark, 'fallback')}/{stock.TOPIC}{FALLBACK_SUFFIX}"
    ingest(spark, tables_dir, "batch", "ingest-fallback", table="topic_runs", fallback=topic.folder_sink(folder))
    columns = "topic string, value string, reason string"
    if not raw.zone_exists(spark, folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(folder).select("topic", "value", "reason")


def state_bucketed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state after later scrape runs, and which of its buckets they rewrote.

    The state starts from the store dump; each trigger rewrites only the buckets of
    the tickers it holds.
    """
    use_utc(spark)
    entries = state_rows(spark, tables_dir, stock_contract(spark, tables_dir))
    job = ingest(spark, tables_dir, "record", "bucketed-state", seed_state=entries, table="topic_runs")
    rows = job.state_store.read(spark)
    if rows is None:
        rows = job.current_state(spark).withColumns({BUCKET: F.lit(0), UPDATE: F.lit(SEED)})
    return upsert.with_state_key(rows, NAMESPACE, stock.KEY).select(
        "_key", stock.KEY, stock.VERSION, "empresa", "setor", "cotacao", "nro_acoes", F.col(BUCKET).alias("bucket"),
        (F.col(UPDATE) != SEED).alias("rewritten"),
    )


#: A yearly price change that the site began to show after the contract was written.
NEW_FIELD = "oscilacoes_2021_perc", "decimal(10,2)"


def reprocess_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history after the contract gained a field and the dead letters of later scrape runs were judged again."""
    job = ingest(spark, tables_dir, "batch", "reprocess", table="topic_runs")
    wider = reprocess(spark, job, job.contract.with_field(*NEW_FIELD))
    return raw_history_by_pass(spark, wider).select(
        stock.KEY, stock.VERSION, "empresa", "setor", "cotacao", "nro_acoes", NEW_FIELD[0], "recovered"
    )


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest file into a Parquet sink."""
    use_utc(spark)
    root = run_dir(spark, "read-topic")
    folder = landed_topic(spark, tables_dir, f"{root}/topic/{stock.TOPIC}")
    stream = topic.read_topic_stream(spark, folder, None).select("msg_partition", "msg_offset", "msg_time", "value")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/sink")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sink")
