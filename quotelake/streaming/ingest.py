"""The ingest stream: validate each micro-batch and land it in the zones.

The topic is read as a stream; each micro-batch is routed against the
contract in ``foreachBatch``. Accepted rows go to the raw history and the
current-state store, rejected rows to dead letters with their reason.

Every sink is keyed by the batch id (and a tag of the checkpoint), so a
batch replayed after a failure never adds rows twice. The stream's offsets and commits live in the
checkpoint; a restarted stream resumes after the last committed batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.operators import upsert, validate
from quotelake.operators.payload import typed_rows
from quotelake.sources import raw
from quotelake.sources.state import StateStore
from quotelake.sources.topic import read_topic_stream

POSITION_COLUMNS = ["msg_partition", "msg_offset", "msg_time"]
DEAD_LETTER_COLUMNS = [*POSITION_COLUMNS, "value", "reason", "columns"]
FALLBACK_SUFFIX = "Fallback"
SEED = "seed"

# Takes a trigger's rejected messages (topic, value, reason) and the trigger's name.
FallbackSink = Callable[[DataFrame, str], None]


def run_concurrently(jobs: list) -> None:
    """Run independent Spark writes from driver threads and wait for all of them.

    The sinks of one micro-batch do not depend on each other, so their jobs
    share the cluster instead of queueing; the first failure is raised once
    all have finished (every sink is replay-safe, so a retry repairs it).
    """
    if len(jobs) <= 1:
        for job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


@dataclass(frozen=True)
class Zones:
    """Where one dataset's zones live."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


@dataclass
class IngestJob:
    """Route micro-batches of topic rows and write them to the zones.

    ``policy='batch'`` rejects a whole micro-batch when any row is invalid
    (its valid rows get the reason batch_rejected); ``policy='record'``
    judges every row alone. ``presence`` adds the legacy rule that every
    contract key must appear. ``fallback`` is handed every rejected message
    besides the dead letters, for example to send it to another topic.

    A trigger takes all that has landed, or ``files_per_trigger`` files: each trigger adds a
    file to every key's directory that it holds rows of, so a backlog costs least in few triggers.
    """

    contract: Contract
    zones: Zones
    namespace: str
    key: str = "papel"
    partition_by: str = "papel"
    policy: str = "batch"
    presence: bool = False
    version: str = "process_date"
    batch_col: str = "landing_file"
    files_per_trigger: int | None = None
    tag: str = field(default="")
    fallback: FallbackSink | None = None

    def __post_init__(self) -> None:
        self.state_store = StateStore(self.zones.state, self.key)
        if not self.tag:
            self.tag = hashlib.sha1(self.zones.checkpoint.encode()).hexdigest()[:8]

    def batch_name(self, batch_id: int) -> str:
        return f"{self.tag}-{batch_id:012d}"

    def route(self, messages: DataFrame) -> DataFrame:
        """Route topic rows (a stream or a static frame) against the contract.

        Only key and version are typed here; the other columns are read from the text of those
        messages that are landed.
        """
        keep = [c for c in ["topic", *POSITION_COLUMNS, "value", self.batch_col] if c in messages.columns]
        return validate.routed(messages, self.contract, keep, [self.key, self.version], self.presence)

    def judge(self, routed: DataFrame) -> DataFrame:
        """Apply the batch policy: every landed file is accepted or rejected whole.

        A trigger may hold several landed files; each is judged on its own,
        and the verdicts (one short row per landed file) are broadcast back.
        """
        if self.policy != "batch":
            return routed
        return validate.apply_batch_policy(routed, self.batch_col, broadcast_verdicts=True)

    def process_batch(self, routed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of routed rows to the zones (replay-safe)."""
        cached = routed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            judged = self.judge(cached)
            totals = judged.agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("accepted")).alias("bad")
            ).first()
            name = self.batch_name(batch_id)
            sinks = []
            if totals["bad"] < totals["rows"]:
                accepted = judged.where("accepted")
                sinks.append(lambda: self._append_raw(accepted, name))
                sinks.append(lambda: self.update_state(accepted, name))
            if totals["bad"] > 0:
                rejected = judged.where(~F.col("accepted"))
                sinks.append(lambda: self._write_dead_letters(rejected, name))
                if self.fallback:
                    messages = rejected.select(F.concat("topic", F.lit(FALLBACK_SUFFIX)).alias("topic"), "value", "reason")
                    sinks.append(lambda: self.fallback(messages, name))
            run_concurrently(sinks)
        finally:
            cached.unpersist()

    def _append_raw(self, accepted: DataFrame, name: str) -> None:
        rows = typed_rows(accepted, self.contract, [self.key, self.version])
        raw.append_raw(rows.select(*self.contract.names), self.zones.raw, name, self.partition_by)

    def _write_dead_letters(self, rejected: DataFrame, name: str) -> None:
        raw.replace_batch(rejected.select(*DEAD_LETTER_COLUMNS), self.zones.dead_letters, name)

    def _merge_state(self, stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        return upsert.merge_current(stored, rows, self.key, self.contract.names)

    def update_state(self, accepted: DataFrame, name: str) -> None:
        """Merge accepted messages into the current state, as update ``name``.

        Each key's newest message is found first, and only that one is typed in full.
        """
        ordered = upsert.with_order(accepted, upsert.MESSAGE_SOURCE, self.version)
        newest = upsert.merge_current(None, ordered, self.key, [self.key, "value"])
        rows = typed_rows(newest, self.contract, [self.key, upsert.ORDER])
        self.state_store.update(rows.select(*self.contract.names, upsert.ORDER), self._merge_state, name)

    def seed_state(self, rows: DataFrame) -> None:
        """Start the current state from existing typed rows."""
        ordered = upsert.with_order(rows.select(*self.contract.names), upsert.STATE_SOURCE, self.version)
        self.state_store.update(ordered, self._merge_state, SEED)

    def run(
        self,
        spark: SparkSession,
        topic_folder: str,
        available_now: bool = True,
        trigger_seconds: int = 2,
        files_per_trigger: int | None = None,
    ):
        """Start the stream over a folder topic; with ``available_now`` it stops
        once every landed file is processed and this call waits for that.

        Routing is declared once on the stream; each trigger takes up to
        ``files_per_trigger`` landed files (the job's setting by default, else
        all) and writes them in one pass.
        """
        files = files_per_trigger or self.files_per_trigger
        return self.start(read_topic_stream(spark, topic_folder, files), available_now, trigger_seconds)

    def start(self, messages: DataFrame, available_now: bool = True, trigger_seconds: int = 2):
        """Start the ingest over any streaming frame with the topic's columns
        (a folder topic, or a Kafka subscription from ``read_kafka_stream``).

        Under the batch policy a Kafka trigger has no landed files; its rows
        then carry a null batch column and the whole trigger is judged as
        one batch.
        """
        stream = self.route(messages)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.zones.checkpoint)
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def raw_history(self, spark: SparkSession, batches: bool = False) -> DataFrame:
        """The landed rows, with the ``batch`` that landed each if asked."""
        if not raw.zone_exists(spark, self.zones.raw):
            schema = self.contract.nullable_schema()
            return spark.createDataFrame([], schema.add(raw.BATCH, "string") if batches else schema)
        return raw.read_raw(spark, self.zones.raw, self.contract, batches)

    def current_state(self, spark: SparkSession) -> DataFrame:
        """One row per key with its merge order (``_order``); no rows where nothing was accepted yet."""
        stored = self.state_store.read(spark)
        if stored is None:
            return upsert.with_order(spark.createDataFrame([], self.contract.nullable_schema()), upsert.STATE_SOURCE)
        return stored.select(*self.contract.names, upsert.ORDER)

    def dead_letters(self, spark: SparkSession) -> DataFrame | None:
        """Rejected messages with reason and ``batch``, or None where none was ever rejected."""
        if not raw.zone_exists(spark, self.zones.dead_letters):
            return None
        return spark.read.parquet(self.zones.dead_letters).filter("reason IS NOT NULL")

    def reject_counts(self, spark: SparkSession) -> DataFrame:
        """Rejected messages per reason, and when the last one came."""
        letters = self.dead_letters(spark)
        if letters is None:
            return spark.createDataFrame([], "reason string, messages bigint, last_seen timestamp")
        return letters.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"), F.max("msg_time").alias("last_seen"))
