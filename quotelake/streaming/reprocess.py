"""Judge dead letters again after the contract has changed, and land those now valid."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.operators import validate
from quotelake.operators.payload import typed_rows
from quotelake.session import run_dir
from quotelake.sources import raw
from quotelake.streaming.ingest import DEAD_LETTER_COLUMNS, POSITION_COLUMNS, IngestJob

RECOVERED = "recovered-"


def reprocess(spark: SparkSession, job: IngestJob, contract: Contract) -> IngestJob:
    """Land the dead letters of ``job`` that are valid under ``contract``; returns the job with that contract.

    Every dead letter is judged alone. Valid ones go to the raw history and the current
    state and leave the dead letters; the others stay, unchanged, with their new reason.

    It can be stopped and run again at any point: recovered rows are landed under the
    name of their dead-letter batch and the contract, so they replace themselves, and only
    then do they leave the dead letters. Run it while the ingest stream is stopped.
    """
    wider = replace(job, contract=contract)
    letters = job.dead_letters(spark)
    if letters is None:
        return wider
    folder = f"{run_dir(spark, 'reprocess')}/judged"
    keep = [*POSITION_COLUMNS, "value", raw.BATCH]
    validate.routed(letters.select(*keep), contract, keep, [job.key, job.version]).write.parquet(folder)
    judged = spark.read.parquet(folder)
    accepted = judged.filter("accepted")
    if accepted.isEmpty():
        return wider
    rules = hashlib.sha1(contract.schema.json().encode()).hexdigest()[:8]
    typed = typed_rows(accepted, contract, [job.key, job.version, raw.BATCH])
    landed = typed.withColumn(raw.BATCH, F.concat(F.lit(f"{RECOVERED}{rules}-"), raw.BATCH))
    raw.append_raw(landed.select(*contract.names, raw.BATCH), wider.zones.raw, None, wider.partition_by)
    wider.update_state(accepted, f"{RECOVERED}{rules}")
    # an overwrite can't leave a directory empty: a row without a reason stands for its batch
    rest = judged.filter("NOT accepted").select(*DEAD_LETTER_COLUMNS, raw.BATCH)
    batches = judged.select(raw.BATCH).distinct()
    raw.overwrite_partitions(rest.unionByName(batches, allowMissingColumns=True), wider.zones.dead_letters, raw.BATCH)
    return wider


def raw_history_by_pass(spark: SparkSession, job: IngestJob) -> DataFrame:
    """The raw history with ``recovered``: whether a row was landed from the dead letters."""
    return job.raw_history(spark, batches=True).withColumn("recovered", F.col(raw.BATCH).startswith(RECOVERED)).drop(raw.BATCH)
