"""Dataset specs: one spec runs a dataset's ingest and its snapshot end to end.

A spec names the topic, the source and dataset (and so the contract and the
processed table), the upsert and snapshot key, the raw zone's partition
column and, optionally, a transform script with arguments that replaces the
default latest-per-key snapshot. A script is a function registered under its
name, or a Python file in a folder that the caller gives.
"""

from __future__ import annotations

import importlib.util
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.contract import Contract, load_contract
from quotelake.operators.latest import latest_per_key
from quotelake.plans import history
from quotelake.plans.common import fund_pages, raw_quotes, stock_contract
from quotelake.plans.scrape import Site, scraped
from quotelake.plans.streams import ingest
from quotelake.plans.zones import state_rows
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import catalog, raw, topic
from quotelake.streaming.ingest import IngestJob, Zones
from quotelake.tables import read_table

COLUMNS = list(stock.REPORT_COLUMNS)


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset's ingest and snapshot settings."""

    spec_name: str
    kafka_topic: str
    source: str
    dataset: str
    key: str
    partition_by: str
    script: str | None = None
    script_arguments: tuple[str, ...] = field(default_factory=tuple)


def load_spec(spark: SparkSession, tables_dir: str, spec_name: str) -> DatasetSpec:
    """Read one spec row (small configuration) from the dataset_specs table."""
    rows = read_table(spark, tables_dir, "dataset_specs").where(F.col("spec_name") == spec_name).collect()
    if not rows:
        raise KeyError(f"no dataset spec {spec_name}")
    r = rows[0]
    return DatasetSpec(
        r["spec_name"], r["kafka_topic"], r["source"], r["dataset"], r["key"], r["partition_by"],
        r["script"], tuple(r["script_arguments"] or ()),
    )


def parse_arguments(arguments: tuple[str, ...]) -> dict[str, str]:
    """``('--ties', 'first')`` to ``{'ties': 'first'}``; a flag alone maps to 'true'."""
    out: dict[str, str] = {}
    i = 0
    while i < len(arguments):
        name = arguments[i].lstrip("-").replace("-", "_")
        if i + 1 < len(arguments) and not arguments[i + 1].startswith("--"):
            out[name] = arguments[i + 1]
            i += 2
        else:
            out[name] = "true"
            i += 1
    return out


def latest_snapshot(history_rows: DataFrame, key: str, ties: str = "all") -> DataFrame:
    """The default transform: every row at its key's greatest version."""
    return latest_per_key(history_rows, key, stock.VERSION, ties=ties)


def latest_by_sector(history_rows: DataFrame, key: str, ties: str = "all") -> DataFrame:
    """Latest version of each key, laid out by sector for sector-level readers."""
    return latest_per_key(history_rows, key, stock.VERSION, ties=ties).hint("rebalance", "setor")


# Transform scripts a spec may name, by script name.
TRANSFORMS: dict[str, Callable[..., DataFrame]] = {
    "latest_by_sector.py": latest_by_sector,
}


def register_transform(script: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Register a snapshot transform under the script name specs use.

    The transform takes the raw history, the spec's key and the spec's
    script arguments (``--name value`` as ``name=value``) and returns the
    rows to publish.
    """

    def add(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        TRANSFORMS[script] = fn
        return fn

    return add


def load_script(folder: str, script: str) -> Callable[..., DataFrame]:
    """The function ``transform`` of a Python file in ``folder``, called as registered transforms are."""
    path = Path(folder, script)
    if path.resolve().parent != Path(folder).resolve():
        raise ValueError(f"script {script} lies outside {folder}")
    found = importlib.util.spec_from_file_location(path.stem, path)
    module = importlib.util.module_from_spec(found)
    found.loader.exec_module(module)
    return module.transform


def transform_for(spec: DatasetSpec, scripts: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """The spec's snapshot transform with its arguments bound.

    A file of the script's name in the folder ``scripts`` comes before a registered transform.
    """
    if spec.script is None:
        fn = latest_snapshot
    elif scripts and Path(scripts, spec.script).is_file():
        fn = load_script(scripts, spec.script)
    else:
        fn = TRANSFORMS[spec.script]
    kwargs = parse_arguments(spec.script_arguments)
    return lambda rows: fn(rows, spec.key, **kwargs)


def table_name(spec: DatasetSpec) -> str:
    """The processed table: the dataset for the default snapshot, else the spec's own name."""
    return spec.dataset if spec.script is None else spec.spec_name.replace("-", "_")


def publish_snapshot(spark: SparkSession, spec: DatasetSpec, rows: DataFrame, scripts: str | None = None) -> DataFrame:
    """Replace the spec's processed table with its snapshot of the raw history, and read it back."""
    catalog.publish_table(transform_for(spec, scripts)(rows), spec.source, table_name(spec), history.warehouse(spark))
    return catalog.read_table_by_name(spark, spec.source, table_name(spec), COLUMNS)


def run_dataset(spark: SparkSession, tables_dir: str, spec_name: str = "stock-ingest") -> DataFrame:
    """Ingest the topic into a raw zone and current state seeded with the existing
    history and store, then snapshot the raw zone into the processed table."""
    spec = load_spec(spark, tables_dir, spec_name)
    contract = stock_contract(spark, tables_dir, spec.dataset)
    job = ingest(
        spark,
        tables_dir,
        "batch",
        f"dataset-{spec.spec_name}",
        seed_raw=raw_quotes(spark, tables_dir),
        seed_state=state_rows(spark, tables_dir, contract),
        key=spec.key,
        partition_by=spec.partition_by,
    )
    return publish_snapshot(spark, spec, job.raw_history(spark))


def refresh(
    spark: SparkSession, spec: DatasetSpec, contract: Contract, requests: DataFrame, site: Site, history_rows: DataFrame, scripts: str | None = None
) -> tuple[DataFrame, IngestJob]:
    """Scrape ``requests``, publish and ingest the messages, and replace the processed table.

    The raw zone starts as ``history_rows``. Each message is judged alone: rejected
    ones go to dead letters and stop no other. Returns the new table and the ingest
    job with its zones. Running the job again on its topic lands nothing twice.
    """
    root = run_dir(spark, f"refresh-{spec.spec_name}")
    position = F.monotonically_increasing_id()  # fixed once the messages are written
    messages = scraped(requests.where(F.col("kafka_topic") == spec.kafka_topic), contract, site).select(
        "topic", F.lit(0).alias("msg_partition"), position.alias("msg_offset"), F.current_timestamp().alias("msg_time"),
        F.lit(None).cast("string").alias("msg_key"), "value",
    )
    folder = f"{root}/topic/{spec.kafka_topic}"
    topic.write_messages(messages, folder, "scrape")
    namespace = f"{spec.source}:{spec.dataset}"
    job = IngestJob(contract, Zones(f"{root}/zones"), namespace, spec.key, spec.partition_by, "record")
    raw.append_raw(history_rows.select(*contract.names), job.zones.raw, "seed", spec.partition_by)
    job.run(spark, folder)
    return publish_snapshot(spark, spec, job.raw_history(spark), scripts), job


def scrape_to_table(spark: SparkSession, tables_dir: str, spec_name: str = "stock-ingest", site: Site | None = None) -> DataFrame:
    """The processed table after one run from ticker lists over pages, topic and raw zone.

    Without ``site``, the fetch log among the tables answers.
    """
    use_utc(spark)
    spec = load_spec(spark, tables_dir, spec_name)
    contract = load_contract(read_table(spark, tables_dir, "dataset_contracts"), spec.source, spec.dataset)
    requests = read_table(spark, tables_dir, "scrape_requests")
    site = site or (lambda wanted: fund_pages(spark, tables_dir))
    return refresh(spark, spec, contract, requests, site, raw_quotes(spark, tables_dir))[0]


def custom_transform(
    spark: SparkSession, tables_dir: str, spec_name: str = "stock-by-sector", scripts: str | None = None
) -> DataFrame:
    """Snapshot the raw history with the transform script and arguments a spec names."""
    spec = load_spec(spark, tables_dir, spec_name)
    rows = history.raw_history(spark, tables_dir, stock_contract(spark, tables_dir, spec.dataset))
    return publish_snapshot(spark, spec, rows, scripts)
