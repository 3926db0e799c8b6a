"""Loaders shared by the jobs: input tables and the stock contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.contract import Contract, load_contract
from quotelake.presets import stock
from quotelake.session import use_utc
from quotelake.tables import read_table


def stock_contract(spark: SparkSession, tables_dir: str, dataset: str = stock.DATASET) -> Contract:
    """The stock source's contract for ``dataset`` from the contracts table."""
    return load_contract(read_table(spark, tables_dir, "dataset_contracts"), stock.SOURCE, dataset)


def quote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic."""
    use_utc(spark)
    return read_table(spark, tables_dir, "quote_messages")


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing raw history as stored, with its own column types."""
    use_utc(spark)
    return read_table(spark, tables_dir, "raw_quotes")


def fund_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log: one row per attempt, with the page when it succeeded."""
    use_utc(spark)
    return read_table(spark, tables_dir, "fund_pages")


def report_columns(df: DataFrame, *first: str) -> DataFrame:
    """The compact set of stock columns the reports show, after any leading columns."""
    return df.select(*first, *stock.REPORT_COLUMNS)
