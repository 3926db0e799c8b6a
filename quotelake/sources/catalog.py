"""Catalog tables: the processed zone, published as ``<source>.<dataset>``.

Each publish writes a complete new version of the table under the
database's location and then points the table at it. Readers resolving the
table see the old version or the new one, never a half-written mix, and a
query may publish a table that it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _table_location(spark: SparkSession, database: str) -> str:
    row = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").collect()
    return row[0]["info_value"].rstrip("/")


def publish_table(
    df: DataFrame,
    database: str,
    table: str,
    database_location: str | None = None,
) -> str:
    """Replace ``database.table`` in full with ``df``; returns the new version's path.

    The new version is complete before the catalog changes, so a failed write
    leaves the old one in place. With an unchanged schema the swap is one catalog
    update. A new schema re-creates the table (dropping an external table keeps its
    files), which readers may briefly see as missing.
    """
    spark = df.sparkSession
    ensure_database(spark, database, database_location)
    version = f"{_table_location(spark, database)}/{table}/version-{uuid.uuid4().hex}"
    name = f"`{database}`.`{table}`"
    df.write.mode("errorifexists").parquet(version)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if exists and _shape(spark.table(name).schema) == _shape(df.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(f"{database}.{table}")
    else:
        if exists:
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return version


def _shape(schema) -> set[tuple[str, str]]:
    return {(f.name, f.dataType.simpleString()) for f in schema.fields}


def read_table_by_name(spark: SparkSession, database: str, table: str, columns: list[str]) -> DataFrame:
    """Read a published table, selecting columns by name whatever their file order."""
    return spark.table(f"`{database}`.`{table}`").select(*columns)
