"""Schema contracts: one Spark struct schema per (source, dataset).

A contract names every field a record may carry and its type; a field with
``nullable: false`` is required. The contract drives parsing, validation,
casting and the scans of the raw zone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_FIELD_LIST = "struct<fields:array<struct<name:string,type:string,nullable:boolean>>>"

# Spark JSON type names and their SQL spellings.
_SQL_NAMES = {"long": "bigint", "integer": "int", "short": "smallint", "byte": "tinyint"}


@dataclass(frozen=True)
class Contract:
    """A loaded contract: the schema plus the names the checks need."""

    source: str
    dataset: str
    schema: StructType

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    def type_of(self, name: str) -> DataType:
        return self.schema[name].dataType

    def nullable_schema(self) -> StructType:
        """The schema with every field nullable, as Parquet scans report it."""
        return StructType([f.__class__(f.name, f.dataType, True) for f in self.schema.fields])

    def with_field(self, name: str, kind: str) -> Contract:
        """The contract with one more optional field."""
        return Contract(self.source, self.dataset, StructType([*self.schema.fields]).add(name, kind, True))

    def names_array(self) -> Column:
        return F.array(*[F.lit(n) for n in self.names])


def contract_from_json(source: str, dataset: str, schema_json: str) -> Contract:
    """A contract from the JSON text of a Spark struct schema."""
    return Contract(source, dataset, StructType.fromJson(json.loads(schema_json)))


def load_contract(contracts: DataFrame, source: str, dataset: str) -> Contract:
    """Pick one contract out of a contracts table (source, dataset, schema_json).

    Contracts are small configuration rows, so the chosen one is read on the
    driver once, when a job starts.
    """
    rows = (
        contracts.where((F.col("source") == source) & (F.col("dataset") == dataset))
        .select("schema_json")
        .limit(1)
        .collect()
    )
    if not rows:
        raise KeyError(f"no contract for {source}/{dataset}")
    return contract_from_json(source, dataset, rows[0][0])


def read_contract_file(spark: SparkSession, path: str, source: str, dataset: str) -> Contract:
    """Load a contract kept as a JSON file, ``<root>/<source>/<dataset>.json``."""
    text = spark.read.text(path, wholetext=True).collect()[0][0]
    return contract_from_json(source, dataset, text)


def contract_fields(contracts: DataFrame) -> DataFrame:
    """One row per field of every contract: position, SQL type and whether required."""
    parsed = contracts.select(
        "source", "dataset", F.from_json("schema_json", _FIELD_LIST).alias("s")
    )
    exploded = parsed.select(
        "source", "dataset", F.posexplode("s.fields").alias("position", "f")
    )
    sql_type = F.col("f.type")
    for spark_name, sql_name in _SQL_NAMES.items():
        sql_type = F.when(F.col("f.type") == spark_name, F.lit(sql_name)).otherwise(sql_type)
    return exploded.select(
        "source",
        "dataset",
        F.col("position").cast("int").alias("position"),
        F.col("f.name").alias("field_name"),
        sql_type.alias("type"),
        (~F.coalesce(F.col("f.nullable"), F.lit(True))).alias("required"),
    )
