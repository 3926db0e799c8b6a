"""From raw documents to packed training sequences, one stage at a time.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.exact_duplicates import find_copies
from quotelake.llm.importance import select_quality
from quotelake.llm.mixing import mixed_documents, word_count
from quotelake.llm.near_duplicates import drop_near_duplicates
from quotelake.llm.packing import pack_documents
from quotelake.llm.tokens import default_vocabulary
from quotelake.session import run_dir
from quotelake.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return select_quality(docs, read_table(spark, tables_dir, "labels")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return find_copies(docs).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as the curriculum takes them."""
    return mixed_documents(docs, word_count(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids packed into sequences of 2048, in the order of the files that the mix wrote."""
    order = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return pack_documents(docs, default_vocabulary("byte_bpe_50k.json"), order=order)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
