"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest one, then the smaller ones are. Components turn into
    stars in a few rounds, each an aggregation and a join of narrow rows that is
    written to the shared folder.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    last, step = None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        last, step = state, step + 1
        # large step: every neighbour above a node goes to the node's least neighbour (or itself)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small step: a node and its neighbours below it go to the least of them
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
