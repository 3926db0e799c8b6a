"""Mixing sources to target weights along a curriculum that changes during training."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.numbering import running_totals
from quotelake.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


class Share(NamedTuple):
    """A source's weight in the whole mix, and how that weight moves during training.

    ``schedule`` lists (time from 0 to 1, relative weight) points joined by
    straight lines. Only its shape counts: the mix's total stays ``weight``.
    """

    weight: float
    schedule: Sequence[tuple[float, float]]


#: Sources in order of name take these in turn: large shares fade, small ones come late.
CURRICULUM = (
    Share(5, ((0.0, 1.5), (0.7, 1.0), (1.0, 0.5))),
    Share(2, ((0.0, 1.0), (1.0, 1.0))),
    Share(1, ((0.0, 0.5), (0.7, 1.0), (1.0, 2.0))),
)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, shares: Sequence[Share] = CURRICULUM, most_repeats: int = 3) -> DataFrame:
    """Each source's target: its weight's part of all words, at most ``most_repeats`` times its own.

    ``sizes`` has one row per source (``source``, ``source_size``). What a source
    can't fill goes to the others by weight. With the sources in order of the
    level at which they are full, running sums tell which ones are.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(share.weight)) for share in shares])
    named = sizes.withColumn("__share", (F.row_number().over(by_name) - 1) % len(shares)).withColumn(
        "__weight", weights[F.col("__share")]
    )
    most = F.col("source_size") * most_repeats
    whole = Window.partitionBy()
    by_level = Window.orderBy(most / F.col("__weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("__weight").over(whole) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))
    level = named.withColumn("__level", left / weight_left)
    open_level = F.when(F.col("__level") * F.col("__weight") <= most, F.col("__level"))
    return level.withColumn("__level", F.max(open_level).over(whole)).select(
        "source",
        "source_size",
        F.least(most.cast("double"), F.col("__level") * F.col("__weight")).alias("target"),
        F.col("__share").alias("share"),
    )


def _time_of(part: Column, share: Column, shares: Sequence[Share]) -> Column:
    """When a source's cumulative demand reaches ``part`` of its total: the inverse integral of its schedule."""
    choices = []
    for one in shares:
        pieces, total = [], 0.0
        for (t0, w0), (t1, w1) in zip(one.schedule, one.schedule[1:], strict=False):
            pieces.append((t0, w0, (w1 - w0) / (t1 - t0), total))
            total += (w0 + w1) / 2 * (t1 - t0)
        time = F.lit(None).cast("double")
        for t0, w0, slope, area in pieces:  # the last piece that begins at or below the demand holds it
            rest = part * total - area
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
            inside = F.lit(t0) + F.coalesce(F.try_divide(2 * rest, F.lit(w0) + root), F.lit(0.0))
            time = F.when(rest >= 0, inside).otherwise(time)
        choices.append(time)
    found = choices[-1]
    for place in range(len(choices) - 2, -1, -1):
        found = F.when(share == place, choices[place]).otherwise(found)
    return F.least(found, F.lit(1.0))


def training_positions(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    shares: Sequence[Share] = CURRICULUM,
    most_repeats: int = 3,
) -> DataFrame:
    """Decide how often the mix takes each document, and when.

    Each source is a stream of its documents in hashed order, repeated until its
    target is met. A copy's place in the stream is that part of the source's
    total demand; the time at which the integral of the source's weight schedule
    reaches it is the copy's position. A document is taken whole, at most
    ``most_repeats`` times, so a source misses its target by half a document at
    most. Reruns give the same positions.

    Adds ``size``, ``source_size``, ``target``, ``taken`` (size times copies) and
    ``positions`` (an array from 0 to 1, one for each copy). A null source is a
    source of its own, last in order. Documents of size 0 are never taken.
    Repeated rows are documents like others, an empty table gives no rows, and
    columns named like the new ones are replaced.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    own = [c for c in docs.columns if c not in added]
    sized = docs.withColumn("__size", F.coalesce(size, F.lit(0)).cast("long")).select(*own, "__size")
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("__size").alias("source_size"))
    targets = source_targets(totals, shares, most_repeats).select(
        F.col("source").alias("__source"), "source_size", "target", "share"
    )
    placed = running_totals(sized, key, {"__before": F.col("__size")}, (source,))
    joined = placed.join(targets, placed[source].eqNullSafe(targets["__source"]))
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - rounds * F.col("source_size")
    once_more = (F.col("__before") + F.col("__size") / 2 <= rest).cast("int")
    copies = F.when(F.col("__size") > 0, F.least(rounds + once_more, F.lit(most_repeats))).otherwise(0).cast("int")
    middle = F.col("__before") + F.col("__size") / 2
    times = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("__copies"), F.lit(1))),
        lambda copy: _time_of(
            F.least(((copy - 1) * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)), F.col("share"), shares
        ),
    )
    return joined.withColumn("__copies", copies).select(
        *own,
        F.col("__size").alias("size"),
        "source_size",
        "target",
        (F.col("__size") * F.col("__copies")).alias("taken"),
        F.when(F.col("__copies") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(positioned: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by ``position``: files in order are the training order."""
    return positioned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def mixed_documents(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of ``docs`` in training order, as often as the mix takes them.

    Positions are computed without the texts, which are joined to them once, by a
    128-bit hash of the whole row, and then range-sorted. Rows that repeat as a whole are
    taken as often as all of them together.
    """
    row = {"__row": F.xxhash64(*docs.columns), "__check": F.xxhash64(F.lit(1), *docs.columns)}
    named = docs.withColumns(row)
    sizes = named.select(key, source, *row, F.coalesce(size, F.lit(0)).alias("__words"))
    places = training_positions(sizes, F.col("__words"), key, source).filter(F.size("positions") > 0)
    taken = places.groupBy(*row).agg(F.flatten(F.collect_list("positions")).alias("positions"))
    return in_training_order(named.dropDuplicates([*row]).join(taken, [*row])).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in order of first use."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return (
        training_positions(docs, F.col("words"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
    )
