"""Quality rules: documents whose statistics lie far from those of their language and source.

What is usual is estimated robustly, by the minimum covariance determinant: the mean
and covariance of those three quarters of a group's documents that lie closest
together. Everything is SQL expressions, aggregations and joins of narrow rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.mixing import word_count
from quotelake.session import run_dir
from quotelake.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Words of a usual text that are added to every document's, so that a short one doesn't stray by chance.
PRIOR_WORDS = 50
#: Differences below these spreads are no reason to reject: log word length, log symbols, repeated lines and words per word.
LEAST_SPREAD = (0.03, 0.02, 0.02, 0.06)
#: Groups with fewer documents are judged with others of their language, then with all others.
LEAST_GROUP = 200
#: Part of a group that the estimates rest on, and what makes their covariance that of normal data in four dimensions.
CORE, CORRECTION = 0.75, 1.487
#: Squared distance that one in 100,000 documents exceeds by chance.
FARTHEST = 28.5
MOST_STEPS = 10
_AXES = range(len(LEAST_SPREAD))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that the text holds at least twice."""

    def window(word: Column, place: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, place + step) for step in range(1, WINDOW)])

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: x.hash.eqNullSafe(F.get(ordered, i + 1).hash) | x.hash.eqNullSafe(F.get(ordered, i - 1).hash))
        return F.sort_array(F.transform(twice, lambda x: x.place))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, _let(_let(F.sort_array(placed), places), covered)).otherwise(0)

    full = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), window)
    return _let(full, count)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text, 0 for a null one.

    Words stand between ASCII white space. ``word_chars``: their code points;
    ``n_symbols``: characters that prose rarely needs; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in five-word windows that
    occur at least twice.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": word_count(whole),
        "word_chars": F.length(whole) - F.regexp_count(whole, F.lit(SPACE)),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _let(F.array_remove(F.split(whole, f"{SPACE}+"), ""), _repeated_words),
    }
    return {name: value.cast("long") for name, value in counts.items()}


def _axes() -> list[Column]:
    """The counts as four rates that are roughly normal in clean text."""
    size = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / size),
        F.log1p(F.col("n_symbols") / size),
        F.col("n_dup_lines") / size,
        F.col("n_repeat_words") / size,
    ]


def _grouped(usable: DataFrame) -> DataFrame:
    """The group that judges each language and source: its own, its language's small ones, or all that remain."""
    pairs = usable.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = pairs.filter(F.col("n") < LEAST_GROUP).groupBy("lang").agg(F.sum("n").alias("of_lang"))
    joined = pairs.join(small.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
    name = F.when(F.col("n") >= LEAST_GROUP, F.to_json(F.struct("lang", "source", F.lit(1).alias("own")))).when(
        F.col("of_lang") >= LEAST_GROUP, F.to_json(F.struct("lang"))
    )
    return joined.select(F.col("lang").alias("l"), F.col("source").alias("s"), F.coalesce(name, F.lit("rest")).alias("group"))


def _fit(means: list[Column], covariance: Callable[[int, int], Column]) -> tuple[list[Column], Column]:
    """Mean, inverse Cholesky factor (row by row) and log determinant of a covariance matrix, as columns."""
    lower: dict[tuple[int, int], Column] = {}
    inverse: dict[tuple[int, int], Column] = {}
    for i in _AXES:
        for j in range(i + 1):
            rest = covariance(i, j)
            for k in range(j):
                rest = rest - lower[i, k] * lower[j, k]
            lower[i, j] = F.sqrt(rest) if i == j else rest / lower[j, j]
        inverse[i, i] = 1 / lower[i, i]
        for j in range(i):
            total = lower[i, j] * inverse[j, j]
            for k in range(j + 1, i):
                total = total + lower[i, k] * inverse[k, j]
            inverse[i, j] = -total / lower[i, i]
    log_det = -2 * sum((F.log(inverse[i, i]) for i in _AXES), F.lit(0.0))
    factors = [inverse[i, j].alias(f"f{i}{j}") for i in _AXES for j in range(i + 1)]
    return [*[mean.alias(f"m{i}") for i, mean in enumerate(means)], *factors], log_det.alias("log_det")


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the fit beside it."""
    total = F.lit(0.0)
    for i in _AXES:
        part = sum((F.col(f"f{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group's rows, one fit per start."""
    pairs = [(i, j) for i in _AXES for j in range(i + 1)]
    sums = rows.groupBy("group", "start").agg(
        *[F.avg(f"x{i}").alias(f"a{i}") for i in _AXES], *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs]
    )

    def covariance(i: int, j: int) -> Column:
        return F.col(f"c{i}{j}") * CORRECTION + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)

    columns, log_det = _fit([F.col(f"a{i}") for i in _AXES], covariance)
    return sums.select("group", "start", *columns, log_det)


def usual_statistics(rows: DataFrame) -> DataFrame:
    """Where each ``group`` of rows (``x0`` to ``x3``) has its core: the fit with the least determinant.

    Two starts, one from medians and quartiles and one from all rows, are improved in
    turn: a step keeps the ``CORE`` part of the rows that lie closest and estimates
    again, which never raises the determinant. The steps end when none falls any more.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "usual")
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _AXES])

    def spread(i: int, j: int) -> Column:
        quarter = F.col(f"q{i}")
        return F.pow((quarter[2] - quarter[0]) / 1.349, F.lit(2.0)) + LEAST_SPREAD[i] ** 2 if i == j else F.lit(0.0)

    columns, log_det = _fit([F.col(f"q{i}")[1] for i in _AXES], spread)
    fits = quartiles.select("group", F.lit(0).alias("start"), *columns, log_det).unionByName(_estimate(rows.withColumn("start", F.lit(1))))
    last = None
    for step in range(MOST_STEPS):
        fits.write.parquet(f"{folder}/{step}")
        fits = spark.read.parquet(f"{folder}/{step}")
        total = fits.agg(F.sum("log_det")).first()[0]
        if step > 1 and (total is None or total >= last - 1e-3 * max(1.0, abs(last))):
            break
        last = total or 0.0
        scored = rows.join(fits, "group").withColumn("distance", _distance())
        core = scored.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        fits = _estimate(scored.join(core, ["group", "start"]).filter("distance <= reach"))
    return fits.groupBy("group").agg(F.min_by(F.struct(*[c for c in fits.columns if c != "group"]), F.struct("log_det", "start")).alias("fit")).select("group", "fit.*")


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics of every document, and whether to keep it.

    ``base_failed`` marks texts with fewer than 10 words or with more than a fifth of
    them in repeated passages. Of the others, those are rejected whose word length,
    symbols, repeated lines and repeated words together lie too far from what is usual
    in their language and source (``distance``, squared). Length alone is no reason.

    Returns one row for each of ``docs``: ``doc_id``, the counts of
    :func:`text_statistics`, ``base_failed``, ``distance`` (null where ``base_failed``)
    and ``kept``. Texts are read once; all later steps use the counts. A null text has no
    words and fails. A null language or source is one of its own; small groups are
    judged together, and where fewer than ``LEAST_GROUP`` documents are left for that,
    ``distance`` is null and they are kept. Repeated rows count each time; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality")
    counted = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
        *[value.alias(name) for name, value in text_statistics(F.col(text)).items()],
    )
    counted.write.parquet(f"{folder}/counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = spark.read.parquet(f"{folder}/counts").withColumn("base_failed", failed)
    placed = counted.withColumns({f"x{i}": axis for i, axis in enumerate(_axes())})
    groups = _grouped(placed.filter("NOT base_failed"))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    rows = placed.join(groups, same, "left")
    usable = rows.filter("NOT base_failed").select("group", *[f"x{i}" for i in _AXES])
    large = usable.groupBy("group").count().filter(F.col("count") >= LEAST_GROUP).select("group")
    judged = rows.join(usual_statistics(usable.join(large, "group")), "group", "left")
    distance = F.when(~F.col("base_failed"), _distance())
    return judged.withColumn("distance", distance).select(
        "doc_id", *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document of the documents table."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
