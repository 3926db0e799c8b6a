"""Jobs over the price history and its versions: rolling risk, table changes, active tickers, scrape runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.operators import validate
from quotelake.plans import history
from quotelake.plans.common import stock_contract
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import topic
from quotelake.tables import read_table

#: Sketches with 2**13 registers: the standard error is below 1 %.
SKETCH_BITS = 13
#: Groups of equal size that stocks are sorted into by their price-earnings ratio.
RATIO_GROUPS = 5
RATIO = "indicadores_fundamentalistas_pl"
VALUE_BACKTEST_SQL = f"""
WITH panel AS ({history.MONTHLY_PANEL_SQL}),
     n AS (SELECT *, lead(return_pct) OVER (PARTITION BY papel ORDER BY month) AS next_return FROM panel),
     b AS (SELECT *, 1 + 5 * (rank() OVER (PARTITION BY month ORDER BY {RATIO}) - 1) // count(*) OVER (PARTITION BY month) AS bucket
           FROM n WHERE {RATIO} > 0 AND month < (SELECT max(month) FROM panel)),
     g AS (SELECT month, bucket, count(*) AS tickers, avg({RATIO}) AS avg_pl, avg(next_return) AS next_return_pct
           FROM b GROUP BY month, bucket)
SELECT *, 100 * (coalesce(product(1 + next_return_pct / 100) OVER (PARTITION BY bucket ORDER BY month), 1) - 1) AS growth_pct
FROM g
"""
#: Minutes without a message after which a scrape run is over.
RUN_GAP = 5


def rolling_risk(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Volatility and drawdown of every ticker over the ``days`` calendar days up to each day with a price.

    The history is first reduced to one row per ticker and day, so a ticker's series is
    short however many versions it has; one shuffle serves both windows.
    """
    closes = history.daily_close(spark, tables_dir).select(stock.KEY, "day", "close")
    by_day = Window.partitionBy(stock.KEY).orderBy(F.unix_date("day"))
    price, before = F.col("close").cast("double"), F.lag("close").over(by_day).cast("double")
    returns = closes.withColumn("return", F.try_divide(100 * (price - before), before))
    recent = by_day.rangeBetween(1 - days, 0)
    rows = returns.select(
        stock.KEY, "day", "close", F.count(F.lit(1)).over(recent).alias("days"),
        F.stddev_samp("return").over(recent).alias("volatility_pct"), F.max("close").over(recent).alias("high"),
    )
    high = F.col("high").cast("double")
    return rows.withColumn("drawdown_pct", F.try_divide(100 * (price - high), high))


def value_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cheap stocks beat dear ones: the next month's return of each fifth by price-earnings ratio.

    Bucket 1 holds a month's cheapest stocks; equal ratios share a bucket, and ratios
    of zero or less take no part. ``growth_pct`` compounds a bucket's returns up to the
    month. Stocks are first counted by month and ratio, so ranking a month sorts its
    distinct ratios, not its stocks.
    """
    by_month = Window.partitionBy(stock.KEY).orderBy("month")
    panel = history.monthly_panel(spark, tables_dir).select(
        "month", F.col(RATIO).alias("ratio"), F.lead("return_pct").over(by_month).alias("next"), F.lead("month").over(by_month).alias("later")
    )
    ratios = panel.filter("ratio > 0 AND later IS NOT NULL").groupBy("month", "ratio").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("next").alias("returns"), F.count("next").alias("known")
    )
    month = Window.partitionBy("month")
    cheaper = F.sum("tickers").over(month.orderBy("ratio")) - F.col("tickers")
    ranked = ratios.withColumns({"cheaper": cheaper, "all": F.sum("tickers").over(month)})
    groups = ranked.groupBy("month", F.expr(f"int(1 + {RATIO_GROUPS} * cheaper div all)").alias("bucket")).agg(
        F.sum("tickers").alias("tickers"),
        (F.sum(F.col("ratio").cast("double") * F.col("tickers")) / F.sum("tickers")).alias("avg_pl"),
        F.try_divide(F.sum("returns"), F.sum("known")).alias("next_return_pct"),
    )
    so_far = F.product(1 + F.col("next_return_pct") / 100).over(Window.partitionBy("bucket").orderBy("month"))
    return groups.withColumn("growth_pct", 100 * (F.coalesce(so_far, F.lit(1.0)) - 1))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns table ``old`` into ``new``: rows to add and to remove, with how many copies.

    Both are compared as multisets over all columns, nulls equal. ``changed_fields`` lists the
    columns whose values differ between the key's old and new rows; it is empty where only
    one table has the key. The values of fields are compared for changed keys only.
    """
    names = old.columns
    both = old.withColumn("__side", F.lit(-1)).unionByName(new.withColumn("__side", F.lit(1)))
    changed = both.groupBy(*names).agg(F.sum("__side").alias("__more")).filter("__more <> 0")
    keys = changed.select(F.col(key).alias("__key")).distinct()

    def values(name: str, side: int) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("__side") == side, F.struct(name))))

    differs = [F.when(values(name, -1) != values(name, 1), F.lit(name)) for name in sorted(names)]
    present = F.count_distinct("__side") == 2
    fields = both.join(keys, both[key].eqNullSafe(keys["__key"]), "left_semi").groupBy(F.col(key).alias("__key")).agg(
        F.when(present, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_fields")
    )
    return changed.join(fields, changed[key].eqNullSafe(fields["__key"])).select(
        F.when(F.col("__more") > 0, "added").otherwise("removed").alias("change"), F.abs("__more").alias("copies"), *names, "changed_fields"
    )


def landed_runs(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    """The typed rows of later scrape runs whose landed file is valid as a whole."""
    routed = validate.routed(read_table(spark, tables_dir, "topic_runs"), contract)
    return validate.apply_batch_policy(routed, "landing_file").filter("accepted").select(*contract.names)


def processed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later scrape runs change in the processed table, written with all columns for copies to follow."""
    contract = stock_contract(spark, tables_dir)
    before = history.raw_history(spark, tables_dir, contract)
    after = before.unionByName(landed_runs(spark, tables_dir, contract))
    folder = f"{run_dir(spark, 'processed-changes')}/changes"
    table_changes(history.snapshot(before), history.snapshot(after), stock.KEY).write.parquet(folder)
    return spark.read.parquet(folder).select(
        "change", "copies", stock.KEY, stock.VERSION, "empresa", "cotacao", "nro_acoes", "changed_fields"
    )


def daily_sketches(rows: DataFrame, group: str, item: str, time: str) -> DataFrame:
    """A sketch of the distinct items and the row count of each group and UTC day: all that later questions need."""
    dated = rows.filter(F.col(time).isNotNull()).groupBy(group, F.to_date(time).alias("day"))
    return dated.agg(F.hll_sketch_agg(item, SKETCH_BITS).alias("sketch"), F.count(F.lit(1)).alias("rows"))


def distinct_in_windows(sketches: DataFrame, group: str, lengths: list[int]) -> DataFrame:
    """Approximate distinct items of each group in the last days before every calendar day, from daily sketches."""
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = F.explode(F.expr("sequence(first, last)"))
    # the calendar has one row per day, and joins every group's first to last possible day
    groups = sketches.select(group).distinct().join(F.broadcast(span)).select(group, days.alias("day"))
    filled = groups.unionByName(sketches, allowMissingColumns=True).groupBy(group, "day").agg(
        F.first("sketch", ignorenulls=True).alias("sketch"), F.sum("rows").alias("rows")
    )
    ordered = Window.partitionBy(group).orderBy(F.unix_date("day"))
    counted = filled
    for length in lengths:
        recent = ordered.rangeBetween(1 - length, 0)
        counted = counted.withColumns(
            {f"__sketch{length}": F.hll_union_agg("sketch").over(recent), f"__rows{length}": F.sum("rows").over(recent)}
        )
    answers = [
        F.struct(
            F.lit(length).alias("window_days"), F.hll_sketch_estimate(f"__sketch{length}").cast("double").alias("approx"),
            F.col(f"__rows{length}").alias("rows"),
        )
        for length in lengths
    ]
    return counted.select(group, "day", F.explode(F.array(*answers)).alias("w")).select(group, "day", "w.*").filter("rows > 0")


def active_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of tickers each sector had in the 7, 30 and 90 days up to every day of the history."""
    folder = f"{run_dir(spark, 'ticker-sketches')}/daily"
    daily_sketches(history.raw_history(spark, tables_dir), "setor", stock.KEY, stock.VERSION).write.parquet(folder)
    return distinct_in_windows(spark.read.parquet(folder), "setor", [7, 30, 90]).withColumnRenamed("approx", "approx_tickers")


def scrape_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's scrape runs: messages that follow each other within five minutes.

    Every trigger reports all runs anew, so a late message that closes a gap joins two
    runs that were reported apart. The state holds the positions of each run's messages.
    """
    use_utc(spark)
    root, contract = run_dir(spark, "scrape-runs"), stock_contract(spark, tables_dir)
    topic.land_topic(read_table(spark, tables_dir, "topic_runs"), f"{root}/topic")
    stream = topic.read_topic_stream(spark, f"{root}/topic", files_per_batch=500)
    judged = validate.routed(stream, contract, keep=["topic", "msg_partition", "msg_offset", "msg_time"])
    message = F.struct("msg_partition", "msg_offset", "accepted", F.when(F.col("accepted"), F.col(stock.KEY)).alias("ticker"))
    runs = judged.groupBy("topic", F.session_window("msg_time", f"{RUN_GAP} minutes")).agg(
        F.min("msg_time").alias("started_at"), F.max("msg_time").alias("ended_at"), F.collect_set(message).alias("sent")
    )
    report = runs.select(
        "topic", "started_at", "ended_at", F.size("sent").cast("long").alias("messages"),
        F.size(F.filter("sent", lambda m: ~m.accepted)).cast("long").alias("rejected"),
        F.size(F.array_distinct(F.array_compact(F.transform("sent", lambda m: m.ticker)))).cast("long").alias("tickers"),
    )
    query = (
        report.writeStream.outputMode("complete")
        .foreachBatch(lambda rows, _: rows.write.mode("overwrite").parquet(f"{root}/report"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(report.schema).parquet(f"{root}/report")
