"""Jobs over the current-state store and SQL views of the three zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from quotelake.contract import Contract
from quotelake.functions.values import from_text
from quotelake.operators import upsert, validate
from quotelake.operators.payload import KEYS, PARSED, with_parsed
from quotelake.plans import history
from quotelake.plans.common import quote_messages, stock_contract
from quotelake.presets import stock
from quotelake.session import run_dir, use_utc
from quotelake.sources import state as store
from quotelake.tables import read_table

NAMESPACE = f"{stock.SOURCE}:{stock.DATASET}"
COLUMNS = list(stock.REPORT_COLUMNS)


def state_rows(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    """The dumped current-state entries of the stock namespace as typed rows."""
    use_utc(spark)
    entries = read_table(spark, tables_dir, "state_entries")
    return store.entries_to_rows(entries, contract, NAMESPACE, stock.KEY)


def accepted_messages(spark: SparkSession, tables_dir: str, contract: Contract) -> DataFrame:
    """Topic messages accepted on their own, typed, with their topic position."""
    return validate.accepted_rows(quote_messages(spark, tables_dir), contract)


def _upsert(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    contract = stock_contract(spark, tables_dir)
    current = upsert.with_order(state_rows(spark, tables_dir, contract), upsert.STATE_SOURCE)
    new_rows = upsert.with_order(accepted_messages(spark, tables_dir, contract), upsert.MESSAGE_SOURCE)
    merged = upsert.merge_current(current, new_rows, stock.KEY, contract.names, rule)
    folder = f"{run_dir(spark, 'state-' + rule)}/state"
    merged.select(*contract.names).write.parquet(folder)
    return upsert.with_state_key(spark.read.parquet(folder), NAMESPACE, stock.KEY).select("_key", *COLUMNS)


def upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State entries merged with accepted messages: the newest version wins whole."""
    return _upsert(spark, tables_dir, "version")


def upsert_current_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State merged field by field: each field keeps its newest non-null value."""
    return _upsert(spark, tables_dir, "fields")


def upsert_current_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State merged by arrival: the last message to arrive wins, whatever its version."""
    return _upsert(spark, tables_dir, "arrival")


_SQL_TYPES = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "VARCHAR": StringType()}


def _descriptor_fields(spark: SparkSession, tables_dir: str, descriptor: str) -> list:
    """The fields of one SQL descriptor in position order, one per field name.

    Descriptors are small configuration rows, read on the driver once.
    """
    rows = (
        read_table(spark, tables_dir, "field_descriptors")
        .where((F.col("descriptor") == descriptor) & (F.col("schema_name") == stock.SOURCE))
        .where(F.col("table_name") == stock.DATASET)
        .orderBy("position")
        .collect()
    )
    seen: set[str] = set()
    fields = []
    for row in rows:
        if row["field_name"] not in seen:
            seen.add(row["field_name"])
            fields.append(row)
    return fields


_SQL_NAMES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "TIMESTAMP": "timestamp"}


def _hint_pattern(hint: str | None) -> str:
    """The descriptor's format hint as a Spark pattern: ``YYYY`` means the calendar year."""
    return (hint or "yyyy-MM-dd HH:mm:ss").replace("YYYY", "yyyy")


_INTS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_NUMS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT')"


def _strict_sql(v: str, kind: str, sql_type: str, hint: str | None) -> str:
    """SQL reading a JSON value as the descriptor's SQL type: BIGINT a JSON integer,
    DOUBLE a JSON number, VARCHAR a JSON string, TIMESTAMP a string in the hint."""
    text = f"(CASE WHEN {kind} = 'STRING' THEN try_variant_get({v}, '$', 'string') END)"
    if sql_type == "TIMESTAMP":
        return f"try_to_timestamp({text}, '{_hint_pattern(hint)}')"
    if sql_type == "BIGINT":
        return f"CASE WHEN {kind} IN {_INTS} THEN try_variant_get({v}, '$', 'bigint') END"
    if sql_type == "DOUBLE":
        return f"CASE WHEN {kind} IN {_NUMS} OR startswith({kind}, 'DECIMAL') THEN try_cast({v} AS double) END"
    return text


def topic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unvalidated topic as a typed table, one column per topic descriptor field.

    A value that is absent or does not convert is null, and so is every
    field of a message that is not a JSON object.
    """
    fields = _descriptor_fields(spark, tables_dir, "topic")
    messages = quote_messages(spark, tables_dir).select("msg_partition", "msg_offset", "value")
    mapped = sorted({f["mapping"] for f in fields if f["mapping"] is not None})
    keys = StructType([StructField(m, StringType()) for m in mapped])
    parsed = with_parsed(messages, Contract(stock.SOURCE, stock.DATASET, keys))
    kinds = parsed.selectExpr(
        "*", *[f"schema_of_variant(`{PARSED}`.`{m}`) AS `_kind{i}`" for i, m in enumerate(mapped)]
    )
    kind_of = {m: f"`_kind{i}`" for i, m in enumerate(mapped)}
    columns = []
    for f in fields:
        if f["mapping"] is None:
            value = f"CAST(NULL AS {_SQL_NAMES.get(f['sql_type'], 'string')})"
        else:
            v = f"`{PARSED}`.`{f['mapping']}`"
            value = _strict_sql(v, kind_of[f["mapping"]], f["sql_type"], f["format_hint"])
        columns.append(f"CASE WHEN `{KEYS}` IS NOT NULL THEN {value} END AS `{f['field_name']}`")
    return kinds.selectExpr("msg_partition", "msg_offset", *columns)


def topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed topic view with the topic position and the compact columns."""
    return topic_view(spark, tables_dir).select("msg_partition", "msg_offset", *COLUMNS)


def state_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state store as a table keyed by ticker, with its internal key."""
    use_utc(spark)
    fields = _descriptor_fields(spark, tables_dir, "state")
    entries = read_table(spark, tables_dir, "state_entries")
    prefix = f"{stock.SOURCE}:{stock.DATASET}:"
    under = entries.where(F.col("redis_key").startswith(prefix))
    columns = [F.col("redis_key").alias("_key")]
    for f in fields:
        if f["data_format"] == "raw":
            columns.append(F.substring("redis_key", len(prefix) + 1, 1 << 30).alias(f["field_name"]))
            continue
        if f["mapping"] is None:
            columns.append(F.lit(None).cast(_SQL_NAMES.get(f["sql_type"], "string")).alias(f["field_name"]))
            continue
        text = f"try_element_at(`fields`, '{f['mapping']}')"
        columns.append(from_text(text, _SQL_TYPES.get(f["sql_type"], StringType())).alias(f["field_name"]))
    return under.select(*columns)


def current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state view with its internal key and the compact columns."""
    return state_view(spark, tables_dir).select("_key", *COLUMNS)


def state_vs_processed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, whether the current state or the processed snapshot is newer."""
    state_side = state_view(spark, tables_dir).select(
        stock.KEY, from_text(f"`{stock.VERSION}`", TimestampType()).alias("state_process_date")
    )
    # The snapshot's greatest version per ticker is the history's greatest version.
    processed = history.raw_history(spark, tables_dir).groupBy(stock.KEY).agg(
        F.max(stock.VERSION).alias("processed_process_date")
    )
    both = state_side.withColumn("_s", F.lit(True)).join(
        processed.withColumn("_p", F.lit(True)), stock.KEY, "full_outer"
    )
    s, p = F.col("state_process_date"), F.col("processed_process_date")
    status = (
        F.when(F.col("_p").isNull(), "state_only")
        .when(F.col("_s").isNull(), "processed_only")
        .when(s.isNull() & p.isNull(), "same_version")
        .when(p.isNull() | (s > p), "state_newer")
        .when(s.isNull() | (p > s), "processed_newer")
        .otherwise("same_version")
    )
    return both.select(stock.KEY, "state_process_date", "processed_process_date", status.alias("status"))


ZONES_SQL = """
SELECT p.papel,
       p.process_date                        AS processed_version,
       p.cotacao                             AS processed_price,
       s.cotacao                             AS state_price,
       t.messages                            AS topic_messages,
       t.last_version                        AS topic_last_version
FROM (SELECT papel, max(process_date) AS process_date, max(cotacao) AS cotacao
      FROM quotesrc.stock GROUP BY papel) p
LEFT JOIN current_state s ON s.papel = p.papel
LEFT JOIN (SELECT papel, count(*) AS messages, max(process_date) AS last_version
           FROM stock_topic WHERE papel IS NOT NULL GROUP BY papel) t ON t.papel = p.papel
"""


def register_zone_views(spark: SparkSession, tables_dir: str) -> None:
    """Publish the processed table and register the topic and state views."""
    history.snapshot_processed(spark, tables_dir)
    topic_view(spark, tables_dir).createOrReplaceTempView("stock_topic")
    state_view(spark, tables_dir).createOrReplaceTempView("current_state")


def sql_over_zones(spark: SparkSession, tables_dir: str, sql: str = ZONES_SQL) -> DataFrame:
    """Ad-hoc SQL over the topic view, the current state view and the processed table."""
    register_zone_views(spark, tables_dir)
    return spark.sql(sql)


LEGACY_SEPARATOR = "."


def legacy_state_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State entries still under the legacy dotted namespace (``quotesrc.stock.<papel>``).

    Per legacy entry: its ticker, how many contract fields it lacks, its
    version, the current entry's version (``quotesrc:stock:<papel>``) and a
    status: orphan (no current entry), legacy_newer, current_newer or
    same_version. Null versions count as older than any version.
    """
    use_utc(spark)
    contract = stock_contract(spark, tables_dir)
    entries = read_table(spark, tables_dir, "state_entries")
    legacy_prefix = LEGACY_SEPARATOR.join([stock.SOURCE, stock.DATASET]) + LEGACY_SEPARATOR
    version_text = f"try_element_at(`fields`, '{stock.VERSION}')"
    field_names = F.array(*[F.lit(n) for n in contract.names if n != stock.KEY])
    legacy = entries.where(F.col("redis_key").startswith(legacy_prefix)).select(
        F.col("redis_key").alias("legacy_key"),
        F.expr(f"substring(redis_key, {len(legacy_prefix) + 1})").alias(stock.KEY),
        F.size(F.array_except(field_names, F.map_keys("fields"))).alias("missing_fields"),
        from_text(version_text, TimestampType()).alias("legacy_process_date"),
    )
    current = state_rows(spark, tables_dir, contract).select(
        stock.KEY, F.col(stock.VERSION).alias("current_process_date"), F.lit(True).alias("_current")
    )
    joined = legacy.join(current, stock.KEY, "left")
    old, new = F.col("legacy_process_date"), F.col("current_process_date")
    status = (
        F.when(F.col("_current").isNull(), "orphan")
        .when(old.isNull() & new.isNull(), "same_version")
        .when(new.isNull() | (old > new), "legacy_newer")
        .when(old.isNull() | (new > old), "current_newer")
        .otherwise("same_version")
    )
    return joined.select(
        stock.KEY, "legacy_key", "missing_fields", "legacy_process_date", "current_process_date", status.alias("status")
    )
