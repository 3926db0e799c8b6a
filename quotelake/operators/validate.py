"""Contract checks and routing of messages to accepted rows or dead letters.

Every check is a column expression over the parsed message, so routing is
one narrow projection with no shuffle; batch judgement adds one partial
aggregate per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.functions.values import is_present
from quotelake.tables import settle
from quotelake.operators.payload import (
    ERRORS,
    KEYS,
    PARSED,
    POSITION,
    add_typed,
    field_value,
    is_object,
    with_parsed,
    with_typed,
)

MALFORMED = "malformed"
REQUIRED_NULL = "required_null"
UNEXPECTED_COLUMN = "unexpected_column"
CAST_FAILED = "cast_failed"
MISSING_COLUMN = "missing_column"
BATCH_REJECTED = "batch_rejected"


def missing_required(contract: Contract) -> Column:
    """Sorted required fields that are absent or JSON null."""
    flags = [F.when(~is_present(field_value(n)), F.lit(n)) for n in sorted(contract.required)]
    return F.array_except(F.array(*flags), F.array(F.lit(None).cast("string")))


def unexpected_keys(contract: Contract) -> Column:
    """Sorted, distinct top-level keys the contract does not name (exact match)."""
    return F.sort_array(F.array_except(F.col(KEYS), contract.names_array()))


def absent_fields(contract: Contract) -> Column:
    """Sorted contract fields that are not keys of the message at all."""
    return F.sort_array(F.array_except(contract.names_array(), F.col(KEYS)))


def _objects(messages: DataFrame, contract: Contract) -> DataFrame:
    return with_parsed(messages.select(*POSITION, "value"), contract).where(is_object())


def check_required(messages: DataFrame, contract: Contract) -> DataFrame:
    """Per JSON-object message, the sorted required fields absent or null."""
    return _objects(messages, contract).select(*POSITION, missing_required(contract).alias("missing"))


def check_unexpected(messages: DataFrame, contract: Contract) -> DataFrame:
    """Per JSON-object message, the sorted keys the contract does not name."""
    return _objects(messages, contract).select(*POSITION, unexpected_keys(contract).alias("unexpected"))


def check_presence(messages: DataFrame, contract: Contract) -> DataFrame:
    """Per JSON-object message, the sorted contract fields that are not keys at all."""
    return _objects(messages, contract).select(*POSITION, absent_fields(contract).alias("absent"))


def routed(
    messages: DataFrame,
    contract: Contract,
    keep: list[str] | None = None,
    typed: bool | list[str] = True,
    presence: bool = False,
) -> DataFrame:
    """Judge each message alone and add ``accepted``, ``reason`` and ``columns``.

    Reasons, first that applies: malformed (null, not JSON or not an object),
    required_null, unexpected_column, cast_failed (a required value that does
    not convert) and, when ``presence`` is on, missing_column (the legacy rule
    that every contract key appears). ``columns`` lists the fields behind the
    reason. With ``typed`` the contract's typed columns are kept too, or those
    that it names; an optional value that does not convert is null and does not reject.
    """
    names = typed if isinstance(typed, list) else contract.names if typed else []
    keep = list(messages.columns) if keep is None else keep
    source = messages.select(*dict.fromkeys([*keep, "value"]))
    keep = [c for c in keep if c not in contract.names]
    read = [n for n in contract.names if n in names or n in contract.required]
    parsed = with_typed(with_parsed(source, contract, read), contract, contract.required)
    required = F.array(*[F.lit(n) for n in contract.required])
    checks = parsed.select(
        "*",
        missing_required(contract).alias("_missing"),
        unexpected_keys(contract).alias("_unexpected"),
        F.array_intersect(F.col(ERRORS), required).alias("_failed"),
        absent_fields(contract).alias("_absent"),
    )
    steps = [
        (~is_object(), MALFORMED, F.array().cast("array<string>")),
        (F.size("_missing") > 0, REQUIRED_NULL, F.col("_missing")),
        (F.size("_unexpected") > 0, UNEXPECTED_COLUMN, F.col("_unexpected")),
        (F.size("_failed") > 0, CAST_FAILED, F.col("_failed")),
    ]
    if presence:
        steps.append((F.size("_absent") > 0, MISSING_COLUMN, F.col("_absent")))
    reason = F.when(steps[0][0], F.lit(steps[0][1]))
    columns = F.when(steps[0][0], steps[0][2])
    for test, name, cols in steps[1:]:
        reason = reason.when(test, F.lit(name))
        columns = columns.when(test, cols)
    columns = columns.otherwise(F.array().cast("array<string>"))
    out = checks.select(*keep, reason.alias("reason"), columns.alias("columns"), F.col(PARSED))
    judged = settle(out.withColumn("accepted", F.col("reason").isNull()))
    return add_typed(judged, contract, names).drop(PARSED) if names else judged.drop(PARSED)


def route_records(messages: DataFrame, contract: Contract) -> DataFrame:
    """Per message: accepted, the first reason that applies and the fields at fault."""
    return routed(messages, contract, keep=POSITION, typed=False).select(
        *POSITION, "accepted", "reason", "columns"
    )


def accepted_rows(messages: DataFrame, contract: Contract, keep: list[str] | None = None) -> DataFrame:
    """Messages accepted on their own, as typed contract columns (plus ``keep``)."""
    keep = ["msg_partition", "msg_offset", "msg_time"] if keep is None else keep
    rows = routed(messages, contract, keep=keep).where(F.col("accepted"))
    return rows.select(*keep, *contract.names)


def judge_batches(routed_rows: DataFrame, batch_col: str) -> DataFrame:
    """One row per batch: rows, invalid rows, whether accepted, sorted reasons."""
    return routed_rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("accepted")).alias("invalid"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    ).withColumn("accepted", F.col("invalid") == 0)


def route_batch(messages: DataFrame, contract: Contract, batch_col: str = "landing_file") -> DataFrame:
    """All or nothing per batch: one invalid message rejects the whole batch."""
    rows = routed(messages, contract, keep=[batch_col], typed=False)
    return judge_batches(rows, batch_col).select(batch_col, "rows", "invalid", "accepted", "reasons")


def apply_batch_policy(routed_rows: DataFrame, batch_col: str, broadcast_verdicts: bool = False) -> DataFrame:
    """All or nothing per batch: valid rows of a rejected batch get batch_rejected.

    Batches are the values of ``batch_col``; each is judged by one partial
    aggregate joined back on the batch column. ``broadcast_verdicts`` is for
    callers that know the number of batches is small (a stream trigger takes
    a bounded number of files); otherwise the join is left to adaptive
    execution, which broadcasts the verdicts only when they measure small.
    """
    verdict = routed_rows.groupBy(batch_col).agg(F.bool_and("accepted").alias("_batch_ok"))
    if broadcast_verdicts:
        verdict = F.broadcast(verdict)
    joined = routed_rows.join(verdict, routed_rows[batch_col].eqNullSafe(verdict[batch_col])).drop(verdict[batch_col])
    return joined.select(
        *[c for c in routed_rows.columns if c not in ("reason", "accepted")],
        F.when(F.col("_batch_ok"), F.col("reason"))
        .otherwise(F.coalesce("reason", F.lit(BATCH_REJECTED)))
        .alias("reason"),
        F.col("_batch_ok").alias("accepted"),
    )
