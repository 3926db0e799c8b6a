"""Typing of extracted text records by the site's pt-BR rules.

The rules run in order: dash sentinels to null, the two date fields,
integer prefixes, decimal prefixes, then the percent renames. Each field's
rule is one column expression, so a bad value nulls only its own field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from quotelake.contract import Contract
from quotelake.functions.ptbr import null_sentinel_sql, parse_date_sql, parse_decimal_sql, parse_integer_sql
from quotelake.presets.stock import TypingRules

PERC = "_perc"


def rule_of(name: str, rules: TypingRules) -> str:
    """The rule that types a scraped field: date, integer, decimal or text."""
    if name in rules.date_fields:
        return "date"
    if name.startswith(rules.integer_prefixes):
        return "integer"
    if name.startswith(rules.decimal_prefixes):
        return "decimal"
    return "text"


def typed_text_sql(text: str, rule: str, decimal_type: str = "decimal(10,2)") -> str:
    """SQL applying one rule to the SQL of a text that had its sentinel removed."""
    if rule == "date":
        return parse_date_sql(text)
    if rule == "integer":
        return parse_integer_sql(text)
    if rule == "decimal":
        return parse_decimal_sql(text, decimal_type)
    return text


def scraped_name(field: str, rules: TypingRules) -> str:
    """The record key a contract field is scraped under (percent fields lack _perc)."""
    if field.endswith(PERC) and field[: -len(PERC)] in rules.percent_fields:
        return field[: -len(PERC)]
    return field


def renamed(key: str, rules: TypingRules) -> str:
    """The typed field name of a record key: percent fields gain the _perc suffix."""
    return key + PERC if key in rules.percent_fields else key


def treat_fields(
    records: DataFrame,
    contract: Contract,
    rules: TypingRules,
    record_col: str = "record",
    version: str = "process_date",
    keep: list[str] | None = None,
) -> DataFrame:
    """Type each record into the contract's columns.

    Text fields keep their text after the sentinel rule; the version column
    comes from the record's own scrape time. ``keep`` columns pass through.
    """
    keep = ["page_id"] if keep is None else keep
    columns = []
    for field in contract.names:
        if field == version:
            columns.append(f"`{version}` AS `{field}`")
            continue
        dtype = contract.type_of(field)
        key = scraped_name(field, rules)
        text = null_sentinel_sql(f"try_element_at(`{record_col}`, '{key}')")
        decimal = dtype.simpleString() if isinstance(dtype, DecimalType) else "decimal(10,2)"
        value = typed_text_sql(text, rule_of(key, rules), decimal)
        columns.append(f"CAST({value} AS {dtype.simpleString()}) AS `{field}`")
    return records.selectExpr(*[f"`{c}`" for c in keep], *columns)
