"""Message routing and casting checked against a plain-Python reading of the rules."""

from __future__ import annotations

import decimal
import json
from collections import Counter

import pytest
from pyspark.sql.types import DecimalType, LongType, TimestampType

from quotelake.contract import contract_from_json
from quotelake.operators import validate
from quotelake.plans.common import stock_contract
from quotelake.tables import read_table
from tests.brute import route, to_type


def _messages(spark, folder):
    return read_table(spark, folder, "quote_messages").select("msg_partition", "msg_offset", "value").collect()


def test_typed_conversion_cases():
    assert to_type("123", LongType()) == 123
    assert to_type(7, LongType()) == 7
    assert to_type(decimal.Decimal("7.0"), LongType()) is None
    assert str(to_type(decimal.Decimal("1.005"), DecimalType(10, 2))) == "1.01"
    assert to_type("2020-02-31 00:00:00", TimestampType()) is None


def _same_value(text, value):
    if value is None:
        return text is None
    if isinstance(value, bool):
        return text == ("true" if value else "false")
    if isinstance(value, (int, decimal.Decimal)):
        return text is not None and decimal.Decimal(text) == decimal.Decimal(value)
    if isinstance(value, str):
        return text == value
    return text is not None and json.loads(text) == json.loads(json.dumps(value, default=str), parse_float=decimal.Decimal)


def test_routing_types_the_named_columns_alone(spark):
    fields = [("papel", "string", False), ("cotacao", "decimal(10,2)", False), ("nro_acoes", "long", True), ("setor", "string", True)]
    schema = {"type": "struct", "fields": [{"name": n, "type": t, "nullable": o, "metadata": {}} for n, t, o in fields]}
    contract = contract_from_json("made", "up", json.dumps(schema))
    # messages made up for the test
    values = [
        '{"papel":"A","cotacao":1.005,"nro_acoes":"7","setor":"S"}', '{"papel":"A","cotacao":"x","nro_acoes":7}',
        '{"papel":null,"nro_acoes":7}', '{"papel":"A","cotacao":1,"z":1,"b":2}', '{"papel":"A"', None,
    ]
    messages = spark.createDataFrame([(v,) for v in values], "value string")
    some = validate.routed(messages, contract, typed=["papel", "nro_acoes"])
    assert set(some.columns) == {"value", "accepted", "reason", "columns", "papel", "nro_acoes"}
    every = validate.routed(messages, contract).select(*some.columns)
    assert Counter(map(str, some.collect())) == Counter(map(str, every.collect()))
    assert [(r.reason, r.columns) for r in some.collect()] == [
        (None, []), ("cast_failed", ["cotacao"]), ("required_null", ["cotacao", "papel"]),
        ("unexpected_column", ["b", "z"]), ("malformed", []), ("malformed", []),
    ]
