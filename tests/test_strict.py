"""Messages and values that lenient parsers let through; all are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from quotelake.contract import Contract
from quotelake.operators import payload

BAD = ['{"a": 1} more', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', "{'a': 1}", '{"a": "x\ty"}', '{"a": NaN}', "[1]", "5", "", None, '{"a": 1}]', '{"a": 1}] [', '{"a": 1},"x"]', '{"a": 1, "a": 2}']


@pytest.fixture
def messages(spark):
    def build(values):
        rows = [(0, i, datetime(2020, 1, 1), value) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, value string")

    return build


def test_only_one_strict_object_is_a_message(messages):
    frame = messages([*BAD, ' {"a": 1} ', "{}"])
    assert [row.msg_offset for row in payload.parse_payload(frame).orderBy("msg_offset").collect()] == [len(BAD), len(BAD) + 1]
    contract = Contract("source", "dataset", StructType([StructField("a", StringType())]))
    assert payload.cast_to_contract(frame, contract).count() == 2


def test_a_number_does_not_end_in_a_newline(messages):
    contract = Contract("source", "dataset", StructType([StructField("n", LongType()), StructField("d", DecimalType(10, 2))]))
    frame = messages(['{"n": "12\\n", "d": "10.5\\n"}', '{"n": "12", "d": "10.5"}'])
    rows = payload.cast_to_contract(frame, contract).orderBy("msg_offset").collect()
    assert (rows[0].n, rows[0].d) == (None, None) and (rows[1].n, float(rows[1].d)) == (12, 10.5)
