"""Per-batch schema profiling compared with Spark's own JSON schema inference."""

from __future__ import annotations

import pytest

from quotelake.operators import payload


def test_only_invalid_json_is_corrupt(spark):
    # Made-up messages; each is a batch of its own.
    values = ["[1,2]", "5", None, '{"a": 1}', "{'a': 1}", '{"a": 1} tail', '{"a": NaN}', ""]
    messages = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "landing_file string, value string")
    got = {tuple(r) for r in payload.infer_payload_schema(messages).collect()}
    assert got == {("3", "a", "bigint")} | {(str(i), "_corrupt_record", "string") for i in (4, 5, 6, 7)}


def test_nested_keys_named_like_types_survive(spark):
    text = '{"a": {"DATE": 1, "INT": "x", "b, c: INT": 2.5, "k`q": [1], "OBJECT<": [{"BOOLEAN": true, "n": null}]}}'
    messages = spark.createDataFrame([("0", text)], "landing_file string, value string")
    want = "struct<DATE:bigint,INT:string,OBJECT<:array<struct<BOOLEAN:boolean,n:string>>,b, c: INT:double,k`q:array<bigint>>"
    assert [row.type for row in payload.infer_payload_schema(messages).collect()] == [want]
