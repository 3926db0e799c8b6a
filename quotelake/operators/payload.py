"""Topic payloads: decode, parse and cast JSON messages by contract.

A message is read twice by the JSON reader, never by Python: once for its
top-level keys (``json_object_keys``, null unless the text is a JSON object)
and once into a struct holding each contract field as a VARIANT, which keeps
the JSON kind and exact digits of the value. Absent, null and extra keys stay
distinct, and checks and casts are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.contract import Contract
from quotelake.functions.values import variant_sql

PARSED = "_msg"
KEYS = "_keys"
ERRORS = "cast_errors"
CORRUPT = "_corrupt_record"
POSITION = ["msg_partition", "msg_offset"]


def decode_payload(messages: DataFrame) -> DataFrame:
    """Message text with its topic position; key, headers and landing columns dropped.

    A binary payload (as a Kafka source gives) is decoded as UTF-8.
    """
    value = F.col("value")
    if dict(messages.dtypes).get("value") == "binary":
        value = value.cast("string")
    return messages.select("msg_partition", "msg_offset", "msg_time", value.alias("value"))


def _variants(names: list[str]) -> Column:
    """The fields ``names`` of a message, one variant each."""
    return F.from_json(F.col("value"), "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">")


def with_parsed(messages: DataFrame, contract: Contract, names: list[str] | None = None) -> DataFrame:
    """Add the message's top-level keys and its contract fields (or only ``names``) as variants.

    ``_keys`` is null when the text is null, not strict JSON (a repeated key
    isn't either) or not one JSON object;
    ``_msg`` holds one variant per field (null when absent), found
    by exact, case-sensitive name.
    """
    return messages.withColumn(KEYS, F.when(_one_value(), F.json_object_keys(F.col("value")))).withColumn(
        PARSED, _variants(contract.names if names is None else names)
    )


def typed_rows(messages: DataFrame, contract: Contract, keep: list[str]) -> DataFrame:
    """Messages known to be JSON objects as ``keep`` and the other contract columns, typed."""
    names = [n for n in contract.names if n not in keep]
    return add_typed(messages.select(*keep, _variants(names).alias(PARSED)), contract, names).drop(PARSED)


def _one_value() -> Column:
    """True where the text is exactly one strict JSON value.

    The other JSON functions also take single quotes, raw control characters, NaN
    and text after the value. So the text is read as the first of two list elements;
    the second is its own hash, which no text can hold by chance. A text that closes
    the list early, or brings more elements, has something else there.
    """
    own_hash = F.hex(F.xxhash64("value"))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"'), own_hash, F.lit('"]')))
    return F.coalesce(F.try_variant_get(listed, "$[1]", "string") == own_hash, F.lit(False))


def is_object() -> Column:
    """True for rows whose text parsed as a JSON object."""
    return F.col(KEYS).isNotNull()


def field_value(name: str) -> Column:
    """The VARIANT value of one contract field of the parsed message (null when absent)."""
    return F.col(PARSED).getField(name)


def _field_sql(name: str) -> str:
    return f"`{PARSED}`.`{name}`"


def _kind_name(i: int) -> str:
    return f"_kind{i}"


def with_typed(parsed: DataFrame, contract: Contract, names: list[str] | None = None) -> DataFrame:
    """Add one typed column per contract field (or per name in ``names``) and
    the sorted names of those that failed.

    The steps are separate projections, so each variant's kind and typed
    value is computed once per row and each generated method stays small.
    """
    names = contract.names if names is None else names
    typed = add_typed(parsed, contract, names)
    flags = ", ".join(
        f"CASE WHEN {_field_sql(n)} IS NOT NULL AND NOT is_variant_null({_field_sql(n)}) AND `{n}` IS NULL "
        f"THEN '{n}' END"
        for n in sorted(names)
    )
    return typed.withColumn(ERRORS, F.expr(f"array_except(array({flags}), array(CAST(NULL AS string)))"))


def add_typed(parsed: DataFrame, contract: Contract, names: list[str]) -> DataFrame:
    """Add the typed contract columns ``names`` read from the parsed message.

    Each field's kind is one column of its own projection, used by its
    conversion; a job that selects only some of the columns computes only
    those.
    """
    kinds = parsed.selectExpr(
        "*", *[f"schema_of_variant({_field_sql(n)}) AS `{_kind_name(i)}`" for i, n in enumerate(names)]
    )
    return kinds.selectExpr(
        *[f"`{c}`" for c in parsed.columns],
        *[
            f"{variant_sql(_field_sql(n), contract.type_of(n), f'`{_kind_name(i)}`')} AS `{n}`"
            for i, n in enumerate(names)
        ],
    )


def parse_payload(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, as ordered keys and a key-to-text map.

    Strings are unescaped, numbers keep their value, booleans read true or
    false, objects and arrays are JSON text and JSON null is a null value.
    """
    parsed = messages.where(_one_value()).select(*POSITION, F.from_json(F.col("value"), "map<string,variant>").alias("m"))
    objects = parsed.where(F.col("m").isNotNull())
    return objects.select(
        *POSITION,
        F.map_keys("m").alias("keys"),
        F.transform_values("m", lambda k, v: v.cast("string")).alias("fields"),
    )


def cast_to_contract(messages: DataFrame, contract: Contract, keep: list[str] | None = None) -> DataFrame:
    """Parsed messages as the contract's typed columns plus the fields that failed.

    Rows whose text is not a JSON object are dropped; extra keys are ignored.
    ``keep`` names input columns carried through (the topic position by default).
    """
    keep = POSITION if keep is None else keep
    parsed = with_parsed(messages.select(*keep, "value"), contract).where(is_object())
    typed = with_typed(parsed, contract)
    return typed.select(*keep, *contract.names, ERRORS)


# A place outside back quotes: an even number of them follows.
_UNQUOTED = r"(?=[^`]*(?:`[^`]*`[^`]*)*$)"
# A type name stands at the start, after a field's name or as a list's element type, and ends there.
_TYPE = r"(?<=^|: |ARRAY<)(?:%s)(?=$|[,>])" + _UNQUOTED

# Variant type names mapped to the names a JSON schema inference reports; field names stay as they are.
_KIND_RULES = [
    (_TYPE % r"DECIMAL\([0-9]+,0\)|TINYINT|SMALLINT|INT|BIGINT", "bigint"),
    (_TYPE % r"DECIMAL\([0-9]+,[0-9]+\)|DOUBLE|FLOAT", "double"),
    (_TYPE % "BOOLEAN", "boolean"),
    (_TYPE % "STRING|VOID|VARIANT|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY", "string"),
    ("OBJECT<" + _UNQUOTED, "struct<"),
    ("ARRAY<" + _UNQUOTED, "array<"),
    ("([:,]) " + _UNQUOTED, "$1"),
    ("`(`?)", "$1"),
]


def _kind_to_type(kind: Column) -> Column:
    for pattern, replacement in _KIND_RULES:
        kind = F.regexp_replace(kind, pattern, replacement)
    return kind


def infer_payload_schema(messages: DataFrame, batch_col: str = "landing_file") -> DataFrame:
    """Profile each batch: one inferred JSON type per top-level key.

    Integers give bigint, numbers with a fraction double, booleans boolean,
    objects a struct of their merged keys, and strings, conflicting kinds or
    all-null keys string. A batch holding a non-null value that is not strict
    JSON also reports ``_corrupt_record``; JSON that is not an object adds nothing.
    """
    valid = _one_value()
    corrupt = F.create_map(F.lit(CORRUPT), F.lit(None).cast("struct<v:variant,t:string>"))
    fields = F.map_zip_with(
        F.from_json("value", "map<string,variant>"),
        F.from_json("value", "map<string,string>"),
        lambda k, v, t: F.struct(v.alias("v"), t.alias("t")),
    )
    known = messages.where(F.col("value").isNotNull())
    entries = known.select(batch_col, F.explode(F.when(valid, fields).otherwise(corrupt)).alias("field", "e"))
    kind = F.schema_of_variant(F.col("e.v"))
    text = F.col("e.t")
    present = F.col("e.v").isNotNull() & ~F.is_variant_null(F.col("e.v"))
    is_int = present & (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.startswith("DECIMAL")) & ~text.rlike(
        "[.eE]"
    )
    is_num = present & (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"))
    is_obj = present & kind.startswith("OBJECT")
    is_arr = present & kind.startswith("ARRAY")
    stats = entries.groupBy(batch_col, "field").agg(
        F.count_if(present).alias("n"),
        F.count_if(is_int).alias("ints"),
        F.count_if(is_num).alias("nums"),
        F.count_if(present & (kind == "BOOLEAN")).alias("bools"),
        F.count_if(is_obj).alias("objs"),
        F.count_if(is_arr).alias("arrs"),
        F.schema_of_variant_agg(F.when(is_obj | is_arr, F.col("e.v"))).alias("nested"),
    )
    inferred = F.when(F.col("n") == 0, "string")
    inferred = inferred.when(F.col("ints") == F.col("n"), "bigint")
    inferred = inferred.when(F.col("nums") == F.col("n"), "double")
    inferred = inferred.when(F.col("bools") == F.col("n"), "boolean")
    inferred = inferred.when(
        (F.col("objs") == F.col("n")) | (F.col("arrs") == F.col("n")), _kind_to_type(F.col("nested"))
    )
    inferred = inferred.otherwise("string")
    return stats.select(batch_col, "field", inferred.alias("type"))
