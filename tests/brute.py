"""A plain-Python reading of the message rules, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

from pyspark.sql.types import DecimalType, LongType, StringType, TimestampType

INT = re.compile(r"^-?[0-9]+\Z")
NUM = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")
TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?)?\Z")


def parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def to_type(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, LongType):
        if isinstance(v, bool):
            return None
        if isinstance(v, int) or (isinstance(v, str) and INT.match(v)):
            n = int(v)
            return n if -(2**63) <= n < 2**63 else None
        return None
    if isinstance(dtype, DecimalType):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, decimal.Decimal)) or (isinstance(v, str) and NUM.match(v)):
            d = decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            return d if abs(d) < 10 ** (dtype.precision - dtype.scale) else None
        return None
    if isinstance(dtype, TimestampType):
        if not isinstance(v, str):
            return None
        m = TS.match(v)
        if not m:
            return None
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
        h = int(m.group(5) or 0)
        mi = int(m.group(6) or 0)
        s = int(m.group(7) or 0)
        frac = m.group(8) or ""
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        try:
            return dt.datetime(y, mo, d, h, mi, s, micros)
        except ValueError:
            return None
    if isinstance(dtype, StringType):
        return v if isinstance(v, str) else None
    return None


def route(value, contract):
    """(reason, columns, typed dict) for one message."""
    obj = parse(value)
    if obj is None:
        return "malformed", [], None
    typed = {n: to_type(obj.get(n), contract.type_of(n)) for n in contract.names}
    missing = sorted(n for n in contract.required if obj.get(n) is None)
    unexpected = sorted(set(k for k in obj if k not in contract.names))
    failed = sorted(n for n in contract.required if obj.get(n) is not None and typed[n] is None)
    if missing:
        return "required_null", missing, typed
    if unexpected:
        return "unexpected_column", unexpected, typed
    if failed:
        return "cast_failed", failed, typed
    return None, [], typed
