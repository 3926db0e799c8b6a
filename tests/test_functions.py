"""Text and pt-BR value rules, and typed conversion of JSON values, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampType

from quotelake.functions import ptbr, text
from quotelake.functions.values import from_variant


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_fold_and_normalize_labels(spark):
    labels = ["Vol $ méd (2m)", "EV / EBITDA", "Div Br/ Patrim", "Cres. Rec (5a)", "Nº", "a   b"]
    folded = one_col(spark, labels, text.fold_accents)
    assert folded[0] == "Vol $ med (2m)"
    names = one_col(spark, folded, text.normalize_label)
    assert names == ["vol_med_2m", "ev_ebitda", "div_br_patrim", "cres_rec_5a", "no", "a__b"]


def test_fold_deletes_dots_and_keeps_unfoldable_letters(spark):
    assert one_col(spark, ["Ação S.A.", "Øl ß ł", "ﬁ", None], text.fold_accents) == ["Acao SA", "Øl ß ł", "fi", None]
    assert text.fold_text(text.fold_text("Ação S.A.")) == text.fold_text("Ação S.A.")


def test_clean_cell_text(spark):
    values = ["\n\t PNB N1  ", "  ", "a  b", None, "\n"]
    assert one_col(spark, values, text.clean_cell_text) == ["PNB N1", None, "a  b", None, None]


def test_null_sentinels(spark):
    assert one_col(spark, ["-", "-1", "-3,5%", None], ptbr.null_sentinel) == [None, "-1", "-3,5%", None]


def test_parse_dates(spark):
    got = one_col(spark, ["1/2/2020", "09/10/2020", "31/02/2020", "2020-10-09", None], ptbr.parse_date)
    assert got == [dt.datetime(2020, 2, 1), dt.datetime(2020, 10, 9), None, None, None]


def test_parse_integers(spark):
    got = one_col(spark, ["13.044.500.000", "-1.200", "1,5", "", "99999999999999999999", None], ptbr.parse_integer)
    assert got == [13044500000, -1200, None, None, None, None]


def test_parse_decimals(spark):
    got = one_col(spark, ["1.234,56", "-3,5%", "12.5", "1,005", "100.000.000,00", "abc", None], ptbr.parse_decimal)
    assert got == [Decimal("1234.56"), Decimal("-3.50"), Decimal("125.00"), Decimal("1.01"), None, None, None]


def test_from_variant_rules(spark):
    # Made-up message fields covering each JSON kind.
    rows = [
        ('{"n": 7, "d": 1.005, "t": "2020-10-09 12:00:00", "s": "x"}',),
        ('{"n": "7", "d": "12.5", "t": "2020-10-09", "s": 5}',),
        ('{"n": 7.0, "d": 123456789.5, "t": "2020-02-31 00:00:00", "s": null}',),
        ('{"n": 12345678901234567890, "d": true, "t": "09/10/2020"}',),
    ]
    df = spark.createDataFrame(rows, "value string").select(
        F.from_json("value", "struct<n:variant,d:variant,t:variant,s:variant>").alias("m")
    )
    out = df.select(
        from_variant("m.n", LongType()).alias("n"),
        from_variant("m.d", DecimalType(10, 2)).alias("d"),
        from_variant("m.t", TimestampType()).alias("t"),
        from_variant("m.s", StringType()).alias("s"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (7, Decimal("1.01"), dt.datetime(2020, 10, 9, 12), "x"),
        (7, Decimal("12.50"), dt.datetime(2020, 10, 9), None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_cell_cleaning_agrees_with_python(spark):
    # Made-up cell texts with every kind of edge white space.
    spaces = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0        　"
    values = [f"{c}x y{c}" for c in spaces] + [spaces, "​x"]
    assert one_col(spark, values, text.clean_cell_text) == [text.clean_text(v) for v in values]
