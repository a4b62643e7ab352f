"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.functions.calendar import local_date, local_minute, open_days, slot_minute
from slotwise.functions.durations import label_minutes, minutes_text
from slotwise.functions.formatting import brl, form_encode, uri_component_encode
from slotwise.functions.phones import is_valid_mask, mask_phone
from slotwise.functions.text import clean, collapse, is_blank_or_space
from slotwise.operators.catalog import fan_out_fixed_list
from slotwise.operators.reviews import age_days, age_label, initials

AS_OF = dt.datetime(2024, 3, 12, 17, 0, tzinfo=dt.timezone.utc)


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw, cleaned, collapsed", [
    ("<b>oi</b>", "boi/b", "boi/b"),
    (None, "", ""),
    ("  a \t b  ", "a \t b", "a b"),
    (" 　x  y﻿", "x  y", "x y"),
    ("<>", "", ""),
    (" \u0085x\u0085 ", "\u0085x\u0085", "\u0085x\u0085"),
    ("a\r\n\r\nb", "a\r\n\r\nb", "a b"),
])
def test_clean_and_collapse(spark, raw, cleaned, collapsed):
    assert one(spark, raw, clean) == cleaned
    assert one(spark, raw, collapse) == collapsed
    assert one(spark, cleaned, clean) == cleaned
    assert one(spark, collapsed, collapse) == collapsed


def test_blank_or_space(spark):
    assert one(spark, " \t", is_blank_or_space)
    assert not one(spark, " a", is_blank_or_space)


@pytest.mark.parametrize("raw, masked, valid", [
    ("11900001234", "(11) 90000-1234", True),
    ("1130001234", "(11) 30001-234", True),
    ("113000123", "(11) 30001-23", False),
    ("+55 11 90000-1234", "(55) 11900-0012", True),
    ("abc", "", False),
    (None, "", False),
    ("12", "12", False),
    ("123", "(12) 3", False),
])
def test_phone_mask(spark, raw, masked, valid):
    assert one(spark, raw, mask_phone) == masked
    assert one(spark, raw, lambda c: is_valid_mask(mask_phone(c))) is valid
    assert one(spark, masked, mask_phone) == masked


@pytest.mark.parametrize("label, minutes", [
    ("120 min", 120.0), ("120min", 0.0), ("Consulte", 0.0), ("1d", 0.0), ("1.5 h", 1.5),
    (".5 h", 0.5), ("-30 min", -30.0), ("0x1A min", 0.0), ("1e3 min", 0.0), (" 45 min", 0.0), (None, 0.0),
])
def test_duration_labels(spark, label, minutes):
    assert one(spark, label, label_minutes) == minutes


def test_minutes_text(spark):
    assert one(spark, 45.0, minutes_text, "double") == "45"
    assert one(spark, 1.5, minutes_text, "double") == "1.5"
    assert one(spark, 0.0001, minutes_text, "double") == "0.0001"
    assert one(spark, 12345678.25, minutes_text, "double") == "12345678.25"
    assert one(spark, 0.1, minutes_text, "double") == "0.1"


@pytest.mark.parametrize("price, label", [
    ("1234.50", "R$ 1.234,50"), ("0.00", "R$ 0,00"), ("-5.25", "-R$ 5,25"),
    ("1234567.89", "R$ 1.234.567,89"), (None, None),
])
def test_currency(spark, price, label):
    assert one(spark, price, lambda c: brl(c.cast("decimal(12,2)"))) == label


def test_url_encodings(spark):
    assert one(spark, "a b!", uri_component_encode) == "a%20b!"
    assert one(spark, "a b!", form_encode) == "a+b%21"
    assert one(spark, "x/y+z~'()*é", uri_component_encode) == "x%2Fy%2Bz~'()*%C3%A9"
    assert one(spark, "20240116T220000Z/20240117T000000Z", form_encode) == "20240116T220000Z%2F20240117T000000Z"


@pytest.mark.parametrize("name, expected", [
    (" ana  de lima", "AD"), ("Érica", "É"), ("", ""), (None, ""), ("😀 feliz", "😀F"), ("ßa b", "SSB"),
])
def test_initials(spark, name, expected):
    assert one(spark, name, initials) == expected


@pytest.mark.parametrize("hours, label", [
    (23, "hoje"), (24, "ontem"), (29 * 24, "há 29 dias"), (30 * 24, "há 1 mês"), (364 * 24, "há 12 meses"),
    (365 * 24, "há 1 ano"), (800 * 24, "há 2 anos"), (-5, "hoje"),
])
def test_review_age_labels(spark, hours, label):
    created = AS_OF - dt.timedelta(hours=hours)
    df = spark.createDataFrame([(created,)], "x timestamp")
    assert df.select(age_label(age_days(F.col("x"), AS_OF))).first()[0] == label


def test_unknown_review_age(spark):
    df = spark.createDataFrame([(None,)], "x timestamp")
    assert df.select(age_label(age_days(F.col("x"), AS_OF))).first()[0] == "recentemente"


def test_calendar_from_a_tuesday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 16),)], "d date")
    days = df.select(open_days(F.col("d")).alias("days")).first()["days"]
    assert len(days) == 15 and days[0] == dt.date(2024, 1, 16) and days[-1] == dt.date(2024, 2, 3)
    assert all(d.weekday() not in (6, 0) for d in days)


def test_local_clock_per_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 16, 17, 0, tzinfo=dt.timezone.utc), "America/Sao_Paulo"),
                                (dt.datetime(2024, 1, 16, 2, 30, tzinfo=dt.timezone.utc), "America/Manaus")],
                               "t timestamp, z string")
    rows = df.select(local_date("t", "z").alias("d"), local_minute("t", "z").alias("m")).collect()
    assert (rows[0].d, rows[0].m) == (dt.date(2024, 1, 16), 14 * 60)
    assert (rows[1].d, rows[1].m) == (dt.date(2024, 1, 15), 22 * 60 + 30)


@pytest.mark.parametrize("text, minute", [("9:00", 540), ("09:30", 570), ("19:00", 1140), ("abc", None), ("", None), ("09:00\n", None)])
def test_slot_minutes(spark, text, minute):
    assert one(spark, text, slot_minute) == minute


def test_fixed_list_fan_out(spark):
    keys = spark.createDataFrame([(1,), (2,)], "business_id bigint")
    fixed = spark.createDataFrame([(0, "a"), (2, "c"), (2, "d")], "seed_pos int, v string")
    rows = sorted(tuple(r) for r in fan_out_fixed_list(keys, fixed, "seed_pos").select("business_id", "seed_pos", "v").collect())
    assert rows == [(1, 0, "a"), (1, 2, "c"), (1, 2, "d"), (2, 0, "a"), (2, 2, "c"), (2, 2, "d")]
    empty = fixed.limit(0)
    assert fan_out_fixed_list(keys, empty, "seed_pos").count() == 0


def test_date_index_with_a_line_feed_selects_nothing(spark):
    from slotwise.operators.sessions import DIGITS

    assert [one(spark, arg, lambda c: c.rlike(DIGITS)) for arg in ("3", "3\n", "-3", "")] == [True, False, False, False]
