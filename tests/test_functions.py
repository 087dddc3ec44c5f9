"""Scalar operators on small made-up vectors, also under a non-UTC session zone."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmetrics.functions.dates import (
    is_weekend,
    local_date,
    month_label,
    prior_weekday,
    rolling_spine,
    weekday_spine,
)
from cohortmetrics.functions.labels import normalize_label
from cohortmetrics.functions.measures import safe_pct
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.rules import DEFAULT_PRICE_RULES
from cohortmetrics.sources.report_store import normalize_stored_date


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_safe_pct(spark):
    df = spark.createDataFrame([(4, 7), (1, 16), (23, 80), (0, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(safe_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [57.1, 6.3, 28.7, None, 12.5]


PRICES = [
    ("PET/CT", 5500),
    ("competency", 5500),
    ("CT and MRI", 3000),
    ("NM SPECT/CT", 1000),
    ("éct", 1000),
    ("nuclear stress", 2000),
    ("Mammogram", 300),
    ("xray", 300),
    ("X-Ray chest", 300),
    ("US abdomen", 300),
    ("Computed Tomography", 1000),
    ("CTA neck", 0),
    ("CT_chest", 0),
    ("sinus", 0),
    ("   ", 0),
    ("", 0),
    (None, 0),
]


def test_price_by_pattern(spark):
    df = one_col(spark, [p[0] for p in PRICES], T.StringType())
    got = [r[0] for r in df.select(price_by_pattern("v", DEFAULT_PRICE_RULES)).collect()]
    assert got == [Decimal(p[1]).quantize(Decimal("0.01")) for p in PRICES]


def test_normalize_label_strips_unicode_space(spark):
    values = [" Approved ", "DENIED ", "　pending", " no_auth_required\t", None, ""]
    got = [r[0] for r in one_col(spark, values, T.StringType()).select(normalize_label("v")).collect()]
    assert got == ["approved", "denied", "pending", "no_auth_required", "", ""]


def test_stored_dates(spark):
    rows = [
        (45299.75, None),
        (None, " 2024-01-08 "),
        (None, "1/8/2024"),
        (30000.0, None),
        (60000.0, None),
        (None, "45299"),
        (None, "2024-1-8"),
        (None, "1/8/24"),
        (None, ""),
        (None, "2025-04-31"),
        (None, "total"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "n double, t string")
    got = [r[0] for r in df.select(normalize_stored_date("n", "t")).collect()]
    d = dt.date(2024, 1, 8)
    assert got == [d, d, d] + [None] * 9


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_local_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        utc = dt.timezone.utc
        instants = [
            dt.datetime(2024, 1, 7, 18, 30, tzinfo=utc),
            dt.datetime(2024, 1, 8, 18, 29, 59, tzinfo=utc),
            dt.datetime(2024, 1, 8, 18, 30, tzinfo=utc),
            None,
        ]
        df = one_col(spark, instants, T.TimestampType())
        got = [r[0] for r in df.select(local_date("v", "Asia/Kolkata")).collect()]
        assert got == [dt.date(2024, 1, 8), dt.date(2024, 1, 8), dt.date(2024, 1, 9), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_helpers(spark):
    days = [dt.date(2024, 1, d) for d in (6, 7, 8, 9)]
    df = one_col(spark, days, T.DateType())
    got = df.select(prior_weekday("v"), is_weekend("v"), month_label("v")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 1, 5)] * 3 + [dt.date(2024, 1, 8)]
    assert [r[1] for r in got] == [True, True, False, False]
    assert got[0][2] == "2024-01_summary"


def test_spines(spark):
    span = [r[0] for r in weekday_spine(spark, dt.date(2024, 1, 5), dt.date(2024, 1, 9)).collect()]
    assert span == [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    assert weekday_spine(spark, dt.date(2024, 1, 9), dt.date(2024, 1, 5)).count() == 0
    rolling = [r[0] for r in rolling_spine(spark, dt.date(2024, 1, 8), 4).collect()]
    assert rolling == [dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    assert rolling_spine(spark, dt.date(2024, 1, 8), 0).count() == 0
