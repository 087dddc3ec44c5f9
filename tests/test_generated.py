"""Pricing and label normalization against plain-Python versions on generated strings."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from cohortmetrics.functions.labels import normalize_label
from cohortmetrics.functions.pricing import price_by_pattern
from cohortmetrics.rules import DEFAULT_PRICE_RULES

# Unicode white space (the White_Space property).
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"

pieces = st.sampled_from(
    ["ct", "CT", "Ct", "nm", "NM", "us", "US", "pet", "PeT", "mri", "mammo", "xray", "x-ray", "X-RAY",
     "nuclear", "ultrasound", "computed tomography", "_", "é", "a", "1", "/", "-", " ", "\u3000", "\xa0", "cta"]
)
names = st.lists(pieces, max_size=6).map("".join)


def python_price(name):
    if name is None:
        return Decimal(0)
    text = name.strip(WHITE)
    for rule in DEFAULT_PRICE_RULES:
        if re.search(rule.pattern, text, re.IGNORECASE | re.ASCII):
            return rule.price
    return Decimal(0)


def python_label(value):
    return ("" if value is None else value).strip(WHITE).lower()


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=40))
def test_price_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    got = [r[0] for r in df.select(price_by_pattern("v", DEFAULT_PRICE_RULES)).collect()]
    assert got == [python_price(v).quantize(Decimal("0.01")) for v in values]


labels = st.lists(st.sampled_from(list(WHITE) + ["A", "b", "_", "é", "Approved", "PENDING", "\x1f"]), max_size=8).map("".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), labels), min_size=1, max_size=40))
def test_label_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == [python_label(v) for v in values]
