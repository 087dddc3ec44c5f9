"""Price a scan by the first matching pattern rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmetrics.functions.labels import trim_unicode
from cohortmetrics.functions.measures import MONEY
from cohortmetrics.rules import PriceRule


def price_by_pattern(name: Column | str, rules: Sequence[PriceRule]) -> Column:
    """Dollar price of a regimen name as decimal(18,2).

    The name is trimmed; rules are tried in order and the first whose
    case-insensitive pattern is found anywhere in it sets the price.  NULL,
    blank or unmatched names give 0.  Evaluated as a native CASE WHEN chain.
    """
    text = trim_unicode(F.col(name) if isinstance(name, str) else name)
    expr = None
    for rule in rules:
        hit = text.rlike("(?i)(?:" + rule.pattern + ")")
        value = F.lit(rule.price).cast(MONEY)
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    zero = F.lit(0).cast(MONEY)
    if expr is None:
        return zero
    return F.coalesce(expr.otherwise(zero), zero)
