"""Column-level building blocks: labels, calendars, measures and pricing."""

from cohortmetrics.functions.dates import (
    is_weekend,
    local_date,
    month_label,
    prior_weekday,
    rolling_spine,
    weekday_spine,
)
from cohortmetrics.functions.labels import label_in, normalize_label, trim_unicode
from cohortmetrics.functions.measures import safe_pct
from cohortmetrics.functions.pricing import price_by_pattern

__all__ = [
    "is_weekend",
    "label_in",
    "local_date",
    "month_label",
    "normalize_label",
    "price_by_pattern",
    "prior_weekday",
    "rolling_spine",
    "safe_pct",
    "trim_unicode",
    "weekday_spine",
]
