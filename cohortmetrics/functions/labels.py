"""Label normalization and label-set membership as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the Z categories (spaces, no-break and ideographic
# spaces, line and paragraph separators) plus the C0 controls tab to carriage
# return and NEL.  Spark's TRIM only strips ASCII spaces.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_SPACE = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_label(c: Column | str) -> Column:
    """NULL to '', trim Unicode white space, lower-case."""
    return F.lower(trim_unicode(F.coalesce(_col(c), F.lit(""))))


def normalize_label_keep_null(c: Column | str) -> Column:
    """Trim and lower-case, leaving NULL as NULL (comment types never match)."""
    return F.lower(trim_unicode(_col(c)))


def label_in(c: Column | str, labels: Iterable[str]) -> Column:
    """True when an already normalized label is in ``labels``; empty set matches nothing."""
    values = list(labels)
    if not values:
        return F.lit(False)
    return _col(c).isin(values)
