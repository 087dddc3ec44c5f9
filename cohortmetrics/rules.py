"""Report rules: label sets, price patterns, time zone and window lengths.

Every job takes a :class:`ReportRules`; the defaults describe the standard
prior-authorization report.  Label sets are compared after normalization
(see :func:`cohortmetrics.functions.labels.normalize_label`), so they are
stored lower-cased here.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from decimal import Decimal
from pathlib import Path

# Characters a word pattern must not touch on either side: ASCII letters,
# digits and underscore, the same boundary a regex engine with ASCII-only
# word characters uses.
_WORD_CHAR = "[A-Za-z0-9_]"


def word(text: str) -> str:
    """Regex matching ``text`` as a whole word with an ASCII-only boundary."""
    return f"(?<!{_WORD_CHAR}){text}(?!{_WORD_CHAR})"


@dataclass(frozen=True)
class PriceRule:
    """One scan price rule: a case-insensitive Java regex and a dollar price."""

    pattern: str
    price: Decimal


# Scan price rules in priority order (first match wins), all case-insensitive:
# pet 5500; mri 3000; the word ct or "computed tomography" 1000; the word nm or
# "nuclear" 2000; mammo 300; the word us or "ultrasound" 300; xray or x-ray 300.
DEFAULT_PRICE_RULES: tuple[PriceRule, ...] = (
    PriceRule("pet", Decimal("5500")),
    PriceRule("mri", Decimal("3000")),
    PriceRule(word("ct") + "|computed tomography", Decimal("1000")),
    PriceRule(word("nm") + "|nuclear", Decimal("2000")),
    PriceRule("mammo", Decimal("300")),
    PriceRule(word("us") + "|ultrasound", Decimal("300")),
    PriceRule("xray|x-ray", Decimal("300")),
)


@dataclass(frozen=True)
class ReportRules:
    """Settings that change report results."""

    time_zone: str = "Asia/Kolkata"
    authorized: tuple[str, ...] = ("approved",)
    nar: tuple[str, ...] = ("no_auth_required",)
    pending: tuple[str, ...] = ("pending",)
    denied: tuple[str, ...] = ("denied", "rejected")
    denial_comment_types: tuple[str, ...] = ("denial",)
    unassigned: tuple[str, ...] = ("", "unassigned")
    lookback_days: int = 30
    rolling_days: int = 30
    month_suffix: str = "summary"
    skip_weekends: bool = True
    require_cases: bool = True
    price_rules: tuple[PriceRule, ...] = field(default=DEFAULT_PRICE_RULES)

    def __post_init__(self) -> None:
        for name in ("authorized", "nar", "pending", "denied", "denial_comment_types", "unassigned"):
            labels = getattr(self, name)
            object.__setattr__(self, name, tuple(label.lower() for label in labels))
        if self.lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")

    @classmethod
    def from_mapping(cls, settings: Mapping) -> "ReportRules":
        """Rules from a plain mapping (e.g. parsed JSON); absent keys keep their defaults.

        ``price_rules`` is a list of ``{"pattern": ..., "price": ...}`` in
        priority order; label sets are lists of strings.
        """
        known = {f.name for f in fields(cls)}
        unknown = set(settings) - known
        if unknown:
            raise ValueError(f"unknown report settings: {sorted(unknown)}")
        values = {}
        for name, value in settings.items():
            if name == "price_rules":
                value = tuple(PriceRule(r["pattern"], Decimal(str(r["price"]))) for r in value)
            elif isinstance(value, list):
                value = tuple(value)
            values[name] = value
        return cls(**values)

    def to_mapping(self) -> dict:
        """A JSON-ready mapping that :meth:`from_mapping` reads back."""
        out = {}
        for f in fields(self):
            value = getattr(self, f.name)
            if f.name == "price_rules":
                value = [{"pattern": r.pattern, "price": str(r.price)} for r in value]
            elif isinstance(value, tuple):
                value = list(value)
            out[f.name] = value
        return out


def load_rules(path: str | Path) -> ReportRules:
    """Read report rules from a JSON file on the machine that builds the plan."""
    return ReportRules.from_mapping(json.loads(Path(path).read_text()))


DEFAULT_RULES = ReportRules()
