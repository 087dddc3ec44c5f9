"""Report rules round-trip through a JSON mapping and change results as configured."""

import datetime as dt
import json

import pytest
from golden import golden_logs

from cohortmetrics.operators.metrics import report_measures
from cohortmetrics.rules import DEFAULT_RULES, ReportRules, load_rules


def test_round_trip(tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(DEFAULT_RULES.to_mapping()))
    assert load_rules(path) == DEFAULT_RULES


def test_unknown_setting_fails():
    with pytest.raises(ValueError, match="unknown"):
        ReportRules.from_mapping({"timezone": "UTC"})


def test_configured_labels_change_counts(spark):
    rules = ReportRules.from_mapping({"denied": ["rejected"], "unassigned": ["", "unassigned", "agent_2"]})
    day = dt.date(2024, 1, 8)
    r = report_measures(golden_logs(spark), rules, day, day).where("org_id = 'org_a'").first()
    # o2's ' Denied ' status no longer counts; o4's two rows become unassigned.
    assert r.denial_count == 2
    assert r.allotted_cases_pct == round(2 / 7 * 100, 1)
    assert r.non_allotted_mrns == "m4a, m4b, p2, p3"
