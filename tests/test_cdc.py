"""Current-state rules on small made-up logs."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortmetrics.operators.cdc import compact_log, current_state, merge_versions
from cohortmetrics.sources.change_logs import STATUS_LOG

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def status_rows(spark, rows):
    data = [(o, org, s, at(t), seq, u, ct) for o, org, s, t, seq, u, ct in rows]
    return spark.createDataFrame(data, STATUS_LOG.schema)


def live(df):
    return {(r.org_id, r.order_id): r.master_auth_status for r in current_state(df, "order_id").collect()}


def test_newest_version_rules(spark):
    rows = [
        # NULL timestamp loses to any timestamp
        ("a", "t1", "old", 1, 1, "x", "INSERT"),
        ("a", "t1", "null ts", None, 9, "z", "UPDATE"),
        # equal timestamp: sequence decides; equal sequence: uuid decides
        ("b", "t1", "seq1", 5, 1, "z", "INSERT"),
        ("b", "t1", "seq2", 5, 2, "a", "UPDATE"),
        ("c", "t1", "uuid a", 5, 1, "a", "INSERT"),
        ("c", "t1", "uuid b", 5, 1, "b", "UPDATE"),
        # deleted, then revived by a later insert
        ("d", "t1", "first", 1, 1, "a", "INSERT"),
        ("d", "t1", None, 2, 1, "a", "DELETE"),
        ("d", "t1", "revived", 3, 1, "a", "INSERT"),
        # only the exact text DELETE is a tombstone
        ("e", "t1", "lower delete", 1, 1, "a", "delete"),
        ("f", "t1", "null type", 1, 1, "a", None),
        # a deleted key stays deleted
        ("g", "t1", "gone", 1, 1, "a", "INSERT"),
        ("g", "t1", None, 2, 1, "a", "DELETE"),
        # tenants are separate; a NULL tenant belongs to none
        ("h", "t1", "tenant one", 1, 1, "a", "INSERT"),
        ("h", "t2", "tenant two", 1, 1, "a", "INSERT"),
        ("h", None, None, 9, 1, "a", "DELETE"),
    ]
    got = live(status_rows(spark, rows))
    assert got == {
        ("t1", "a"): "old",
        ("t1", "b"): "seq2",
        ("t1", "c"): "uuid b",
        ("t1", "d"): "revived",
        ("t1", "e"): "lower delete",
        ("t1", "f"): "null type",
        ("t1", "h"): "tenant one",
        ("t2", "h"): "tenant two",
    }


def test_merge_keeps_tombstones_and_ignores_late_older_versions(spark):
    state = compact_log(status_rows(spark, [("a", "t1", None, 5, 1, "a", "DELETE")]), "order_id")
    late = status_rows(spark, [("a", "t1", "approved", 3, 1, "a", "INSERT")])
    merged = merge_versions(state, late, "order_id")
    assert live(merged) == {}
    twice = merge_versions(merged, late, "order_id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000), st.integers(2, 5))
def test_any_batch_split_gives_the_same_state(spark, seed, batches):
    from golden import STATUSES, version

    rows = [(o, "org_a", s, *version(v), ct) for o, s, v, ct in STATUSES]
    rng = random.Random(seed)
    arrivals = rows + rng.sample(rows, 3)  # a few replays
    rng.shuffle(arrivals)
    cuts = sorted(rng.sample(range(1, len(arrivals)), batches - 1))
    pieces = [arrivals[a:b] for a, b in zip([0, *cuts], [*cuts, len(arrivals)])]
    state = spark.createDataFrame([], STATUS_LOG.schema)
    for piece in pieces:
        state = merge_versions(state, spark.createDataFrame(piece, STATUS_LOG.schema), "order_id")
    assert live(state) == live(spark.createDataFrame(rows, STATUS_LOG.schema))
