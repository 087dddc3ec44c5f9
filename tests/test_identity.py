"""Patient components against a brute-force union-find over the same live rows."""

from collections import defaultdict

from compare import duck_connection

from cohortmetrics.operators.identity import connected_components
from cohortmetrics.plans import jobs
from cohortmetrics.plans.reference_sql import PRELUDE, SQL_DIR


def brute_force_components(con):
    prelude = (SQL_DIR / PRELUDE).read_text()
    nodes = con.sql(
        prelude + " SELECT DISTINCT org_id, patient_id FROM live_orders WHERE patient_id IS NOT NULL"
        " UNION SELECT DISTINCT org_id, patient_id FROM live_demo WHERE patient_id IS NOT NULL"
    ).fetchall()
    edges = con.sql(
        prelude + " SELECT o.org_id, o.patient_id, d.patient_id FROM live_orders o JOIN live_demo d"
        " ON d.org_id = o.org_id AND d.order_id = o.order_id"
        " WHERE o.patient_id IS NOT NULL AND d.patient_id IS NOT NULL"
    ).fetchall()
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for org, a, b in edges:
        ra, rb = find((org, a)), find((org, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for group in members.values():
        smallest = min(p for _, p in group)
        for org, p in group:
            out[(org, p)] = (smallest, len(group))
    return out


def test_components_match_union_find(spark, tables_dir):
    got = {
        (r.org_id, r.patient_id): (r.component_id, r.component_size)
        for r in jobs.patient_link_components(spark, tables_dir).collect()
    }
    assert got == brute_force_components(duck_connection(tables_dir))


def test_long_chain_converges(spark):
    # A made-up path graph a0 - a1 - ... - a39 plus a separate pair.
    chain = [("t", f"a{i:02d}", f"a{i + 1:02d}") for i in range(39)]
    pairs = chain + [("t", "z1", "z2")]
    rows = pairs + [(o, b, a) for o, a, b in pairs]
    edges = spark.createDataFrame(rows, "org_id string, src string, dst string")
    nodes = edges.select("org_id", edges.src.alias("node")).distinct()
    comps = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert {comps[f"a{i:02d}"] for i in range(40)} == {"a00"}
    assert comps["z2"] == "z1"
