"""Linked patient identities: connected components of patient ids per tenant.

Nodes are the patient ids of live orders and live demographics records; an
edge joins an order's patient id to the patient id of each live
demographics record of the same order.  Components are found by iterated
min-label propagation with pointer jumping: every node repeatedly takes the
smallest label among itself and its neighbours, then the label of its
label, until no label changes.  Each round is a pair of joins and one
aggregation; its result is checkpointed to the shared checkpoint folder so
lineage stays short, and the only value brought to the driver per round is
the number of changed labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.operators.cohort import ORDER_KEYS, current_demographics, current_orders
from cohortmetrics.session import checkpoint_root
from cohortmetrics.sources.change_logs import ChangeLogs


def patient_graph(logs: ChangeLogs) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``(org_id, node)``, edges ``(org_id, src, dst)`` both ways."""
    orders = current_orders(logs).where(F.col("patient_id").isNotNull()).select(
        *ORDER_KEYS, F.col("patient_id").alias("a")
    )
    demo = current_demographics(logs).where(F.col("patient_id").isNotNull())
    demo_ids = demo.select("org_id", F.col("patient_id").alias("node"))
    nodes = orders.select("org_id", F.col("a").alias("node")).unionByName(demo_ids).distinct()
    pairs = (
        orders.join(demo.select(*ORDER_KEYS, F.col("patient_id").alias("b")), ORDER_KEYS, "inner")
        .where(F.col("a") != F.col("b"))
        .select("org_id", "a", "b")
    )
    edges = (
        pairs.select("org_id", F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(pairs.select("org_id", F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(org_id, node, component)`` where component is the smallest node id reachable."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = nodes.select("org_id", "node", F.col("node").alias("label")).checkpoint()
    while True:
        spread = edges.join(labels.withColumnRenamed("node", "src"), ["org_id", "src"]).select(
            "org_id", F.col("dst").alias("node"), "label"
        )
        lowest = labels.unionByName(spread).groupBy("org_id", "node").agg(F.min("label").alias("label"))
        hop = lowest.select("org_id", F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = lowest.join(hop, ["org_id", "label"], "left").select(
            "org_id", "node", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), ["org_id", "node"])
            .where(F.col("label") != F.col("old"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("org_id", "node", F.col("label").alias("component"))


def patient_link_components(logs: ChangeLogs) -> DataFrame:
    """Every patient id of a tenant with its component id and component size."""
    nodes, edges = patient_graph(logs)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("org_id", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, ["org_id", "component"]).select(
        "org_id",
        F.col("node").alias("patient_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
