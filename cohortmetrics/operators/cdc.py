"""Change-data-capture state: version ranking, current state, compaction, merging.

A key's newest version wins by ``source_timestamp``, then
``change_sequence_number``, then ``uuid``, all descending, a NULL field
ranking lowest.  The key is live unless its newest version's change type is
exactly ``DELETE``.  Versions with a NULL tenant belong to no tenant.

Top-1 per key is a ``row_number() == 1`` filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a key with millions of versions sends at most one row per input partition
across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmetrics.session import checkpoint_root

VERSION_ORDER = ("source_timestamp", "change_sequence_number", "uuid")
CHANGE_COLUMNS = VERSION_ORDER + ("change_type",)
TENANT = "org_id"


def newest_first() -> list[Column]:
    """Sort expressions that put a key's newest version first."""
    return [F.col(c).desc_nulls_last() for c in VERSION_ORDER]


def is_tombstone(change_type: str = "change_type") -> Column:
    """Only the exact text DELETE is a tombstone; NULL and any other text are live."""
    return F.col(change_type).eqNullSafe(F.lit("DELETE"))


def newest_versions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key, tombstones included."""
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return log.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def current_state(log: DataFrame, key: str, keep_change_columns: bool = False, newest_only: bool = False) -> DataFrame:
    """Live rows of a change log per ``(org_id, key)``.

    The tenant filter runs before ranking, so one tenant's versions never
    affect another's.  Ranking runs before the tombstone filter, so a deleted
    key stays deleted until a newer version revives it.  ``newest_only`` says
    that the log has one version per key, which then needs no ranking.
    """
    newest = log.where(F.col(TENANT).isNotNull())
    if not newest_only:
        newest = newest_versions(newest, [TENANT, key])
    live = newest.where(~is_tombstone())
    return live if keep_change_columns else live.drop(*CHANGE_COLUMNS)


def leading_versions(log: DataFrame, key: str, seen: str) -> DataFrame:
    """Versions that were the newest of their ``(org_id, key)`` once they were seen, tombstones kept.

    ``seen`` is the column that says when a version became known.  Versions seen
    together are first reduced to their newest, so a key has at most one row per
    value of ``seen``, however often it changes.  A version that an earlier seen
    one outranks never leads.
    """
    newest = newest_versions(log.where(F.col(TENANT).isNotNull()), [TENANT, key, seen])
    version = F.struct(*VERSION_ORDER)
    so_far = Window.partitionBy(TENANT, key).orderBy(seen)
    return newest.withColumn("_best", F.max(version).over(so_far)).where(version.eqNullSafe(F.col("_best"))).drop("_best")


def compact_log(log: DataFrame, key: str) -> DataFrame:
    """One newest version per ``(org_id, key)`` with all columns, tombstones kept.

    A NULL tenant forms its own group.  Applying the current-state rule to the
    result gives the same live rows as applying it to the full log.
    """
    return newest_versions(log, [TENANT, key])


def merge_versions(state: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge a batch of change records into a compacted state.

    The result holds the newest version per ``(org_id, key)`` of both inputs,
    tombstones included, so an older late version changes nothing and merging
    the same batch twice is idempotent.
    """
    return compact_log(state.unionByName(changes.select(*state.columns)), key)


def rank_versions(log: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Number every version of each ``(org_id, key)`` from 1, newest first.

    A plain window would put all versions of a hot key into one task.  Here
    the log is range-partitioned on ``(org_id, key, newest-first order)``, so
    a hot key's versions spread over consecutive partitions.  Each partition
    numbers its rows locally, and the few keys that straddle a partition
    boundary (at most one per boundary) get an offset from a table whose size
    is bounded by the partition count, which is therefore safe to broadcast.
    The partitioned data is checkpointed so both passes see the same layout.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [TENANT, key]
    order = [F.col(TENANT).asc_nulls_first(), F.col(key).asc_nulls_first()] + newest_first()
    ranged = (
        log.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *keys).orderBy(*newest_first())
    numbered = ranged.withColumn("_local", F.row_number().over(local))

    # First and last key of every partition: only these can straddle a boundary.
    edges = ranged.groupBy("_part").agg(
        F.min(F.struct(*keys)).alias("first"), F.max(F.struct(*keys)).alias("last")
    )
    edge_keys = (
        edges.select(F.col("first").alias("k"))
        .unionByName(edges.select(F.col("last").alias("k")))
        .select(*[F.col("k")[c].alias(c) for c in keys])
        .distinct()
    )
    edge_counts = (
        ranged.join(F.broadcast(edge_keys), [ranged[c].eqNullSafe(edge_keys[c]) for c in keys], "left_semi")
        .groupBy("_part", *keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_counts.select(
        "_part", *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(
        F.broadcast(offsets),
        [numbered["_part"] == offsets["_part"]] + [numbered[c].eqNullSafe(offsets[c]) for c in keys],
        "left",
    )
    rank = (joined["_local"] + F.coalesce(offsets["_offset"], F.lit(0))).cast("bigint")
    return joined.select(*[numbered[c] for c in log.columns], rank.alias("version_rank"))

