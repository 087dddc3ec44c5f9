"""Secret scanning with an incremental ledger of content-addressed texts.

Every version of every document is addressed by the SHA-256 of its text.  The
ledger, a Parquet folder, remembers which addresses were scanned under which
version of the rules and what was found.  A run scans each text that the
ledger lacks once, however many versions hold it, adds one folder to the
ledger and joins the findings back to all versions.

Null texts count as empty.  Repeated rows are kept and get equal findings.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmetrics.llm.texts import byte_slices

#: kind, pattern, group that must be long enough, its least length
RULES = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("webhook", r"https://hooks\.[a-z]+\.com/services/[A-Za-z0-9/]+", 0, 40),
]
RULES_VERSION = 1
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(text: str, rules: list[tuple[str, re.Pattern, int, int]]) -> list[dict]:
    """Spans of all rules in ``text`` by start, then in the order of the rules; code points, end exclusive."""
    found = []
    for place, (kind, pattern, group, least) in enumerate(rules):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), place, {"kind": kind, "start": m.start(), "end": m.end()}))
    return [x for _, _, x in sorted(found, key=lambda x: x[:2])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in byte_slices(batches, "content"):
        found = [find_secrets(text, rules) for text in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], ["blob", "spans"])


def read_ledger(spark, path: str, rules_version: int) -> DataFrame | None:
    """Scanned addresses and findings under one version of the rules; None before the first run."""
    try:
        return spark.read.parquet(path).where(F.col("rules_version") == rules_version).select("blob", "spans")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_versions(
    versions: DataFrame, ledger_path: str, text: str = "text", rules_version: int = RULES_VERSION
) -> DataFrame:
    """``versions`` without ``text``, with column ``spans``: all secrets of each version's text.

    A column named ``spans`` or ``blob`` in ``versions`` is replaced; ``blob``
    is the text's address.  One writer at a time adds to the ledger.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    unseen = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    ledger = read_ledger(spark, ledger_path, rules_version)
    if ledger is not None:
        unseen = unseen.join(ledger.select("blob"), "blob", "left_anti")
    found = unseen.dropDuplicates(["blob"]).mapInArrow(_scan, f"blob string, spans {SPANS}")
    found.withColumn("rules_version", F.lit(rules_version)).write.parquet(f"{ledger_path.rstrip('/')}/run={uuid.uuid4().hex}")
    hits = read_ledger(spark, ledger_path, rules_version).where(F.size("spans") > 0)
    addressed = versions.withColumn("blob", F.sha2(content, 256)).drop(*{text, "spans"} - {"blob"})
    return addressed.join(hits, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def spans_text(spans) -> F.Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
