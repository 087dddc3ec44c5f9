"""Typed readers for the four change-data-capture logs.

Each log has a version key, a tenant column ``org_id``, payload columns and
four change columns.  Readers check that every required column is present
with its declared type and pass any extra columns through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("source_timestamp", T.TimestampType()),
    ("change_sequence_number", T.LongType()),
    ("uuid", T.StringType()),
    ("change_type", T.StringType()),
)


@dataclass(frozen=True)
class LogSpec:
    """Declared layout of one change log."""

    name: str
    key: str
    payload: tuple[tuple[str, T.DataType], ...]
    optional: tuple[tuple[str, T.DataType], ...] = ()

    @property
    def required(self) -> tuple[tuple[str, T.DataType], ...]:
        return ((self.key, T.StringType()), ("org_id", T.StringType())) + self.payload + CHANGE_COLUMNS

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.required + self.optional])


_S = T.StringType()

ORDER_LOG = LogSpec(
    "order_log",
    "order_id",
    (
        ("patient_id", _S),
        ("regimen_name", _S),
        ("date_of_service", T.DateType()),
        ("assigned_to_name", _S),
        ("created_at", T.TimestampType()),
    ),
)
STATUS_LOG = LogSpec("status_log", "order_id", (("master_auth_status", _S),))
DEMOGRAPHICS_LOG = LogSpec("demographics_log", "id", (("order_id", _S), ("patient_id", _S)))
COMMENT_LOG = LogSpec(
    "comment_log", "id", (("order_id", _S), ("comment_type", _S)), optional=(("comment_text", _S),)
)

LOG_SPECS: dict[str, LogSpec] = {s.name: s for s in (ORDER_LOG, STATUS_LOG, DEMOGRAPHICS_LOG, COMMENT_LOG)}


class SchemaMismatch(ValueError):
    """A change log lacks a required column or holds it with another type."""


def check_schema(df: DataFrame, spec: LogSpec) -> DataFrame:
    """Fail on a missing or mistyped required column; add absent optional ones as NULL."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in spec.required:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    for name, dtype in spec.optional:
        if name in fields and fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))
    for name, dtype in spec.optional:
        if name not in fields:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def read_change_log(spark: SparkSession, path: str, spec: LogSpec, fmt: str = "parquet") -> DataFrame:
    """Read one change log with all its columns and check its declared schema."""
    return check_schema(spark.read.format(fmt).load(path), spec)


def log_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ChangeLogs:
    """The four logs a report run reads.

    ``newest_only`` says that every key has just its newest version, as in a
    compacted state; rows can then be filtered before any ranking.
    """

    orders: DataFrame
    statuses: DataFrame
    demographics: DataFrame
    comments: DataFrame
    newest_only: bool = False

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "order_log": self.orders,
            "status_log": self.statuses,
            "demographics_log": self.demographics,
            "comment_log": self.comments,
        }

    def map(self, fn) -> "ChangeLogs":
        """Apply ``fn(name, df)`` to every log, e.g. to cut them at an instant."""
        return ChangeLogs(
            fn("order_log", self.orders),
            fn("status_log", self.statuses),
            fn("demographics_log", self.demographics),
            fn("comment_log", self.comments),
            self.newest_only,
        )

    def of_tenants(self, tenants: list[str] | None) -> "ChangeLogs":
        """The given tenants' versions, filtered in the scan; None keeps all."""
        return self if tenants is None else self.map(lambda _name, df: df.where(F.col("org_id").isin(list(tenants))))


def load_logs(spark: SparkSession, tables_dir: str, tenants: list[str] | None = None) -> ChangeLogs:
    """Read the four logs from ``<tables_dir>/<log>.parquet``, optionally for some tenants only.

    The tenant filter is applied to raw versions, before any ranking, and is
    pushed down to the Parquet scan.
    """
    logs = ChangeLogs(
        read_change_log(spark, log_path(tables_dir, "order_log"), ORDER_LOG),
        read_change_log(spark, log_path(tables_dir, "status_log"), STATUS_LOG),
        read_change_log(spark, log_path(tables_dir, "demographics_log"), DEMOGRAPHICS_LOG),
        read_change_log(spark, log_path(tables_dir, "comment_log"), COMMENT_LOG),
    )
    return logs.of_tenants(tenants)


def load_log_tables(
    spark: SparkSession, tables: dict[str, str], change_struct: str, tenants: list[str] | None = None
) -> ChangeLogs:
    """Read the four logs from named tables whose change columns lie inside the struct ``change_struct``.

    ``tables`` maps each log's name to the table that holds it.
    """

    def read(spec: LogSpec) -> DataFrame:
        table = spark.table(tables[spec.name])
        inside = [F.col(f"{change_struct}.{name}") for name, _ in CHANGE_COLUMNS]
        return check_schema(table.select(*(F.col(c) for c in table.columns if c != change_struct), *inside), spec)

    return ChangeLogs(*map(read, (ORDER_LOG, STATUS_LOG, DEMOGRAPHICS_LOG, COMMENT_LOG))).of_tenants(tenants)
