"""Declared schemas of the input tables and schema-checked readers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names and types each job relies on. Timestamps may arrive with or
# without a time zone; both are accepted as "a timestamp".
SCHEMAS: dict[str, T.StructType] = {
    "registry_a": _schema(("dt_id", T.DateType()), ("msisdn", _S), ("nik", _S)),
    "registry_b": _schema(("dt_id", T.DateType()), ("msisdn", _S), ("nik", _S)),
    "profile": _schema(
        ("msisdn", _S),
        ("partition_month", T.DateType()),
        ("kabupaten", _ARR),
        ("province", _ARR),
        ("user_persona", _ARR),
        ("age", T.LongType()),
        ("neighborhood_tier", _S),
        ("geohash", _S),
    ),
    "ses": _schema(("msisdn", _S), ("partition_month", T.DateType()), ("cat", _S)),
    "tier_lookup": _schema(("geohash_6", _S), ("neighborhood_tier", _S)),
    "subscriber_status": _schema(
        ("msisdn", _S),
        ("partition_month", T.DateType()),
        ("status", _S),
        ("activation_date", T.DateType()),
        ("plan_type", _S),
    ),
    "restricted_list": _schema(
        ("entry_id", T.LongType()),
        ("msisdn", _S),
        ("action", _S),
        ("reason", _S),
        ("changed_at", T.TimestampType()),
        ("note", _S),
    ),
    "usage_events": _schema(
        ("event_id", T.LongType()),
        ("msisdn", _S),
        ("event_ts", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
        ("event_type", _S),
        ("amount_idr", T.LongType()),
        ("volume_mb", T.DoubleType()),
        ("channel", _S),
    ),
    "income_labels": _schema(
        ("record_id", T.LongType()),
        ("nik", _S),
        ("tax_year", T.IntegerType()),
        ("annual_income_idr", T.LongType()),
        ("income_band", _S),
        ("received_at", T.TimestampType()),
    ),
    "provider_quotas": _schema(
        ("quota_id", T.LongType()),
        ("brand", _S),
        ("province", _S),
        ("age_bin", _S),
        ("quota", T.LongType()),
        ("expected_match_bp", T.IntegerType()),
    ),
}

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, _TIMESTAMPS):
        return isinstance(found, _TIMESTAMPS)
    return found == wanted


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Selects the declared columns, failing on a missing column or another type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads `<root>/<name>.parquet`, checking it against the declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    return check_schema(df, schema, name) if schema is not None else df


def _as_date(value) -> F.Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value)
    return F.to_date(F.lit(value))


def scan_since(df: DataFrame, date_col: str, since) -> DataFrame:
    """Rows on or after `since` (inclusive, no upper bound); pushed to the scan."""
    return df.where(F.col(date_col) >= _as_date(since))


def scan_snapshot(df: DataFrame, date_col: str, at) -> DataFrame:
    """Rows of exactly one snapshot date."""
    return df.where(F.col(date_col) == _as_date(at))
