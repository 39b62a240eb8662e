"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "stations",
    "station_messages",
    "station_pages",
    "frame_messages",
    "frame_labels",
    "control_messages",
    "ingest_events",
    "archive_lines",
    "training_rows",
)


def duckdb_rows(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value, is_date=False):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return None
        return round(float(value), 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        if is_date:
            return pd.Timestamp(value).strftime("%Y-%m-%d")
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item") and not hasattr(value, "__len__"):
        return _norm(value.item(), is_date)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), is_date)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(frame: pd.DataFrame, columns, date_columns=()) -> list[tuple]:
    flags = [c in date_columns for c in columns]
    rows = []
    for rec in frame[list(columns)].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(v, f) for v, f in zip(rec, flags)))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == list(columns), (list(expected.columns), columns)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    left, right = normalised(got, columns, dates), normalised(expected, columns, dates)
    if left != right:
        missing = [r for r in right if r not in set(left)][:5]
        extra = [r for r in left if r not in set(right)][:5]
        raise AssertionError(
            f"{len(left)} rows vs {len(right)} expected; extra {extra}; missing {missing}"
        )
