"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

EXPORT_TABLES = (
    "export_records", "export_workouts", "export_files", "zone_settings", "profiles", "plans", "messages",
    "model_replies", "intent_labels", "health_requests",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        # Structs (DuckDB dicts, Spark rows) compare by field values in order.
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(sql: str, folder: str, columns, tables=EXPORT_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(norm(rec[c]) for c in columns)] += 1
    return out


def assert_same(left: Counter, right: Counter, label: str = "", show: int = 5):
    if left == right:
        return
    only_l = list((left - right).elements())[:show]
    only_r = list((right - left).elements())[:show]
    raise AssertionError(
        f"{label}: {sum(left.values())} vs {sum(right.values())} rows\n"
        f"only in first: {only_l}\nonly in second: {only_r}"
    )
