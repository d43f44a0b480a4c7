"""Compare a job's rows with the rows of its DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb

import wardcast.plans

PLANS_DIR = Path(wardcast.plans.__file__).parent
TABLES = [
    "facilities", "arrivals", "arrival_extracts", "encounter_details", "billing_items", "weather_payloads",
    "forecast_ledger", "forecast_runs", "revenue_ledger", "model_registry", "model_cards", "holiday_rules",
]


def sql_names() -> list[str]:
    return sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def job(name: str):
    for info in pkgutil.iter_modules([str(PLANS_DIR)]):
        mod = importlib.import_module(f"wardcast.plans.{info.name}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


def duck_rows(base: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute((PLANS_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows_) -> list[str]:
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems


def check(spark, base: str, name: str) -> list[str]:
    df = job(name)(spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, drows = duck_rows(base, name)
    return compare(df.columns, rows, cols, drows)
