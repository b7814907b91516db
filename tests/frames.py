"""Order-free comparison of query results with the rows of a reference SQL statement."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def _num(x: float) -> float | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(f"{float(x):.9g}")


def _json(text):
    if text is None:
        return None

    def norm(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return _num(v)
        if isinstance(v, list):
            return [norm(e) for e in v]
        if isinstance(v, dict):
            return {k: norm(e) for k, e in v.items()}
        return v

    return json.dumps(norm(json.loads(text)), sort_keys=True)


def norm_value(v):
    """A hashable, comparable form of one cell from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, float):
        return _num(v)
    if isinstance(v, decimal.Decimal):
        return _num(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm_value(k), norm_value(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, norm_value(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows, json_cols: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for r in rows:
        vals = list(r)
        for i in json_cols:
            vals[i] = _json(vals[i])
        out[tuple(norm_value(x) for x in vals)] += 1
    return out


def diff(actual: Counter, expected: Counter, limit: int = 5) -> str:
    """Empty when equal, else a short report of rows missing and rows extra."""
    if actual == expected:
        return ""
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return (
        f"actual {sum(actual.values())} rows, expected {sum(expected.values())}; "
        f"missing {sum((expected - actual).values())}: {missing}; extra {sum((actual - expected).values())}: {extra}"
    )


def duckdb_rows(tables_dir: str, sql: str):
    """Rows of `sql` run by DuckDB over every Parquet table of `tables_dir`, registered by name."""
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
