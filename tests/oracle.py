"""Compare a Spark result with the same query written in DuckDB SQL.

Every Parquet table of a data folder is registered in DuckDB as a view under
its own name. Rows are compared as multisets after sorting: floats within a
relative tolerance, arrays element by element, timestamps as instants.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__ in ("int", "float")), x if not isinstance(x, tuple) else repr(x))
                 for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6, limit: int = 5) -> list:
    """Differences between two row multisets (empty when they agree)."""
    if len(spark_rows) != len(duck_rows):
        return [f"row count {len(spark_rows)} != {len(duck_rows)}"]
    s = sorted(spark_rows, key=lambda r: [str(x) if isinstance(x, float) else repr(x) for x in r])
    d = sorted(duck_rows, key=lambda r: [str(x) if isinstance(x, float) else repr(x) for x in r])
    bad = [(a, b) for a, b in zip(s, d) if not _close(a, b, rel)]
    if bad and len(s) > 3000:
        return bad[:limit]
    if bad:
        # float keys may sort differently; fall back to greedy matching
        pool = list(d)
        unmatched = []
        for a in s:
            for j, b in enumerate(pool):
                if _close(a, b, rel):
                    pool.pop(j)
                    break
            else:
                unmatched.append(a)
        if not unmatched:
            return []
        return [("spark", u) for u in unmatched[:limit]] + [("duckdb", u) for u in pool[:limit]]
    return []
