"""Each query equals its DuckDB statement on the same tables (compared as bags of rows)."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from txwatch.operators import reference_sql
from txwatch.plans import batch, dashboard

TABLES = ("transfer_messages", "accounts", "lifetime_snapshots", "window_metrics")


def _cell(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _bag(rows):
    """Rows grouped by their non-float cells, each group holding its sorted float tuples."""
    groups = {}
    for r in rows:
        cells = [_cell(v) for v in r]
        key = tuple("<f>" if isinstance(c, float) else c for c in cells)
        floats = tuple(c for c in cells if isinstance(c, float))
        groups.setdefault(key, []).append(floats)
    return {k: sorted(v, key=lambda t: tuple((math.isnan(x), x if not math.isnan(x) else 0) for x in t))
            for k, v in groups.items()}


def _same(a, b):
    if Counter({k: len(v) for k, v in a.items()}) != Counter({k: len(v) for k, v in b.items()}):
        return False
    for k, fa in a.items():
        for ta, tb in zip(fa, b[k]):
            for x, y in zip(ta, tb):
                if math.isnan(x) or math.isnan(y):
                    if not (math.isnan(x) and math.isnan(y)):
                        return False
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
    return True


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


FAST = [n for n in reference_sql.BY_QUERY if not n.startswith(("sliding_metrics_3_hours", "sliding_metrics_7_days"))]


@pytest.mark.parametrize("name", FAST)
def test_query_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/odd"
    job = getattr(batch, name, None) or getattr(dashboard, name)
    spark_rows = job(spark, folder).collect()
    duck_rows = _duck(folder, reference_sql.BY_QUERY[name])
    assert len(spark_rows) == len(duck_rows)
    assert _same(_bag(spark_rows), _bag(duck_rows))


@pytest.mark.parametrize("name", ["sliding_metrics_3_hours", "sliding_metrics_7_days"])
def test_large_window_tables_match_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    a = _bag(getattr(batch, name)(spark, folder).collect())
    b = _bag(_duck(folder, reference_sql.BY_QUERY[name]))
    assert _same(a, b)
