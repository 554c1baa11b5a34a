"""Each query with reference SQL returns the same rows as DuckDB over the raw tables."""

import decimal
import math
from collections import Counter

import duckdb
import pytest

from runlens import jobs
from runlens.oracle import oracle_statements
from runlens.schema import TABLES

STATEMENTS = oracle_statements()
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):  # a struct, as DuckDB returns it
        return tuple(_norm(x) for x in v.values())
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, duck, data_root, name, folder):
    df = getattr(jobs, name)(spark, f"{data_root}/{folder}")
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck[folder].execute(STATEMENTS[name])
    assert df.columns == [c[0] for c in rel.description]
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
