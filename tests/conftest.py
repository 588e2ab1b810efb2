"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB runner that evaluates reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def local_session(*args, **kwargs):
    from dossier.session import local_session as make

    return make(*args, **kwargs)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="dossier-tests-")
    session = local_session("dossier-tests", cores="*", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield session


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    """A Spark DataFrame's rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(base_dir: str, sql: str) -> Counter:
    """Run SQL in DuckDB with every Parquet table of ``base_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")


@pytest.fixture(scope="session")
def compare():
    """``compare(df, base_dir, sql)`` asserts the DataFrame equals the SQL result as a multiset."""
    def _cmp(df, base_dir, sql):
        assert_same(rows_of(df), duck_rows(base_dir, sql))
    return _cmp
