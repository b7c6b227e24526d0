import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from cardsentry.session import build_session

TABLES = ["cardholders", "cards", "merchants", "payments", "fraud_labels", "holdout_scores",
          "payment_messages", "scored_messages", "state_shapes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardsentry-tests-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        if hasattr(v, "tolist") and not isinstance(v, (list, tuple)):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(out, key=key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (c, ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def spark_pdf(df):
    return df.toPandas()
