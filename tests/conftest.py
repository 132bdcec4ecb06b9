import math
import os
import tempfile

import duckdb
import pytest

from clickcast.session import build_session

PROJECT_TABLES = ["search_results", "landed_lines", "properties", "destinations"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    session = build_session("local[8]", "clickcast-tests", 8, extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickcast-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    assert names == cols, f"columns differ: {names} vs {cols}"
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_df, con, sql):
    cols, got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, cols)
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got_s) == len(want_s), f"row counts differ: {len(got_s)} vs {len(want_s)}"
    for g, w in zip(got_s, want_s):
        assert g == w, f"row differs:\n spark {g}\n sql   {w}"
