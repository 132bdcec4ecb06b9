import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import hard_negatives as hn


def plain(rows, every):
    """Every anchor against every row, one by one."""
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in good:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good if j != i)
        for s, j, other in [x for x in scored if x[2] == label][:5]:
            fits = [(n, t) for t, n, third in scored if third != label and 80 * -s <= 100 * -t <= 100 * -s]
            out += [(i, j, k, n, -s, -t) for k, (n, t) in enumerate(fits[:5], 1)]
    return sorted(out)


def found(df, every, **names):
    out = hn.hard_negatives(df, F.col("id") % every == 0, **names)
    return sorted(map(tuple, out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                        "negative_score").collect()))


@pytest.mark.parametrize("group", [hn.GROUP_COMPONENTS, 64 * 20])
def test_embeddings_match_plain_search(spark, sf_dir, monkeypatch, group):
    monkeypatch.setattr(hn, "GROUP_COMPONENTS", group)
    rows = duckdb.sql(f"SELECT vec_id, embedding, label FROM read_parquet('{sf_dir}/embeddings.parquet')").fetchall()
    want = plain(rows, 10)
    assert len(want) > 100
    assert found(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 10) == want


def test_odd_rows_ties_and_clashing_columns(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 3) / 4], int(draw.integers(0, 3))) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5], i % 2) for i in range(300, 340)]
    rows += [(400, None, 1), (410, [1.0, None, 1.0], 1), (420, [1.0, float("nan"), 1.0], 1), (430, [float("inf"), 1.0, 1.0], 1),
             (440, [1.0, 1.0, 1.0], None), (450, [0.25, 0.5], 2), (460, [], 0), (470, [0.1, 0.2, 0.3], 99)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "rank long, slot array<double>, label int, summary string, id int")
    names = {"row_id": "rank", "vector": "slot"}
    assert found(df, 10, **names) == plain(rows, 10)
    assert found(df.limit(0), 10, **names) == []


def test_bounds_hold_and_tighten():
    draw = np.random.default_rng(5)
    a, b = (np.floor(256 * draw.normal(0.2, 1, (50, 37))) for _ in range(2))
    exact, last = a @ b.T, np.inf
    for x, y in zip(hn.summaries(a), hn.summaries(b)):
        half = x.shape[1] // 2
        middle, spread = x[:, :half] @ y[:, :half].T, x[:, half:] @ y[:, half:].T
        assert (np.abs(exact - middle) <= spread + 1e-6).all()
        assert spread.mean() < last
        last = spread.mean()
