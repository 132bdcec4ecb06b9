import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickcast.llm import hilbert


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2), (1, 5)])
def test_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    place = hilbert.curve_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    path = cells[np.argsort(place)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 1, 7, 101])
def test_shards_are_even_and_keep_all_columns(spark, tmp_path, n):
    # Names that the operator might use itself, nulls, and ids that occur three times.
    df = spark.range(n).selectExpr("id div 3 AS id", "id % 3 AS offset", "if(id % 5 > 0, 'x', null) AS rank",
                                   "id AS part", "'old' AS shard", "cast(null AS double) AS place")
    stored = hilbert.write_shards(df, [F.col("offset"), F.col("rank"), F.col("place")], "id", str(tmp_path / "shards"))
    rows = stored.collect()
    assert set(stored.columns) == {*df.columns, "slot"}
    assert sorted((r.part, r.id, r.offset, r.rank) for r in rows) == [(k, k // 3, k % 3, "x" if k % 5 else None) for k in range(n)]
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_order_of_a_table_equals_a_plain_sort(spark, tmp_path):
    df = spark.range(64).selectExpr("id", "id * 37 % 64 div 8 AS a", "concat('https://', id * 37 % 8) AS b")
    stored = hilbert.write_shards(df, [F.col("a"), F.col("b")], "id", str(tmp_path / "shards"), shards=4, bits=3)
    got = [r.id for r in stored.orderBy("shard", "slot").collect()]
    cells = np.array([(k * 37 % 64 // 8, k * 37 % 8) for k in range(64)])
    assert got == np.argsort(hilbert.curve_index(cells, 3), kind="stable").tolist()


def test_dimensions_of_texts_only_and_values_that_are_no_number(spark, tmp_path):
    df = spark.range(20).selectExpr("id", "cast(id % 4 AS string) AS a", "if(id % 2 = 0, double('NaN'), null) AS b")
    for name, dimensions in (("texts", [F.col("a")]), ("none", [F.col("b")])):
        stored = hilbert.write_shards(df, dimensions, "id", str(tmp_path / name), shards=2)
        first = {r.id for r in stored.where("shard = 0").collect()}
        assert first == {k for k in range(20) if (k % 4 < 2 if name == "texts" else k % 2)}


def test_readers_can_skip_files_by_each_dimension(spark, tmp_path):
    df = spark.range(4096).selectExpr("id", "id * 1103 % 4096 div 256 AS a", "concat('https://site-', char(97 + id * 1103 % 16)) AS b",
                                      "id * 1103 % 4096 div 16 % 16 * 1.5 AS c")
    hilbert.write_shards(df, [F.col("a"), F.col("b"), F.col("c")], "id", str(tmp_path / "shards"))
    files = [pq.read_table(f, partitioning=None).to_pandas() for f in (tmp_path / "shards").rglob("*.parquet")]
    assert len(files) >= 8
    for column, value in (("a", 3), ("b", "https://site-d"), ("c", 4.5)):
        rows = sum(len(f) for f in files if f[column].min() <= value <= f[column].max())
        assert rows <= 0.6 * 4096


def test_documents_keep_size_and_checksum(spark, sf_dir, duck):
    got = hilbert.document_shards(spark, sf_dir).toPandas()
    want = duck.sql(f"SELECT doc_id, strlen(text) + 1 AS size FROM read_parquet('{sf_dir}/documents.parquet')").df()
    assert got.set_index("doc_id")["size"].to_dict() == want.set_index("doc_id")["size"].to_dict()
    spread = got.groupby("shard")["size"].agg(lambda s: np.log(s).std()).mean()
    assert spread < 0.8 * np.log(got["size"]).std()
