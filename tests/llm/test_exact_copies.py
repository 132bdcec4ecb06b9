import hashlib
import string

import duckdb
import pytest

from clickcast.llm import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows):
    """What the operator should return, from a dictionary of texts."""
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def found(df, **names):
    return sorted(map(tuple, exact_copies.exact_groups(df, **names).collect()), key=str)


def test_documents_match_plain_groups(spark, sf_dir):
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{sf_dir}/documents.parquet')").fetchall()
    assert sorted(map(tuple, exact_copies.document_copies(spark, sf_dir).collect()), key=str) == plain(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "One Text"), (2, "one text"), (9, "one  text"), (3, None), (4, ""), (5, "ÄB"), (6, "äb"), (7, "Äb"),
            (7, "Äb"), (None, "one text"), (None, "alone"), (8, "x" * 300_000), (10, "X" * 300_000)]
    df = spark.createDataFrame([(*r, 0, "b", b"c", 1) for r in rows],
                               "doc_id long, text string, id int, digest string, bits binary, n int")
    assert found(df) == plain(rows)
    assert found(df.limit(0)) == []


@pytest.mark.parametrize("max_blocks", [1, 1 << 15])
def test_full_filter_still_gives_exact_groups(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(exact_copies, "MAX_BLOCKS", max_blocks)
    rows = [(i, f"text {i % 30_000 if i % 3 else 0}") for i in range(40_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df) == plain(rows)


def test_most_unique_rows_pass_the_filter(spark):
    digests = spark.range(200_000).selectExpr("unhex(sha2(CAST(id % 190000 AS STRING), 256)) AS digest")
    blocks = 200_000 * exact_copies.CELLS_PER_ROW // exact_copies.BLOCK_CELLS + 1
    bits = exact_copies.shared_cells(digests, blocks).selectExpr("sum(bitmap_count(bits))").first()[0]
    assert 0 < bits < 0.12 * blocks * exact_copies.BLOCK_CELLS
