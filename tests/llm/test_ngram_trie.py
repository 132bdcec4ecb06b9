import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.llm import elias_fano
from clickcast.llm import ngram_trie as t
from clickcast.llm.elias_fano import EliasFano


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900, 901, 10**9], list(range(0, 5000, 3)), [7] * 200])
def test_elias_fano_returns_each_value(values):
    code = EliasFano(np.array(values, np.int64))
    assert code[np.arange(len(values))].tolist() == values


@pytest.mark.parametrize("run", [1, 3, 64, 1 << 16])
def test_successors_equal_a_search_of_the_plain_values(monkeypatch, run):
    monkeypatch.setattr(elias_fano, "RUN", run)
    rng = np.random.default_rng(1)
    for size, top in ((0, 9), (1, 9), (200, 50), (200, 100_000)):
        values = np.sort(rng.integers(0, top, size))
        want = np.sort(np.append(rng.integers(0, top + 9, 300), values))
        at, equal = EliasFano(values).successors(want)
        assert at.tolist() == np.searchsorted(values, want).tolist()
        assert equal.tolist() == np.isin(want, values).tolist()


def plain_model(texts):
    """Probability of a token after the two before it, straight from counts of the texts."""
    grams = [Counter(), Counter(), Counter()]
    for words in texts:
        for i in range(1, len(words)):
            for n in range(3):
                if i - n >= 0:
                    grams[n][tuple(words[i - n:i + 1])] += 1
    total = sum(grams[0].values()) + len(grams[0])
    often = [{g: c for g, c in x.items() if c > 1 and all(grams[0][w,] > 1 for w in g)} for x in grams]

    def p(gram):
        if len(gram) == 1:
            return (grams[0][gram] or max(len(grams[0]), 1)) / total
        n, context = len(gram) - 1, gram[:-1]
        nodes = [c for g, c in often[n].items() if g[:-1] == context]
        times = sum(c for g, c in grams[n].items() if g[:-1] == context)
        if any(grams[0][w,] < 2 for w in context) or not times:
            return p(gram[1:])
        whole = times + len(nodes)
        return often[n].get(gram, 0) / whole + (1 - sum(nodes) / whole) * p(gram[1:])

    return p


@pytest.mark.parametrize("part_tokens", [t.PART_TOKENS, 60])
def test_scores_equal_plain_model(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(t, "PART_TOKENS", part_tokens)
    rng = random.Random(3)
    texts = {k: " ".join(rng.choices("abcdefghijkl", [40, 20, 9, 5, 4, 3, 2, 2, 1, 1, 1, 1], k=rng.randint(0, 40))) for k in range(60)}
    texts |= {60: "once a b", 61: "never a b a never", 62: "b " * 50}
    df = spark.createDataFrame([(k, x, 0) for k, x in texts.items()], "doc_id long, text string, block int").repartition(3)
    held_out = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in t.score_texts(df, ~held_out).collect()}
    split = {k: ["", *x.split(), ""] for k, x in texts.items()}
    p = plain_model([words for k, words in split.items() if k % 5 != 1])
    for k, words in split.items():
        want = sum(math.log10(p(tuple(words[max(i - 2, 0):i + 1]))) for i in range(1, len(words)))
        assert got[k].score == pytest.approx(want, abs=4e-4 * len(words))
    known = sorted({w for k, words in split.items() if k % 5 != 1 for w in words})
    for context in (("a", "b"), ("", "c"), ("l", "a"), ("once", "a")):
        assert sum(p((*context, w)) for w in known) + p((*context, "new")) == pytest.approx(1)


def test_parts_answer_each_block_in_one_row(spark, monkeypatch):
    monkeypatch.setattr(t, "PART_TOKENS", 200)
    df = spark.range(0, 400, 1, 2).selectExpr("id AS doc_id", "concat_ws(' ', 'a', 'b', id % 5, 'c', 'd', id % 3, 'e') AS text")
    steps, usual = [], type(df).mapInArrow

    def noted(*args):
        steps.append(usual(*args))
        return steps[-1]

    monkeypatch.setattr(type(df), "mapInArrow", noted)
    assert t.score_texts(df, F.col("doc_id") % 7 > 0).count() == 400
    assert max(step.count() for step in steps) == 400


def test_scores_equal_plain_counts(spark):
    texts = ["The cat  sat", "the dog", None, "", "a\x0bb É é", "zebra " * 5000, "THE CAT sat"]
    rows = [(k, x, k % 3 > 0) for k, x in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    got = {r.doc_id: r for r in t.score_texts(df, F.col("score")).collect()}
    split = {k: [w.decode() for w in (x or "").encode().lower().split()] + [""] for k, x, _ in rows}
    counts = Counter(w for k, _, used in rows if used for w in split[k])
    n, v = sum(counts.values()), len(counts)
    for k, words in split.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(got[k].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert got[k].score < 0
    assert t.score_texts(df.where("doc_id < 0"), F.col("score")).count() == 0
    assert t.score_texts(df, F.lit(False)).where("n_known > 0").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_model_beats_word_counts_on_held_out_documents(spark, sf_dir, size):
    rows = t.document_scores(spark, sf_dir.replace("sf0.01", size)).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert rows[2] > 100 and rows[0] > 0.8 * rows[1]
