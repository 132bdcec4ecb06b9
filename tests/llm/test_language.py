import random

from clickcast.llm import language
from clickcast.llm.blocks import remainder


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    moves = language.suffix_automaton(text)
    whole = {tuple(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1)}

    def walk(state, path):
        yield path
        for c, to in moves[state].items():
            yield from walk(to, (*path, c))

    assert sorted(walk(0, ())) == sorted(whole)


def test_phrase_counts_equal_greedy_search():
    samples = {"a": "the cat sat on the mat", "b": "le chat est sur la table"}
    model = language.PhraseModel(samples)
    texts = ["The cat, le CHAT!", "", "12", "zzz the q", "é", "sat on la table est on the"]
    total, letters = model.phrases(texts)
    for t, counts in zip(texts, total):
        s = model.code[model.symbols(t)].tolist()
        for name, count in zip(model.languages, counts):
            have = "".join(map(chr, model.code[model.symbols(samples[name])]))
            n, at = 0, 0
            while at < len(s):
                size = 1
                while at + size < len(s) and "".join(map(chr, s[at:at + size + 1])) in have:
                    size += 1
                at, n = at + size, n + 1
            assert count == n, (t, name)
    assert letters.tolist() == [12, 0, 0, 7, 1, 20]


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    found = language.document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == docs.count()
    held = [r for r in found if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    folds = {r.doc_id for r in docs.where(remainder("doc_id", 4) == 2).collect()}
    assert {r.doc_id for r in held} == folds


def test_every_label_is_learned(spark):
    rng = random.Random(5)
    # Invented languages of six words each.
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(6)] for _ in range(100)]
    rows = [(k, " ".join(rng.choices(words[k % 100], k=20)), f"l{k % 100}") for k in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in language.identify(df, df.where("doc_id < 200")).collect())


def test_odd_rows(spark):
    rng = random.Random(1)
    # Invented two-language corpus.
    one, two = ["the", "house", "with", "river"], ["der", "fluss", "haus", "schön"]
    rows = [(k, " ".join(rng.choices(one if k % 2 else two, k=30)), "en" if k % 2 else "de") for k in range(40)]
    odd = [(100, None, "en"), (101, "", None), (102, "123 ... \U0001f600", "en"), (103, "THE HOUSE", None),
           (104, "schön " * 30000, None), (105, "漢字", "en")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "7 AS score")
    got = {r.doc_id: r for r in language.identify(df, df.limit(40)).collect()}
    assert len(got) == 46
    assert [got[k].lang_pred for k in range(100, 105)] == ["und", "und", "und", "en", "de"]
    assert all(got[k].lang_pred == ("en" if k % 2 else "de") for k in range(40))
    unlabelled = language.identify(df, df.where("doc_id < 0")).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert language.identify(df.where("doc_id < 0"), df).count() == 0
