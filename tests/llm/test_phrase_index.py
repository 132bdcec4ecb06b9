import random
import re

from clickcast.llm import phrase_index as p

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_result(docs, items, window=13):
    out = {}
    for doc, text in docs:
        words, hit, names = plain_words(text), set(), set()
        for name, phrase in items:
            seek = plain_words(phrase)
            size = min(window, len(seek))
            for s in range(len(seek) - size + 1) if seek else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == seek[s:s + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(name) if name is not None else "")
        out[doc] = (len(words), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(words))
    return out


def found(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS pos", "'x' AS item", "'y' AS term")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 AS doc", "3 AS row")
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in p.contamination(d, b).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    common = ["the", "of", "É", "a1"]
    words = common * 6 + [f"w{k}" for k in range(40)]
    # Invented items and documents that quote parts of them.
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([30, 14, 13, 12, 3, 1, 40, 20])]
    items += [items[0], (90, items[1][1]), (None, "lonely item here"), (91, None), (92, "..."), (93, "the " * 20)]
    docs = [(0, None), (1, ""), (2, "?! ..."), (3, "The, " * 15), (4, "the " * 400)]
    for k in range(5, 60):
        body = rng.choices(words, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            quote = plain_words(rng.choice(items)[1])
            a = rng.randint(0, max(0, len(quote) - 5))
            at = rng.randint(0, len(body))
            body[at:at] = quote[a:a + rng.randint(1, 40)]
        docs.append((k, rng.choice([" ", ", ", "\n"]).join(body).upper()))
    assert found(spark, docs, items) == plain_result(docs, items)


def test_empty_tables(spark):
    docs = [(1, "some words")]
    assert found(spark, docs, []) == {1: (2, 0, [], False)}
    assert found(spark, [], [(1, "some words")]) == {}


def test_near_terms(spark):
    docs = spark.createDataFrame([(1, "a x x b x x x x b a"), (2, "b a")], "doc long, text string")
    got = p.near_terms(p.tokens_of(docs, "doc", "text"), "doc", "a", "b", 3).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 3), (1, 9, 8), (2, 1, 0)]
