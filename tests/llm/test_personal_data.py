import hashlib
import random
import re

from clickcast.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            good = {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10))
                                                            for i, d in enumerate(digits[::-1])) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((k, *m.span()))
    return out


def test_patterns_equal_plain_search():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", ".", "+1", " ", "-", "(555)", "4111 1111 1111 1111", "10.0.0.1", "256", "x@y.z",
              "%d", "\n", "é", "007", "+", "5500-0000-0000-0004", "1.2.3.4.5"]  # test numbers, not real cards
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert p.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000, "a" * 100_000 + "@@", "1" * 3000, "@" * 100_000, "+1" * 50_000, "." * 100_000, "1:" * 50_000, "a:1@" + "b." * 190):
        p.pattern_spans(text)
        for chain in p.chains_of(text):
            p.chain_features(text, chain)


def test_viterbi_equals_search_of_all_labellings():
    import itertools

    import numpy as np
    rng = np.random.default_rng(0)
    field = p.ShapeField()
    field.weight = rng.normal(size=field.weight.shape)
    field.move += rng.normal(size=field.move.shape)
    chains = [[[int(f) for f in rng.integers(0, p.FEATURES, 6)] for _ in range(n)] for n in (3, 1, 4, 2, 1)]
    for chain, tags in zip(chains, field.decode(chains)):
        score = [field.weight[f].sum(0) for f in chain]

        def value(path, score=score):
            return field.first[path[0]] + sum(s[t] for s, t in zip(score, path)) + sum(field.move[a, b] for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(field.labels), repeat=len(chain)), key=value)
        assert tuple(tags) == best


def test_model_adds_unlisted_forms_and_leaves_clean_text(spark):
    rng = random.Random(4)
    # Invented texts with invented numbers.
    rows = [(k, f"word {rng.choice(['call', 'or', ''])} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} there {rng.randint(1, 2030)} pages") for k in range(150)]
    rows += [(200, "ring (212) 555-0147 now"), (201, "version 2.0 of 1999, 1234567890123 items"), (202, None), (203, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")
    model = p.train(p.labelled_table(df))
    found = p.find_personal_data(df, model)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert got[200] == [("phone", 5, 19)]
    assert got[201] == got[202] == got[203] == []
    texts = {r.doc_id: r.text for r in p.masked(found).collect()}
    assert texts[200] == "ring [phone] now" and texts[202] is None and texts[203] == ""
    assert all("[phone] there" in texts[k] and "555" not in texts[k] for k in range(150))


def test_model_adds_addresses_in_other_forms(spark):
    # Invented addresses.
    rows = [(k, f"write to user{k}@mail.example.com or 10.0.{k}.7 at 12:30:{k % 50 + 10} today") for k in range(100)]
    rows += [(k, f"host 10.1.{k - 100}.9 is up") for k in range(100, 190)]
    odd = ["ask info@m\u00fcller.example now", "(\u043f\u043e\u0447\u0442\u0430@\u043f\u0440\u0438\u043c\u0435\u0440.\u0440\u0444)", "from 2001:db8::8a2e:370:7334, twice",
           "at 12:30:45 @jo.smith a@b 00:1a:2b:3c:4d:5e"]
    df = spark.createDataFrame(rows + [(200 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    found = p.find_personal_data(df, p.train(p.labelled_table(df)))
    texts = {r.doc_id: r.text for r in p.masked(found.where("doc_id >= 200")).collect()}
    assert [texts[200 + k] for k in range(4)] == ["ask [email] now", "([email])", "from [ip], twice", odd[3]]


def test_every_address_of_a_long_word_is_found():
    # Invented addresses.
    one, two = "info@m\u00fcller.example", "anna@m\u00fcller.example"
    for word in (f"{one},{two}", f"[{one};{two}]", "x" * 500 + f",{one}" + ",y" * 500 + f",{two},z", f'{{"a":"{one}","b":"{two}"}}'):
        assert [word[a:b] for _, a, b in p.addresses_in(word)] == [one, two]
    assert p.addresses_in("a@b@c.example") == p.addresses_in("@" * 50_000) == p.addresses_in("a." * 50_000) == []
    assert p.addresses_in("x@" + "a." * 50_000) == []


def test_documents_equal_plain_search(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = p.personal_data(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = [f"{p.KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for k, _, _ in spans) for n in range(4)]
        assert set(listed) <= set(r.spans.split(",")) | {""}
        more = [s.split(":") for s in set(r.spans.split(",")) - {*listed, ""}]
        assert all(int(a) >= end or int(b) <= start for _, a, b in more for _, start, end in spans)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert p.find_personal_data(df, p.train(p.labelled_table(df))).count() == 0
