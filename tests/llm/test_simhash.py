import random

import numpy as np
import xxhash

from clickcast.llm import simhash
from clickcast.llm.graph import components

MASK = (1 << 64) - 1


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    runs = [words[i:i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    """Smallest id reachable, by comparing everything."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", "  \t ", "one", "one two three", "ONE two\nthree", "É x y z w", "long " * 2000]
    for _ in range(25):  # invented texts, each with a few slightly changed copies
        base = rng.choices(words, k=rng.randint(5, 400))
        texts += [" ".join(base)] * 2
        for _ in range(3):
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                               "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: (r.fingerprint & MASK, r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints, 4)
    assert got == {i: (prints[i], groups[i]) for i, _ in rows}


def test_keys_are_shared_within_four_bits():
    rng = np.random.default_rng(1)
    code = simhash.GolayCode()
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in a], np.uint64)
    (ka, ra), (kb, rb) = simhash.fuzzy_keys(code, a), simhash.fuzzy_keys(code, a ^ flips)
    left = set(zip(ra.tolist(), ka.tolist()))
    assert {r for r, k in zip(rb.tolist(), kb.tolist()) if (r, k) in left} == set(range(3000))


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(300, 200), (200, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 300: 200}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
