import random

import numpy as np

from clickcast.llm.token_files import document_lengths, token_blocks


def test_lengths_across_blocks_equal_plain_scan(spark, tmp_path):
    rng = random.Random(7)
    want = {}
    for k in range(6):
        docs = [[rng.randint(1, 9) for _ in range(rng.choice([0, 1, 3, 8, 40]))] for _ in range(k * 4)]
        flat = [t for d in docs for t in [*d, 0]]
        if k % 2 and flat:
            flat = flat[:-1] if docs[-1] else flat + [5]
            docs = docs if docs[-1] else docs + [[5]]
        np.array(flat, "<u2").tofile(tmp_path / f"part-{k}")
        start = 0
        for n, d in enumerate(docs):
            want[f"part-{k}", n] = (start, len(d))
            start += len(d) + 1
    for block in (4, 7, 1000):
        rows = document_lengths(token_blocks(spark, str(tmp_path), 2, block), end=0, block=block).collect()
        assert {(r.file.split("/")[-1], r.nth): (r.start, r.n_tokens) for r in rows} == want
        assert len(rows) == len(want)
