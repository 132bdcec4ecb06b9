import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickcast.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
# Invented texts with odd white space, scripts and special-token strings.
TEXTS = ["", None, "a", "Hello  World's it's 12345!!", "aaaa aaa aaaaaaaaaaaaaaaaaaaaa", "\x1c\x1dx\x1f y z q​",
         "Café ΣΣΣ İstanbul 漢字かな \U0001f600\U0001f600",
         "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "don't we'll 'sudden ''''s", "the " * 3000, "z" * 5000,
         "ไทย ́ ½² _under_ #tag @me x\x00y"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def spec():
    return bpe.tokenizer_file(FOLDER)


def check(library, rows):
    for r in rows:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want, r["text"][:80]
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_equals_library_on_odd_texts(spark, library, spec):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, ids string")
    rows = bpe.encode_documents(df, spec, decoded=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    check(library, rows)


def test_equals_library_on_documents(spark, library, spec, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    check(library, bpe.encode_documents(docs, spec, decoded=True).collect())


def test_empty_table(spark, spec):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(df, spec).count() == 0


def test_block_size_does_not_matter(spec):
    vocab = bpe.Vocabulary(spec)
    ids, offsets = bpe.encode_texts(vocab, TEXTS)
    alone = [bpe.encode_texts(vocab, [t])[0] for t in TEXTS]
    assert np.array_equal(ids, np.concatenate(alone))
    assert np.array_equal(np.diff(offsets), [len(a) for a in alone])
