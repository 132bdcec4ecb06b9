"""Byte-pair encoding of whole documents through a pair occurrence index.

All distinct words of a block are laid out in one flat symbol array. An index
maps each mergeable pair to every position where it occurs; the lowest rank
that has positions is applied to all of them at once, and only the lists of the
neighbouring pairs change. The vocabulary is a ``tokenizers`` JSON file with
byte-level symbols and a word-end suffix; encoding and decoding equal that
library's.

Defined results: a null text is the empty text and has no tokens; repeated and
tied rows each keep their own result; an empty table gives an empty table;
columns of the input named like an output column are replaced by it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, map_blocks

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Python's split() also cuts at these four, which are not white space here.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is
    printable Latin-1, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Vocabulary:
    """Merge table, word splitter and token texts of one tokenizer file."""

    def __init__(self, spec: str):
        raw = json.loads(spec)
        model = raw["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pieces = raw["pre_tokenizer"]["pretokenizers"]
        self.pattern = next(p["pattern"]["Regex"] for p in pieces if p["type"] == "Split")
        self.special = {t["content"]: t["id"] for t in raw["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.texts = [""] * size
        for text, i in [*vocab.items(), *self.special.items()]:
            self.texts[i] = text
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        self.size = size
        self.left, self.right = np.divmod(keys, size)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], -1)


class PairIndex:
    """Positions of every mergeable pair in a flat array of word symbols."""

    def __init__(self, vocab: Vocabulary, symbols: np.ndarray, ends: np.ndarray):
        n = len(symbols)
        self.vocab = vocab
        # One spare cell at the end stands for "no neighbour".
        self.symbol = np.append(symbols, -1)
        self.next = np.arange(1, n + 2)
        self.previous = np.arange(-1, n)
        self.next[ends - 1] = n
        self.next[n] = n
        self.previous[np.append(0, ends[:-1])] = n
        self.previous[n] = n
        self.lists: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.arange(n))

    def add(self, at: np.ndarray) -> None:
        """Enter the pairs that start at the positions ``at``."""
        right = self.symbol[self.next[at]]
        at, right = at[right >= 0], right[right >= 0]
        rank = self.vocab.ranks(self.symbol[at], right)
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
        for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if r not in self.lists:
                self.lists[r] = []
                heapq.heappush(self.active, r)
            self.lists[r].append(at[a:b])

    def run(self) -> np.ndarray:
        """Apply every active rank in ascending order; the symbols that are left
        stand at the positions where the result is not negative."""
        vocab, symbol, following = self.vocab, self.symbol, self.next
        while self.active:
            r = heapq.heappop(self.active)
            lists = self.lists.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = vocab.left[r], vocab.right[r]
            after = following[at]
            good = (symbol[at] == a) & (symbol[after] == b)
            at, after = at[good], after[good]
            if a == b and len(at) > 1:
                # In a run such as "aaa" pairs overlap: take every other one from the left.
                fresh = np.append(True, at[1:] != after[:-1])
                begin = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                keep = (np.arange(len(at)) - begin) % 2 == 0
                at, after = at[keep], after[keep]
            if not len(at):
                continue
            symbol[at] = vocab.merged[r]
            symbol[after] = -1
            beyond = following[after]
            following[at] = beyond
            inside = beyond < len(symbol) - 1
            self.previous[beyond[inside]] = at[inside]
            before = self.previous[at]
            before = before[before < len(symbol) - 1]
            self.add(np.unique(np.concatenate([before, at])))
        return symbol[:-1]


def lowered(word: str) -> str:
    """Lower case character by character: no special form for a final sigma."""
    word = unicodedata.normalize("NFC", word)
    return "".join(c.lower() for c in word) if "Σ" in word else word.lower()


def encode_words(vocab: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and the offsets of each word in it."""
    find = regex.compile(vocab.pattern).findall
    pieces: dict[str, int] = {}
    of, counts = [], []
    for word in words:
        parts = find(lowered(word))
        counts.append(len(parts))
        of += [pieces.setdefault(p, len(pieces)) for p in parts]
    if not pieces:
        return np.empty(0, np.int64), np.zeros(len(words) + 1, np.int64)
    raw = [p.encode() for p in pieces]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([len(p) for p in raw])
    symbols = vocab.inner[data]
    symbols[ends - 1] = vocab.final[data[ends - 1]]
    left = PairIndex(vocab, symbols, ends).run()
    alive = left >= 0
    tokens = left[alive]
    token_ends = np.cumsum(alive)[ends - 1]
    values, lengths = gather(tokens, np.append(0, token_ends), np.array(of, np.int64))
    piece_ends = np.append(0, np.cumsum(lengths))
    return values, piece_ends[np.append(0, np.cumsum(counts))]


def gather(values: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated lists number ``at`` of a ragged array, and their lengths."""
    length = (offsets[1:] - offsets[:-1])[at]
    ends = np.cumsum(length)
    shift = np.repeat(offsets[:-1][at] - (ends - length), length)
    return values[shift + np.arange(len(shift))], length


def encode_texts(vocab: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the offsets of each text in it."""
    special = re.compile("(" + "|".join(map(re.escape, vocab.special)) + ")") if vocab.special else None
    split = re.compile(f"[^{SPACE}]+").findall
    index: dict[str, int] = {}
    # A special token is entered under a key with a space, which no word has.
    marks = {index.setdefault(" " + t, len(index)): i for t, i in vocab.special.items()}
    of: list[int] = []
    ends = [0]
    for text in texts:
        text = text or ""
        parts = [text]
        if special and any(t in text for t in vocab.special):
            parts = special.split(text)
        for k, part in enumerate(parts):
            if k % 2:
                of.append(index[" " + part])
                continue
            words = split(part) if NOT_SPACE.search(part) else part.split()
            of += [index.setdefault(w, len(index)) for w in words]
        ends.append(len(of))
    words = list(index)
    values, offsets = encode_words(vocab, words[len(marks):])
    values = np.append(np.array(list(marks.values()), np.int64), values)
    offsets = np.append(np.arange(len(marks)), offsets + len(marks))
    ids, lengths = gather(values, offsets, np.array(of, np.int64))
    return ids, np.append(0, np.cumsum(lengths))[ends]


def decode_ids(vocab: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The token texts of each list of ids, joined by spaces."""
    texts = list(map(vocab.texts.__getitem__, ids.tolist()))
    return [" ".join(texts[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                     decoded: bool = False) -> DataFrame:
    """``docs`` with its token ids as ``ids`` (array of int), and with the text
    decoded from them as ``decoded`` if asked for.

    ``tokenizer`` is the content of the tokenizer file; its vocabulary has a
    fixed size, so every executor gets all of it."""
    vocab = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))

    def work(block: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = encode_texts(vocab.value, column(block, text).to_pylist())
        out = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
        if decoded:
            out.append(pa.array(decode_ids(vocab.value, ids, offsets), pa.string()))
        return out

    return map_blocks(docs, text, work, "ids array<int>" + ", decoded string" * decoded)


def tokenizer_file(folder: str, name: str = "word_bpe_49k.json") -> str:
    with open(f"{folder}/{name}", encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both
    results. ``tokenizers`` is the folder of tokenizer files (default: the
    environment variable TOKENIZER_DIR)."""
    spec = tokenizer_file(tokenizers or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, spec, decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
