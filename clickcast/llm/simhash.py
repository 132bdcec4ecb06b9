"""Near-duplicate groups of documents by SimHash and Golay-code fuzzy keys.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints that differ in at most ``MAX_BITS`` bits are linked and
the connected groups are returned.

To find the links without comparing everything, a fingerprint is cut into three
segments, and each is decoded to the nearest codeword of the perfect binary
Golay code (23 bits, 12 of them data, every word within 3 bits of one
codeword). A segment and its 23 neighbours decode to at most six codewords, and
any two segments within two bits of each other share one of them. Four errors
over three segments leave two segments with at most two errors together, so
linked fingerprints always share one key made of two codeword indices. Rows
with a common key are compared in full, and each task passes on only a spanning
forest of the links that it found, never all pairs.

Defined results: a null, empty or blank text has fingerprint zero and is linked
like any other; texts shorter than a shingle are hashed whole; equal
fingerprints form one group; the group's id is its smallest document id; an
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, map_blocks
from clickcast.llm.graph import components, cut

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b110001110101
COMPARE_ROWS = 1 << 20


def spread_table() -> np.ndarray:
    """For each byte value a 64-bit word whose eight byte lanes hold its bits."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    return np.ascontiguousarray(bits).view(np.uint64).ravel()


SPREAD = spread_table()


def majority(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each run of hashes that ends at ``ends``, the bits set in over half of it."""
    counts = np.diff(ends, prepend=0)
    out = np.zeros(len(ends), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Byte lanes hold sums up to 255, so longer runs are summed in pieces.
    pieces = -(-counts[full] // 255)
    owner = np.repeat(np.arange(len(full)), pieces)
    first = np.append(0, np.cumsum(pieces))[:-1]
    begin = (ends - counts)[full][owner] + 255 * (np.arange(len(owner)) - first[owner])
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bits = np.empty((len(full), 64), bool)
    for k in range(8):
        lanes = np.add.reduceat(SPREAD[octets[:, k]], begin).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(lanes, first, axis=0, dtype=np.int64)
        bits[:, 8 * k:8 * k + 8] = 2 * totals > counts[full][:, None]
    out[full] = np.packbits(bits, axis=1).view(np.uint64).ravel()
    return out


def shingle_hashes(raw: bytes, size: int) -> list[int]:
    words = raw.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]


def fingerprint_documents(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the 64-bit SimHash ``fingerprint`` (a signed long) of each text."""
    def work(block: pa.RecordBatch) -> list[pa.Array]:
        texts = column(block, text).cast(pa.binary()).to_pylist()
        hashes, ends = [], []
        total = 0
        for raw in texts:
            own = shingle_hashes(raw or b"", shingle)
            total += len(own)
            hashes.append(np.array(own, np.uint64))
            ends.append(total)
        return [pa.array(majority(np.concatenate(hashes), np.array(ends)).view(np.int64))]

    return map_blocks(docs, text, work, "fingerprint long")


class GolayCode:
    """Nearest-codeword tables of the binary Golay code, built from its generator."""

    def __init__(self) -> None:
        one = np.array([self._syndrome(1 << i) for i in range(23)])
        self.by_byte = np.zeros((3, 256), np.int64)
        for k in range(3):
            for b in range(256):
                for i in range(8):
                    if b >> i & 1 and 8 * k + i < 23:
                        self.by_byte[k, b] ^= one[8 * k + i]
        self.error = np.zeros(1 << 11, np.int64)
        for a in range(23):
            for b in range(a, 23):
                for c in range(b, 23):
                    e = 1 << a | 1 << b | 1 << c
                    self.error[self.syndrome(np.array([e]))[0]] = e
        # Of the 23 neighbours of a word, the codewords other than its own, as differences.
        other = np.zeros((1 << 11, 5), np.int64)
        for s in range(1 << 11):
            found = {int(1 << i ^ self.error[s ^ one[i]] ^ self.error[s]) for i in range(23)} - {0}
            other[s, :len(found)] = sorted(found)
        self.other = other

    @staticmethod
    def _syndrome(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= GENERATOR << (i - 11)
        return word

    def syndrome(self, word: np.ndarray) -> np.ndarray:
        t = self.by_byte
        return t[0, word & 255] ^ t[1, word >> 8 & 255] ^ t[2, word >> 16]

    def indices(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword, and of the up to five next ones (-1: none)."""
        s = self.syndrome(word)
        nearest = word ^ self.error[s]
        other = self.other[s]
        return nearest >> 11, np.where(other > 0, (nearest[:, None] ^ other) >> 11, -1)


def fuzzy_keys(code: GolayCode, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every fingerprint, and the row that each key belongs to.

    For each two segments: the nearest codewords of both, or that of one with a
    next one of the other."""
    own = [code.indices((prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)) for at, n in SEGMENTS]
    rows = np.arange(len(prints))
    keys, of = [], []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        (a, more_a), (b, more_b) = own[i], own[j]
        base = pair << 24
        keys.append(base | a << 12 | b)
        of.append(rows)
        for k in range(5):
            for good, key in ((more_a[:, k] >= 0, more_a[:, k] << 12 | b), (more_b[:, k] >= 0, a << 12 | more_b[:, k])):
                keys.append(base | key[good])
                of.append(rows[good])
    return np.concatenate(keys), np.concatenate(of)


def close_pairs(keys: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows with equal keys (sorted) whose fingerprints differ in few bits."""
    run_end = np.searchsorted(keys, keys, side="right")
    left = np.flatnonzero(run_end > np.arange(len(keys)) + 1)
    shift = 1
    while len(left):
        for a in range(0, len(left), COMPARE_ROWS):
            some = left[a:a + COMPARE_ROWS]
            near = some[np.bitwise_count(prints[some] ^ prints[some + shift]) <= bits]
            if len(near):
                yield near, near + shift
        shift += 1
        left = left[run_end[left] > left + shift]


class Forest:
    """Disjoint sets over a growing number of fingerprints; smallest root wins."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        while True:
            up = self.root[at]
            if np.array_equal(up, at):
                return at
            at = up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))


def similar_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct values of ``fingerprint``
    that connect exactly the fingerprints joined by steps of at most ``bits``."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            keys, of = fuzzy_keys(code, values)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(values[of].view(np.int64))],
                                             names=["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int32), np.empty(0, np.uint64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            distinct, at = np.unique(values, return_inverse=True)
            forest = Forest(len(distinct))
            for a, b in close_pairs(keys, values, bits):
                forest.join(at[a], at[b])
            root = forest.roots(np.arange(len(distinct)))
            moved = root != np.arange(len(distinct))
            return pa.RecordBatch.from_arrays([pa.array(distinct[moved].view(np.int64)),
                                               pa.array(distinct[root[moved]].view(np.int64))], names=["src", "dst"])

        for batch in batches:
            held_keys = np.append(held_keys, batch.column(0).to_numpy())
            held = np.append(held, batch.column(1).to_numpy().view(np.uint64))
            # Rows come sorted by key; the last key may go on in the next batch.
            whole = int(np.searchsorted(held_keys, held_keys[-1])) if len(held) else 0
            if whole >= COMPARE_ROWS:
                yield links(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
        if len(held):
            yield links(held_keys, held)

    keys = prints.select("fingerprint").distinct().mapInArrow(keyed, "key int, fingerprint long")
    dealt = keys.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(linked, "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id of a document that it is linked to, directly or through others."""
    prints = fingerprint_documents(docs.select(doc_id, text), text, shingle).select(doc_id, "fingerprint")
    prints = cut(prints)
    first = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    group = components(similar_links(first, bits))
    named = first.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(lookup, "fingerprint")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
