"""Language-model scores of documents from an Elias-Fano n-gram trie.

The model gives each token a probability after the one or two tokens before it.
A text's end is a token too, and also stands before the first word of a text.
All words that the training texts lack count as one unknown word. Words, pairs and
triples of tokens are learned if they occur ``LEAST`` times, however large the
corpus is; rarer words keep their own counts. Probabilities are interpolated with
those of the shorter context (Witten-Bell).

The trie is kept in parts by context, since it grows with the corpus. A token's part
follows from the word before it, so a part can count, smooth and look up all that its
tokens need. A frequent word's tokens spread over several parts by the word before
that; its pairs are then counted apart and given to each of them. No part has much
more than ``PART_TOKENS`` tokens.

Within a part, each word has two families of children: the words that follow it, and
those that come before it, which have the words that follow both as children. A level
keeps its word numbers and its child pointers as non-decreasing sequences in
Elias-Fano code: the numbers of each family are raised by the last value of the family
before, and a child is found as the successor of its own number plus that amount. The
numbers asked for are sorted, so one pass over a level finds them all. Probabilities and
back-off weights are quantised to 16 bits in fixed steps. All levels lie in one file that
the task maps into memory.

Documents are first written as blocks of word numbers with a list of distinct words,
so that later passes neither split nor move their texts.

Defined results: a null text is the empty text, which has one token, its end;
equal texts have equal scores; without training texts all words are unknown
and certain, with score 0; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, remainder, text_blocks
from clickcast.llm.elias_fano import EliasFano
from clickcast.operators.ranking import running_totals
from clickcast.session import passing_table, release_shuffles, written

LEAST = 2
PART_TOKENS = 1_500_000
#: Bytes of text in a block. Larger ones list fewer words twice, but need more memory.
BLOCK_BYTES = 6_000_000
#: Quantisation step of log10 probabilities: 1/2048, so 16 bits reach down to -32.
STEP = 2048
LOW = (1 << 32) - 1


def quantised(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(np.maximum(share, 1e-300)) * STEP), 65535).astype(np.uint16)


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)


class Level:
    """Children (``words``) of numbered parents, in order, with a value for each."""

    def __init__(self, parents: np.ndarray, words: np.ndarray, families: int, share: np.ndarray):
        first = np.searchsorted(parents, np.arange(families + 1))
        last = np.zeros(families, np.int64)
        full = first[1:] > first[:-1]
        last[full] = words[first[1:][full] - 1]
        base = np.append(0, np.cumsum(last))
        self.words = EliasFano(words + base[parents])
        self.first = EliasFano(first)
        self.log = quantised(share)

    def find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Number of the child of each parent (-1: none) with this word, -1 if there is none."""
        keys, back = np.unique((parent + 1) << 32 | word, return_inverse=True)
        parent, word = (keys >> 32) - 1, keys & LOW
        out = np.full(len(keys), -1, np.int64)
        if not self.words.size:
            return out[back]
        asked = np.flatnonzero(parent >= 0)
        new = np.diff(parent[asked], prepend=-1) > 0  # the keys are in order
        families, of = parent[asked][new], np.cumsum(new) - 1
        low, stop = self.first[families], self.first[families + 1]
        # A family's numbers lie above the last one of the family before, by which they were
        # raised. So the wanted numbers up to its own last one rise from family to family.
        base, last = np.zeros(len(families), np.int64), np.zeros(len(families), np.int64)
        base[low > 0] = self.words[low[low > 0] - 1]
        last[low < stop] = self.words[stop[low < stop] - 1]
        want = word[asked] + base[of]
        within = want <= last[of]
        at, equal = self.words.successors(want[within])
        out[asked[within][equal]] = at[equal]
        return out[back]


def smoothed(parents: np.ndarray, counts: np.ndarray, times: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Witten-Bell: probability of each child, and what each parent leaves to the shorter
    context. ``times``: how often the parent occurs; ``shorter``: the children's
    probabilities in the shorter context."""
    seen = np.bincount(parents, weights=counts, minlength=len(times))
    whole = np.maximum(times + np.bincount(parents, minlength=len(times)), 1)
    rest = 1 - seen / whole
    return counts / whole[parents] + rest[parents] * shorter, rest


class Trie:
    """One part of the model, from its training tokens: numbers of the word two before
    (``a``, 0: unknown), the word before (``b``) and the token (``c``, 0: unknown), with the
    quantised probability of ``c`` by itself. ``pairs`` are counts of (b, c) that other
    parts share, as ``b << 32 | c``, with the same probability."""

    def __init__(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, alone: np.ndarray,
                 pairs: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        if pairs is None:
            pairs = (np.empty(0, np.int64),) * 3
        own = ~np.isin(b, np.unique(pairs[0] >> 32))
        keys, counts = counted(np.append(b[own] << 32 | c[own], pairs[0]),
                               np.append(np.ones(own.sum(), np.int64), pairs[1]))
        before, parents = np.unique(keys >> 32, return_inverse=True)
        times = np.bincount(parents, weights=counts, minlength=len(before))
        good = (counts >= LEAST) & (keys & LOW > 0)
        keys, counts, parents = keys[good], counts[good], parents[good]
        known, at = np.unique(np.append(c, pairs[0] & LOW), return_index=True)
        word_share = 10 ** (np.append(alone, pairs[2])[at] / -STEP)
        share, rest = smoothed(parents, counts, times, word_share[np.searchsorted(known, keys & LOW)] if len(keys) else np.empty(0))
        self.roots = Level(np.zeros(len(before), np.int64), before, 1, rest)
        self.after = Level(parents, keys & LOW, len(before), share)

        two = a > 0
        context, at, times = np.unique(np.searchsorted(before, b[two]) << 32 | a[two], return_inverse=True, return_counts=True)
        triples, count = counted(at << 32 | c[two])
        good = (count >= LEAST) & (triples & LOW > 0)
        triples, count = triples[good], count[good]
        used, parents = np.unique(triples >> 32, return_inverse=True)
        context, times = context[used], times[used]
        pair = before[context >> 32][parents] << 32 | triples & LOW
        longer, rest = smoothed(parents, count, times, share[np.searchsorted(keys, pair)] if len(pair) else np.empty(0))
        self.behind = Level(context >> 32, context & LOW, len(before), rest)
        self.both = Level(parents, triples & LOW, len(context), longer)

    def mapped(self) -> Trie:
        """This trie with its arrays in a file mapped into memory; the file has
        no name any more, so it goes when the task ends."""
        places = [(holder, name) for level in (self.roots, self.after, self.behind, self.both) for holder, names in (
            (level.words, ("low", "high", "before")), (level.first, ("low", "high", "before")), (level, ("log",))) for name in names]
        with tempfile.TemporaryFile() as file:
            starts = []
            for holder, name in places:
                starts.append(file.tell())
                data = getattr(holder, name).tobytes()
                file.write(data + bytes(-len(data) % 8))
            size = file.tell()
            file.flush()
            whole = np.memmap(file, np.uint8, "r", shape=(size,))
        for (holder, name), start in zip(places, starts):
            old = getattr(holder, name)
            setattr(holder, name, whole[start:start + old.nbytes].view(old.dtype))
        return self

    def score(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """log10 probability of each token ``c`` after ``a`` and ``b``."""
        out = alone.astype(np.int64)
        word = np.where(c > 0, c, LOW)  # no child has that number
        root = self.roots.find(np.zeros(len(b), np.int64), b)
        behind = self.behind.find(root, np.where(a > 0, a, LOW))
        for parent, weight, children in ((root, self.roots.log, self.after), (behind, self.behind.log, self.both)):
            out[parent >= 0] += weight[parent[parent >= 0]]
            hit = children.find(parent, word)
            out[hit >= 0] = children.log[hit[hit >= 0]]
        return out / -STEP


def packed(numbers: np.ndarray) -> bytes:
    """Compressed byte planes of an int array; most word numbers are small."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def one(values: pa.Array) -> pa.Array:
    """A column whose only row is this list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def word_blocks(docs: DataFrame, doc_id: str, text: str, training: Column) -> DataFrame:
    """Documents as word numbers: one row per block of texts with its distinct
    ``words``, how often each occurs in ``training`` texts (``counts``), and for
    each document its ``row``, its id, whether it is a training text (``used``), and its
    numbers (``packed``). Each text starts and ends with the empty word; the first is no token."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", BLOCK_BYTES):
            index: dict[bytes, int] = {b"": 0}
            numbers, ends = [], [0]
            for raw in column(batch, "text").cast(pa.binary()).to_pylist():
                numbers.append(0)
                numbers += [index.setdefault(w, len(index)) for w in (raw or b"").lower().split()]
                numbers.append(0)
                ends.append(len(numbers))
            flat = np.array(numbers, np.int32)
            used = column(batch, "training").fill_null(False)
            trained = np.repeat(used.to_numpy(zero_copy_only=False), np.diff(ends))
            trained[ends[:-1]] = False
            counts = np.bincount(flat[trained], minlength=len(index))
            yield pa.RecordBatch.from_arrays(
                [one(pa.array(list(index), pa.binary()).cast(pa.string())), one(pa.array(counts, pa.int64())),
                 one(column(batch, "row")), one(column(batch, "doc_id")), one(used), pa.array([packed(flat)], pa.binary()),
                 one(pa.array(ends, pa.int32()))], names=["words", "counts", "rows", "ids", "used", "numbers", "ends"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                        F.col(text).alias("text"), training.alias("training"))
    made = texts.mapInArrow(number, "words array<string>, counts array<long>, rows array<long>, ids array<long>, "
                                    "used array<boolean>, numbers binary, ends array<int>")
    return made.withColumn("block", F.monotonically_increasing_id())


def cells(batch: pa.RecordBatch, row: int, *names: str) -> list[pa.Array]:
    """The lists that one row has in these columns."""
    return [column(batch, n).slice(row, 1).flatten() for n in names]


class WordCounts:
    """Training counts of words from their symbols. Symbols from 1 are ranks by falling
    count, so only the last symbol of each count is kept; that makes less than
    sqrt(2 * tokens) numbers. A word below ``LEAST`` has its negative count as symbol."""

    def __init__(self, words_by_count: dict[int, int], tokens: int):
        self.tokens, self.distinct = tokens, sum(n for count, n in words_by_count.items() if count)
        self.values = np.array(sorted((c for c in words_by_count if c >= LEAST), reverse=True), np.int64)
        self.last = np.cumsum([words_by_count[c] for c in self.values.tolist()], dtype=np.int64)

    def of(self, symbol: np.ndarray) -> np.ndarray:
        out = np.maximum(-symbol, 0)
        often = symbol > 0
        out[often] = self.values[np.searchsorted(self.last, symbol[often])]
        return out

    def alone(self, symbol: np.ndarray) -> np.ndarray:
        """Quantised probability of each word without a context."""
        count = self.of(symbol)
        return quantised(np.where(count > 0, count, max(self.distinct, 1)) / max(self.tokens + self.distinct, 1)).astype(np.int64)


def with_symbols(blocks: DataFrame, tokens: int) -> tuple[DataFrame, WordCounts]:
    """``blocks`` with ``symbols`` in place of their words: for each word its number in
    the block and its symbol in all texts."""
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w")) \
        .select("block", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    totals = written(listed.groupBy("word").agg(F.sum("count").alias("total")), "word-totals")
    release_shuffles(blocks.sparkSession)
    often = totals.where(F.col("total") >= LEAST).withColumn("symbol", F.lit(1))
    ranked = running_totals(often, F.struct((-F.col("total")).alias("least"), "word").asc(), ["symbol"])
    known = written(totals.where(F.col("total") < LEAST).select("word", (-F.col("total")).cast("int").alias("symbol")).union(
        ranked.select("word", F.col("symbol_cum").cast("int"))), "word-symbols")
    back = listed.select("block", "number", "word").join(known, "word").groupBy("block").agg(
        F.collect_list(F.struct("number", "symbol")).alias("symbols"))
    by_count = dict(map(tuple, totals.groupBy("total").count().collect()))
    with passing_table(back, "block-symbols") as back:
        release_shuffles(blocks.sparkSession)
        return written(blocks.drop("words", "counts").join(back, "block"), "numbered-blocks"), WordCounts(by_count, tokens)


class Tokens:
    """The tokens of one block in order, with their contexts and parts."""

    def __init__(self, batch: pa.RecordBatch, k: int, words: WordCounts, parts: int, all_tokens: int):
        self.rows, self.ids, used, ends, symbols = cells(batch, k, "rows", "ids", "used", "ends", "symbols")
        symbol = np.empty(len(symbols), np.int64)
        symbol[symbols.field(0).to_numpy()] = symbols.field(1).to_numpy()
        flat, edges = unpacked(column(batch, "numbers")[k].as_py(), ends[-1].as_py()), ends.to_numpy()
        sizes = np.diff(edges) - 1
        first = np.zeros(len(flat), bool)
        first[edges[:-1]] = True
        at = np.flatnonzero(~first)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.sizes, self.used = sizes, used.to_numpy(zero_copy_only=False)
        self.c, self.b = symbol[flat[at]], np.maximum(symbol[flat[at - 1]], 0)
        self.a = np.where(first[at - 1], 0, np.maximum(symbol[flat[at - 2]], 0))
        self.count = words.of(symbol)[flat[at]]
        # A word with more tokens than a part has on average has several parts.
        self.spread = np.minimum(1 + words.of(symbol)[flat[at - 1]] * parts // max(all_tokens, 1), parts)
        self.home = self.b * 2654435761 % (1 << 32) % parts
        self.part = (self.home + (self.a * 40503 + 7) % 65521 % self.spread) % parts


#: Rows that go to the parts. Part -1 or less: what a block knows of its documents itself.
QUERY = ("part int, rows array<long>, ids array<long>, sizes array<long>, known array<long>, base array<double>, "
         "score array<double>, first long, docs int, tokens int, numbers binary, shared array<struct<pair: long, count: long>>")


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (by smoothed word counts
    alone) and ``score``, the model's log10 probability of the text."""
    with passing_table(word_blocks(docs, doc_id, text, training), "word-blocks") as listed:
        found = listed.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)),
                           F.sum(F.element_at("ends", -1))).first()
        tokens, all_tokens = found[0] or 0, found[1] or 0
        blocks, words = with_symbols(listed, tokens)
    parts = all_tokens // PART_TOKENS + 1
    sums = ["n_tokens", "n_known", "base_score", "score"]
    answer = ["first", "rows", "score", "ids", "sizes", "known", "base"]
    names = ["part", "rows", "ids", "sizes", "known", "base", "score", "first", "docs", "tokens", "numbers", "shared"]
    lists = [pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
    pair = pa.list_(pa.struct([("pair", pa.int64()), ("count", pa.int64())]))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block what it knows itself, and for each part the tokens to score there."""
        for batch in batches:
            for k in range(batch.num_rows):
                t = Tokens(batch, k, words, parts, all_tokens)
                n = len(t.sizes)
                base = np.log10((t.count + 1) / (tokens + words.distinct + 1))
                own = np.where(t.b == 0, words.alone(t.c) / -STEP, 0)
                known, base, score = (np.bincount(t.doc, weights=x, minlength=n) for x in (t.count > 0, base, own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - column(batch, "block")[k].as_py() % parts], pa.int32()), one(t.rows), one(t.ids),
                     *(one(pa.array(x)) for x in (t.sizes.astype(np.int64), known.astype(np.int64), base, score)),
                     *(pa.nulls(1, x) for x in (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pair))], names=names)
                order = np.flatnonzero(t.b > 0)
                order = order[np.argsort(t.part[order], kind="stable")]
                cuts = np.searchsorted(t.part[order], np.arange(parts + 1))
                for part in np.flatnonzero(cuts[1:] > cuts[:-1]):
                    some = order[cuts[part]:cuts[part + 1]]
                    docs, sizes = np.unique(t.doc[some], return_counts=True)
                    # The rows of a block have consecutive numbers.
                    data = packed(np.concatenate([np.diff(docs, prepend=0), 2 * sizes + t.used[docs], t.a[some], t.b[some], t.c[some]]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), *(pa.nulls(1, x) for x in lists), t.rows[:1],
                         *(pa.array([x], pa.int32()) for x in (len(docs), len(some))), pa.array([data], pa.binary()), pa.nulls(1, pair)],
                        names=names)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the pairs whose first word has several parts."""
        for batch in batches:
            for k in range(batch.num_rows):
                t = Tokens(batch, k, words, parts, all_tokens)
                some = np.flatnonzero((t.spread > 1) & t.used[t.doc] & (t.b > 0))
                keys, at, counts = np.unique(t.b[some] << 32 | np.maximum(t.c[some], 0), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, counts, t.home[some][at], t.spread[some][at])],
                                                 names=["pair", "count", "home", "spread"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From each part, whose rows follow each other, one row per block with the sums of its documents."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                part = row.column(0)[0].as_py()
                if part < 0:
                    own = [column(row, c) for c in ("rows", "score", "ids", "sizes", "known", "base")]
                    yield pa.RecordBatch.from_arrays([own[0].flatten()[:1], *own], names=answer)
                    continue
                if held and held[0].column(0)[0].as_py() != part:
                    yield from scored(held)
                    held = []
                held.append(row)
        if held:
            yield from scored(held)

    def scored(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, rows, used, numbers, shared = [], [], [], [], None
        for row in held:
            if column(row, "numbers")[0].is_valid:
                first, docs, n = (column(row, c)[0].as_py() for c in ("first", "docs", "tokens"))
                data = unpacked(column(row, "numbers")[0].as_py(), 2 * docs + 3 * n)
                sizes = data[docs:2 * docs]
                firsts.append(first)
                rows.append(np.repeat(first + np.cumsum(data[:docs], dtype=np.int64), sizes >> 1))
                used.append(np.repeat(sizes & 1 == 1, sizes >> 1))
                numbers.append(data[2 * docs:].reshape(3, n))
            else:
                given = cells(row, 0, "shared")[0]
                keys, counts = given.field(0).to_numpy(), given.field(1).to_numpy()
                shared = keys, counts, words.alone(keys & LOW)
        if not rows:
            return
        row, trained = np.concatenate(rows), np.concatenate(used)
        a, b, c = np.concatenate(numbers, axis=1).astype(np.int64)
        values = np.array([a, b, np.maximum(c, 0), words.alone(c)])
        trie = Trie(*values[:, trained], shared).mapped()
        documents, at = np.unique(row, return_inverse=True)
        score = np.bincount(at, weights=trie.score(*values))
        firsts = np.sort(firsts)
        edges = pa.array(np.append(np.searchsorted(documents, firsts), len(documents)), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(firsts), *(pa.ListArray.from_arrays(edges, pa.array(x)) for x in (documents, score)),
                                          *(pa.nulls(len(firsts), x) for x in lists[1:5])], names=answer)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document from the answers to its block, which follow each other."""
        first, own, total = None, None, np.empty(0)

        def documents() -> pa.RecordBatch:
            ids, sizes, known, base = own
            return pa.RecordBatch.from_arrays([ids, sizes, known, base, pa.array(total[:len(ids)])], names=["id", *sums])

        for batch in batches:
            for k in range(batch.num_rows):
                if column(batch, "first")[k].as_py() != first:
                    if own:
                        yield documents()
                    first, own, total = column(batch, "first")[k].as_py(), None, np.empty(0)
                at, score = (x.to_numpy() for x in cells(batch, k, "rows", "score"))
                at = at - first
                total = np.append(total, np.zeros(max(at[-1] + 1 - len(total), 0)))
                total[at] += score
                if column(batch, "ids")[k].is_valid:
                    own = cells(batch, k, "ids", "sizes", "known", "base")
        if own:
            yield documents()

    often = blocks.mapInArrow(pairs, "pair long, count long, home long, spread long").groupBy("pair").agg(
        F.sum("count").alias("count"), *[F.max(c).alias(c) for c in ("home", "spread")])
    places = F.transform(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1), lambda i: (F.col("home") + i) % parts)
    often = often.withColumn("part", F.explode(places)).groupBy(F.col("part").cast("int")).agg(
        F.collect_list(F.struct("pair", "count")).alias("shared"))
    queries = blocks.mapInArrow(asked, QUERY).unionByName(often, allowMissingColumns=True)
    dealt = queries.repartition("part").sortWithinPartitions("part")
    answers = dealt.mapInArrow(answered, "first long, rows array<long>, score array<double>, ids array<long>, "
                                         "sizes array<long>, known array<long>, base array<double>")
    out = answers.repartition("first").sortWithinPartitions("first").mapInArrow(
        summed, "id long, n_tokens long, n_known long, base_score double, score double")
    return out.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                      "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
