"""Personal data in texts: exact patterns, and a conditional random field for the rest.

E-mail addresses, IP addresses, card numbers and phone numbers that follow
their usual written form are found by pattern and check (``pattern_spans``). A
linear-chain conditional random field over word shapes finds more of them in
forms that no pattern lists. It labels chains of neighbouring words that hold a
digit or an at sign; all other words are outside by definition, so they part
the chains and leave the best labelling of the whole text unchanged. The model
is trained on a small labelled table and decoded by Viterbi, many chains at a
time. What it adds must still have as many digits as its kind has, or be a whole
address: a name, one at sign and a dotted domain in any script, or a valid IPv6
address.

Spans are (kind, start, end) in code points, end exclusive. Pattern spans
always stay; added ones never overlap them.

Defined results: a null text is the empty text and has no span; equal texts
get equal spans; without labelled rows only the pattern spans are returned.
"""

from __future__ import annotations

import contextlib
import ipaddress
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, map_blocks

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words (between white space) with a digit or an at sign.
SHAPED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGE = re.compile(r"^[^\w+(]*|[^\w)]*$")
#: Addresses in any script. A name starts where the word or one of its parts does.
ANY_EMAIL = re.compile(r"(?<![^\s()<>\[\],;:\"])[^\s@()<>\[\],;:\"]++@(?:[^\s@()<>\[\],;:\"/.]+\.)+[^\W\d_][^\s@()<>\[\],;:\"/.?!]+")
COLONS = re.compile(r"(?<![\w:.])[0-9A-Fa-f:]*:[0-9A-Fa-f:]+(?![\w:])")
DIGITS = {"card": (13, 19), "phone": (9, 15)}
FEATURES = 1 << 14
#: Rows of the labelled table and steps of its training.
LABELLED_ROWS = 2000
STEPS = 150

Span = tuple[int, int, int]


def email_spans(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(done, at + 1))


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + doubled) % 10 == 0


def right_digits(kind: str, text: str) -> bool:
    """Has the text as many digits as this kind needs, and a valid check digit?"""
    digits = digits_of(text)
    low, high = DIGITS[kind]
    return low <= len(digits) <= high and (kind != "card" or luhn(digits))


def addresses_in(word: str) -> list[Span]:
    """The e-mail and IPv6 addresses in a word, as spans of the word."""
    found = [(0, *m.span()) for m in ANY_EMAIL.finditer(word)] if "@" in word else []
    for m in COLONS.finditer(word) if word.count(":") > 1 else ():
        with contextlib.suppress(ValueError):
            ipaddress.IPv6Address(m[0])
            found.append((1, *m.span()))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual written forms, by kind and start."""
    found = list(email_spans(text)) if "@" in text else []
    if text.count(".") > 2:
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 12 and right_digits("card", m[0])]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if right_digits("phone", m[0])]
    return found


def chains_of(text: str) -> list[list[tuple[int, int]]]:
    """Chains of neighbouring shaped words, each word without its outer punctuation."""
    chains: list[list[tuple[int, int]]] = []
    last = -1
    for m in SHAPED.finditer(text):
        a, b = m.span()
        if last < 0 or not text[last:a].isspace():
            chains.append([])
        last = b
        head, *_, tail = EDGE.finditer(m[0])
        chains[-1].append((a + head.end(), max(a + head.end(), a + tail.start())))
    return chains


def shape(word: str) -> str:
    """A word with its letters as a and its digits as d, runs as a length up to 20;
    all addresses of a kind have one shape."""
    addresses = addresses_in(word)
    if addresses:
        return KINDS[addresses[0][0]]
    parts = re.findall(r"[0-9]+|[^\W\d_]+|[\W\d_]", word[:200])
    return "".join(f"d{min(len(p), 20)}" if p[0].isdigit() else "a" if p[0].isalpha() else p for p in parts)


def chain_features(text: str, chain: list[tuple[int, int]]) -> list[list[int]]:
    """Hashed features of each word: its shape and those of its neighbours."""
    shapes = ["^", *(shape(text[a:b]) for a, b in chain), "$"]
    return [[zlib.crc32(f.encode()) % FEATURES for f in (
        f"0{now}", f"<{before}", f">{after}", f"<>{before} {now}", f"><{now} {after}",
        "c" + re.sub(r"\d+", "", now))] for before, now, after in zip(shapes, shapes[1:], shapes[2:])]


class ShapeField:
    """Linear-chain conditional random field with labels outside, begin and inside for each kind."""

    labels = 1 + 2 * len(KINDS)

    def __init__(self) -> None:
        self.weight = np.zeros((FEATURES, self.labels))
        self.move = np.zeros((self.labels, self.labels))
        self.first = np.zeros(self.labels)
        for k in range(2, self.labels, 2):  # inside only follows begin or inside of its kind
            self.first[k] = -1e4
            self.move[[j for j in range(self.labels) if j not in (k - 1, k)], k] = -1e4

    def fit(self, chains: list[list[list[int]]], tags: list[list[int]], steps: int = STEPS) -> None:
        """Maximise the penalised likelihood of the tags by scaled gradient steps."""
        if not chains:
            return
        n, width = len(chains), max(map(len, chains))
        features = np.zeros((n, width, len(chains[0][0])), np.int64)
        gold = np.zeros((n, width), np.int64)
        length = np.array([len(c) for c in chains])
        for i, (c, t) in enumerate(zip(chains, tags)):
            features[i, :len(c)], gold[i, :len(c)] = c, t
        live = np.arange(width) < length[:, None]
        rows = np.arange(n)
        scale_w, scale_m = np.full_like(self.weight, 1e-6), np.full_like(self.move, 1e-6)
        one_hot = np.eye(self.labels)
        for _ in range(steps):
            score = self.weight[features].sum(2)
            ahead = np.empty((n, width, self.labels))
            ahead[:, 0] = self.first + score[:, 0]
            for t in range(1, width):
                ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + self.move, 1) + score[:, t]
            back = np.zeros((n, width, self.labels))
            total = log_sum(ahead[rows, length - 1], 1)
            move = np.zeros_like(self.move)
            for t in range(width - 2, -1, -1):
                on = live[:, t + 1]
                step = (score[on, t + 1] + back[on, t + 1])[:, None] + self.move
                back[on, t] = log_sum(step, 2)
                pair = np.exp(ahead[on, t, :, None] + step - total[on, None, None])
                move += np.einsum("nij->ij", pair) - np.einsum("ni,nj->ij", one_hot[gold[on, t]], one_hot[gold[on, t + 1]])
            excess = (np.exp(ahead + back - total[:, None, None]) - one_hot[gold]) * live[:, :, None]
            weight = np.zeros_like(self.weight)
            for k in range(features.shape[2]):
                np.add.at(weight, features[:, :, k][live], excess[live])
            weight = weight / n + 1e-5 * self.weight
            move = move / n
            scale_w += weight ** 2
            scale_m += move ** 2
            self.weight -= 0.5 * weight / np.sqrt(scale_w)
            self.move -= np.where(self.move > -1e3, 0.5 * move / np.sqrt(scale_m), 0)

    def decode(self, chains: list[list[list[int]]]) -> list[np.ndarray]:
        """Most likely labels of each chain (Viterbi), all chains side by side."""
        if not chains:
            return []
        length = np.array([len(c) for c in chains])
        order = np.argsort(-length, kind="stable")
        score = self.weight[np.array([f for i in order for f in chains[i]])].sum(1)
        length = length[order]
        begin = np.cumsum(length) - length
        came = np.zeros((len(score), self.labels), np.int8)
        best = self.first + score[begin]
        final = np.empty((len(order), self.labels))
        for t in range(1, int(length[0]) + 1):
            live = int(np.searchsorted(-length, -t, side="left"))  # chains longer than t
            final[live:len(best)] = best[live:]
            if not live:
                break
            step = best[:live, :, None] + self.move
            came[begin[:live] + t] = step.argmax(1)
            best = step.max(1) + score[begin[:live] + t]
        tag = final.argmax(1)
        tags = np.empty(len(score), np.int64)
        for t in range(int(length[0]) - 1, -1, -1):
            live = int(np.searchsorted(-length, -t, side="left"))
            tags[begin[:live] + t] = tag[:live]
            tag[:live] = came[begin[:live] + t, tag[:live]]
        out: list[np.ndarray] = [tags] * len(order)
        for i, a, n in zip(order, begin, length):
            out[i] = tags[a:a + n]
        return out


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


def tags_of(chain: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """Begin and inside labels of the words that lie in a span."""
    tags, before = [], None
    for a, b in chain:
        span = next((s for s in spans if a < s[2] and s[1] < b), None)
        tags.append(0 if span is None else 1 + 2 * span[0] + (span == before))
        before = span
    return tags


def train(rows: list[tuple[str, list[Span]]]) -> ShapeField:
    """A model from labelled rows: texts with the spans that they hold."""
    field = ShapeField()
    chains, tags = [], []
    for text, spans in rows:
        for chain in chains_of(text):
            chain = chain[:60]
            chains.append(chain_features(text, chain))
            tags.append(tags_of(chain, spans))
    field.fit(chains, tags)
    return field


def free(a: int, b: int, known: list[Span]) -> bool:
    return not any(a < s[2] and s[1] < b for s in known)


def other_addresses(text: str, known: list[Span]) -> list[Span]:
    """Addresses that no known span touches."""
    found = [(a, s) for chain in chains_of(text) for a, b in chain for s in addresses_in(text[a:b])]
    return [(s[0], a + s[1], a + s[2]) for a, s in found if free(a + s[1], a + s[2], known)]


def labelled_table(docs: DataFrame, text: str = "text") -> list[tuple[str, list[Span]]]:
    """A small labelled table from texts, labelled by pattern: what surrounds the
    first digit or at sign of a text. The hash of that part deals it to one of
    ``LABELLED_ROWS`` buckets, and each bucket keeps the part with the smallest
    hash, so the table has at most that many rows whatever the number of texts.

    Each phone number also occurs without its plus sign and without its country
    code, each card number with other separators, and each IP address as one of
    version 6, under the same label, for the model to learn forms that the patterns
    miss. Addresses in such forms are labelled too."""
    at = F.regexp_instr(text, F.lit("[0-9@]"))
    part = F.substring(F.col(text), F.greatest(at - 100, F.lit(1)), F.lit(300))
    lines = docs.where(at > 0).select(part.alias("line")).select(F.xxhash64("line").alias("draw"), "line")
    drawn = lines.groupBy(F.pmod("draw", F.lit(LABELLED_ROWS)).alias("bucket")).agg(F.min(F.struct("draw", "line")).alias("least"))
    rows = []
    for _, line in sorted(least for _, least in drawn.collect()):
        spans = pattern_spans(line)
        rows.append((line, spans + other_addresses(line, spans)))
        for kind, a, b in spans:
            if kind == 3:
                code = re.match(r"[+][0-9]+[ .-]?", line[a:b]).end()
                for cut in {1, code}:
                    if right_digits("phone", line[a + cut:b]):
                        rows.append((line[:a] + line[a + cut:], [(3, a, b - cut)]))
            if kind == 1:
                other = str(ipaddress.IPv6Address((0x20010DB8 << 96) + int.from_bytes(bytes(map(int, line[a:b].split("."))))))
                rows.append((line[:a] + other + line[b:], [(1, a, a + len(other))]))
            if kind == 2:
                digits = re.sub("[^0-9]", "", line[a:b])
                other = ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
                rows.append((line[:a] + other + line[b:], [(2, a, a + len(other))]))
    return rows


def added_spans(text: str, known: list[Span], chains: list[list[tuple[int, int]]], tags: list[np.ndarray]) -> list[Span]:
    """The model's spans that hold what their kind needs and overlap no known one."""
    out = []
    for chain, labels in zip(chains, tags):
        at = 0
        while at < len(chain):
            kind, stop = (int(labels[at]) - 1) // 2, at + 1
            while stop < len(chain) and labels[at] and labels[stop] == 2 + 2 * kind:
                stop += 1
            if labels[at]:
                a, b = chain[at][0], chain[stop - 1][1]
                if KINDS[kind] not in DIGITS:
                    found = [(a, s) for a, b in chain[at:stop] for s in addresses_in(text[a:b])]
                    out += [(s[0], a + s[1], a + s[2]) for a, s in found if free(a + s[1], a + s[2], known)]
                elif not any(c.isalpha() for c in text[a:b]) and right_digits(KINDS[kind], text[a:b]) and free(a, b, known):
                    out.append((kind, a, b))
            at = stop
    return out


def find_personal_data(docs: DataFrame, model: ShapeField, text: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans`` (those and the model's), arrays
    of (kind, start, end) ordered by kind as in ``KINDS`` and start."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def work(block: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in column(block, text).to_pylist()]
        known = [pattern_spans(t) for t in texts]
        chains = [chains_of(t) for t in texts]
        tags = iter(shared.value.decode([chain_features(t, c) for t, own in zip(texts, chains) for c in own]))
        every = [sorted(k + added_spans(t, k, own, [next(tags) for _ in own])) for t, k, own in zip(texts, known, chains)]
        return [pa.array(map(named, known), pa.list_(kind)), pa.array(map(named, every), pa.list_(kind))]

    spans = "array<struct<kind: string, start: int, end: int>>"
    return map_blocks(docs, text, work, f"pattern_spans {spans}, spans {spans}")


def listed(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with each span of its text replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        fresh = s["start"] >= state["at"]
        return F.struct(F.concat(state["done"], before, F.when(fresh, F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")).alias("done"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    def end(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text)))

    return docs.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, end)).otherwise(F.col(text)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(labelled_table(docs)))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, KINDS), F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
