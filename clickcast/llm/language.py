"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text accepts exactly the
strings that occur in it. A document is cut greedily into the longest phrases
that the automaton accepts; text in the automaton's own language has long
phrases, so it needs few. The language with the fewest phrases per character
wins.

Every label has an automaton, fitted on a bounded sample of its own: its
documents with the smallest hashed ids, ``SAMPLE_DOCUMENTS`` at most, and
``SAMPLE_CHARS`` characters of them. Only these go through the driver; the
automata, some megabytes for each language, go to the executors. Every whole text is then parsed, in
lines of ``LINE`` characters (a phrase ends with its line), many lines and all
languages side by side.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text when there is no labelled row; equal texts get equal
results; ties go to the first language in alphabetical order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, map_blocks, remainder

SAMPLE_DOCUMENTS = 60
SAMPLE_CHARS = 16_000
LINE = 512
CODE_POINTS = 0x110000
#: Letters of each language with a class of their own; the others share one with letters of their script.
OWN_LETTERS = 100
SCRIPT_CLASSES = 60


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


def frequent(symbols: np.ndarray) -> np.ndarray:
    """The most frequent letters of a text."""
    seen, times = np.unique(symbols[symbols > 0], return_counts=True)
    return seen[np.argsort(-times, kind="stable")][:OWN_LETTERS]


class PhraseModel:
    """Suffix automata of several languages."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.letter = letter_table()
        texts = {k: self.symbols(samples[k]) for k in self.languages}
        common = np.unique(np.concatenate([np.empty(0, np.uint32), *map(frequent, texts.values())]))
        # Class 0 is anything but a letter.
        self.code = (1 + np.arange(CODE_POINTS) // 128 % SCRIPT_CLASSES).astype(np.int32)
        self.code[~self.letter] = 0
        self.code[common] = 1 + SCRIPT_CLASSES + np.arange(len(common))
        #: For each language the column of each class, its transitions row by row, the
        #: row before any phrase, and where a phrase leads that starts with a column.
        self.automata: list[tuple[np.ndarray, np.ndarray, int, np.ndarray]] = []
        for name in self.languages:
            codes = self.code[texts[name]]
            # Classes that the sample lacks share column 0, from which nothing leads on.
            own = np.unique(codes)
            columns = np.zeros(1 + SCRIPT_CLASSES + len(common), np.int32)
            columns[own] = 1 + np.arange(len(own))
            moves = suffix_automaton(columns[codes].tolist())
            width = len(own) + 1
            # Nothing leads on from the last state either.
            table = np.full((len(moves) + 1, width), -1, np.int32)
            for state, to in enumerate(moves):
                table[state, list(to)] = [width * t for t in to.values()]
            before = width * len(moves)
            self.automata.append((columns, table.ravel(), before, np.where(table[0] < 0, before, table[0])))

    def symbols(self, text: str) -> np.ndarray:
        """Lower-cased letters, with each run of other characters as a single 0."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(self.letter[points], points, 0).astype(np.uint32)
        return points[(points > 0) | (np.append(1, points[:-1]) > 0)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text (row) needs in each language, and its number of letters."""
        symbols = [self.symbols(t) for t in texts]
        lengths = np.array([len(s) for s in symbols])
        letters = np.array([np.count_nonzero(s) for s in symbols])
        flat = self.code[np.concatenate(symbols)]
        lines = -(-lengths // LINE)
        owner = np.repeat(np.arange(len(texts)), lines)
        first = np.cumsum(lines) - lines
        nth = np.arange(len(owner)) - first[owner]
        begin = (np.cumsum(lengths) - lengths)[owner] + nth * LINE
        width = np.minimum(LINE, lengths[owner] - nth * LINE)
        order = np.argsort(-width, kind="stable")
        begin, width = begin[order], width[order]
        counts = np.zeros((len(self.languages), len(order)), np.int32)
        for (columns, moves, before, fresh), count in zip(self.automata, counts):
            own = columns[flat]
            state = np.full(len(order), before, np.int32)
            for step in range(int(width[0]) if len(width) else 0):
                live = int(np.searchsorted(-width, -step, side="left"))
                if live < len(state):
                    state = state[:live]
                c = own[begin[:live] + step]
                state = moves[state + c]
                # Where no phrase can go on, the next one starts with the same character.
                stuck = np.flatnonzero(state < 0)
                state[stuck] = fresh[c[stuck]]
                count[stuck] += 1
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner[order], weights=counts[k], minlength=len(texts))
        return total, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and by what share the runner-up needs more phrases."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        total, letters = self.phrases(texts)
        best = total.argmin(axis=1)
        ranked = np.sort(total, axis=1)
        second = ranked[:, 1] if len(self.languages) > 1 else np.maximum(letters, ranked[:, 0])
        score = np.where(letters > 0, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
        return [self.languages[b] if n else "und" for b, n in zip(best, letters)], score


def labelled_sample(labelled: DataFrame, doc_id: str, text: str, label: str) -> dict[str, str]:
    """Bounded training text of every label, from its documents with the smallest hashed ids."""
    known = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).alias("name")) \
        .where("name IS NOT NULL AND text IS NOT NULL")
    draw = F.row_number().over(Window.partitionBy("name").orderBy(F.xxhash64("id"), "id"))
    drawn = known.select("id", "name").withColumn("draw", draw).where(F.col("draw") <= SAMPLE_DOCUMENTS)
    # Twice an even share of each document, as some are short.
    share = (2 * SAMPLE_CHARS / F.count("*").over(Window.partitionBy("name"))).cast("int")
    rows = known.join(F.broadcast(drawn.withColumn("share", share)), ["id", "name"]) \
        .select("name", "draw", F.substring("text", 1, F.col("share")).alias("part")).collect()
    samples: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (r["draw"], r["part"])):
        samples[r["name"]] = (samples.get(r["name"], "") + " " + r["part"])[:SAMPLE_CHARS]
    return samples


def identify(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
             label: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled``."""
    model = docs.sparkSession.sparkContext.broadcast(PhraseModel(labelled_sample(labelled, doc_id, text, label)))

    def work(block: pa.RecordBatch) -> list[pa.Array]:
        names, score = model.value.predict([t or "" for t in column(block, text).to_pylist()])
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return map_blocks(docs, text, work, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = remainder("doc_id", 4) == 2
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
