"""Search training documents for the items of a benchmark.

The benchmark is the index: an inverted index of its items with BM25 weights,
its items in blocks of similar length, and the largest weight of each term in
each block. Every document is cut into overlapping passages, and every passage
is a query. Block-max WAND skips the blocks whose summed largest weights stay
under the threshold and scores the items of the others. Each item found is then
verified: the word triples of both its question and its answer must occur
around the passage.

Items of a few words are too short for that. They are looked up by their whole
question, and their whole answer must follow it. In scripts without spaces, each
character is a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import span_hashes, spans, windows, word_characters, code_points

STEP = 64
#: Items of fewer words must occur as they are.
LEAST_WORDS = 8
#: What may stand between a short question and its answer.
LABELS = ["", "a", "answer", "the answer is", "antwort", "réponse", "respuesta", "答", "答案", "答え"]
#: Blocks of Thai and Lao, Myanmar, Khmer, kana, Han and half-width kana.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)]
BLOCK = 32
K1, B = 1.2, 0.75
SCORE = 0.5
OVERLAP = 0.6
GRAM = 3
PASS_BYTES = 32_000_000
MATCHES = "doc_id long, item_id string, score double, question_overlap double, answer_overlap double"


@lru_cache(1)
def unspaced_characters() -> np.ndarray:
    """For every code point, whether it belongs to a word in a script without spaces between words."""
    table = np.zeros(0x110000, bool)
    for first, last in UNSPACED:
        table[first : last + 1] = [chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(first, last + 1)]
    return table


def words_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words in lower case, and where each starts; characters of scripts without spaces are words of their own."""
    codes = code_points(text.lower())
    inside, alone = word_characters()[codes], unspaced_characters()[codes]
    if not alone.any():
        starts, ends = spans(inside)
        return span_hashes(codes, starts, ends), starts
    starts, ends = spans(inside & ~alone)
    single = np.flatnonzero(alone)
    starts, ends = np.concatenate([starts, single]), np.concatenate([ends, single + 1])
    order = np.argsort(starts)
    return span_hashes(codes, starts[order], ends[order]), starts[order]


def split_answer(text: str) -> int:
    """Where the answer begins: the last sentence or line, or the second half of a text that has only one."""
    text = text.rstrip()
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+|[。？！：]\s*(?=\S)|\n", text)]
    return ends[-1] if ends else len(text) // 2


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and for each the range that it is from."""
    sizes = last - first
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[source], source


class BenchmarkIndex:
    """Inverted index of benchmark items.

    A weight is BM25's, as a share of what the item's own text scores, or of what
    `STEP` of its words score if it is longer.
    """

    def __init__(self, items: list[tuple[str, str]]):
        parsed = []
        #: by the length of their questions and the questions' hashes: short items and their answers
        self.short: dict[int, dict[int, list[tuple[str, np.ndarray]]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words, starts = words_of(text)
            answer = int(np.searchsorted(starts, split_answer(text)))
            if len(words) >= LEAST_WORDS:
                parsed.append((len(words), item, words, answer))
            elif len(words):
                answer = min(max(answer, 1), max(1, len(words) - 1))
                self.short[answer][int(windows(words[:answer], answer)[0])].append((item, words[answer:]))
        self.short = {size: dict(known) for size, known in self.short.items()}
        self.labels = [words_of(label)[0] for label in LABELS]
        self.questions = {size: np.array(list(known), np.uint64) for size, known in self.short.items()}
        parsed.sort(key=lambda x: x[:2])
        self.items = [item for _, item, _, _ in parsed]
        self.lengths = np.array([n for n, _, _, _ in parsed])
        self.answers = [at for _, _, _, at in parsed]
        self.grams = [windows(words, GRAM) for _, _, words, _ in parsed]
        if not parsed:
            return
        words = np.concatenate([w for _, _, w, _ in parsed])
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, tf = np.unique(term * len(parsed) + np.repeat(np.arange(len(parsed)), self.lengths), return_counts=True)
        term, item = pairs // len(parsed), pairs % len(parsed)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(parsed) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * self.lengths[item] / self.lengths.mean()))
        weight /= (np.bincount(item, weight) * np.minimum(1, STEP / self.lengths))[item]
        self.blocks = (len(parsed) - 1) // BLOCK + 1
        # postings lie by term, then item, so those of a term and block are neighbours
        self.item, self.weight = item, weight
        self.keys, self.first = np.unique(term * self.blocks + item // BLOCK, return_index=True)
        self.last = np.append(self.first[1:], len(item))
        self.largest = np.maximum.reduceat(weight, self.first)
        self.term_keys = np.searchsorted(self.keys, np.arange(len(self.terms) + 1) * self.blocks)

    def retrieve(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(passage, item, score) of every item that reaches the threshold in a passage.

        Passage k has the words from k * STEP on, twice STEP of them, so every run of STEP words is whole in one.
        """
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        place = np.flatnonzero(self.terms[at] == words)
        passage, term = place // STEP, at[place]
        both = np.concatenate([passage * len(self.terms) + term, (passage - 1)[passage > 0] * len(self.terms) + term[passage > 0]])
        both = np.unique(both)
        passage, term = both // len(self.terms), both % len(self.terms)
        key, source = _expand(self.term_keys[term], self.term_keys[term + 1])
        cell = passage[source] * self.blocks + self.keys[key] % self.blocks
        bound = np.bincount(cell, self.largest[key])
        alive = bound[cell] >= SCORE
        key, cell = key[alive], cell[alive]
        if not len(key):
            return []
        posting, source = _expand(self.first[key], self.last[key])
        found, where = np.unique(cell[source] // self.blocks * len(self.items) + self.item[posting], return_inverse=True)
        score = np.bincount(where, self.weight[posting])
        return [(int(f // len(self.items)), int(f % len(self.items)), float(s)) for f, s in zip(found[score >= SCORE], score[score >= SCORE], strict=True)]

    def short_matches(self, words: np.ndarray) -> set[str]:
        """The short items in a text. One of a single word has no answer that could confirm it, so it must be the whole text."""
        found = set()
        for size, known in self.short.items():
            if len(words) < size:
                continue
            runs = windows(words, size)
            for at in np.flatnonzero(np.isin(runs, self.questions[size])).tolist():
                for item, answer in known[int(runs[at])]:
                    after = words[at + size :]
                    if any(np.array_equal(after[: len(x) + len(answer)], np.concatenate([x, answer])) for x in self.labels) if len(answer) else len(words) == size:
                        found.add(item)
        return found

    def matches(self, text: str | None) -> dict[str, tuple[float, float, float]]:
        """The verified items in a text, each with its best score and the overlap of its question and answer."""
        words, _ = words_of(text or "")
        found: dict[str, tuple[float, float, float]] = dict.fromkeys(self.short_matches(words), (1.0, 1.0, 1.0))
        if not len(words) or not self.items:
            return found
        for passage, item, score in self.retrieve(words):
            around = self.lengths[item]
            near = windows(words[max(0, passage * STEP - around) : (passage + 2) * STEP + around], GRAM)
            has, answer = np.isin(self.grams[item], near), max(0, self.answers[item] - GRAM + 1)
            question = has[: max(1, self.answers[item] - GRAM + 1)].mean()
            overlap = (score, float(question), float(has[min(answer, len(has) - 1) :].mean()))
            if min(overlap[1:]) >= OVERLAP:
                found[self.items[item]] = max(found.get(self.items[item], overlap), overlap)
        return found


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes that together hold the whole benchmark, each of about `PASS_BYTES` of text at most.

    Items without an id or text are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    for k in range(passes):
        yield BenchmarkIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it contains; documents without any give none.

    Null and empty texts contain nothing. A repeated row gives its matches again.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))

    def search(index: BenchmarkIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(d.as_py(), item, *how) for d, t in zip(batch.column("doc_id"), batch.column("text"), strict=True) for item, how in index.matches(t.as_py()).items()]
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.float64())
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return run

    found = [rows.mapInArrow(search(index), MATCHES) for index in benchmark_indexes(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that contain an item of the benchmark."""
    place = docs.columns.index("text")

    def clean(index: BenchmarkIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.matches(t.as_py()) for t in batch.column(place)], pa.bool_()))

        return run

    for index in benchmark_indexes(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
