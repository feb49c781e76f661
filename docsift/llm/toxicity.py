"""Toxicity scores of texts after undoing disguises.

A word may be disguised by look-alike digits and signs, by repeated letters or
by letters set apart. Such words are seen as the output of a noisy channel: a
lattice holds the letters that each character may stand for, and the Viterbi
algorithm finds the reading that is likeliest under a character model of the
whole corpus. The restored texts are scored by words and stems learned from
labelled documents. Letters may also be hidden by asterisks; such a word counts
as any telling word or stem that fits what is left of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import code_points, letters, mix

CELLS = 1 << 20
STEMS = range(3, 9)
LEAST_DOCUMENTS = 3
LEAST_ODDS = 4
LEAST_GAIN = 16.0
CHANGE = -1.5
#: What a look-alike may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SIGNS = "".join(map(re.escape, LOOKALIKES))
LETTER = r"[^\W\d_]"
WORDS = re.compile(f"{LETTER}+")
SIGN = re.compile(f"[{SIGNS}]")
DOUBLED = re.compile(rf"({LETTER})\1")
MASKED = re.compile(rf"(?:{LETTER}|\*)+")
APART = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-][^\W_]){2,}(?![^\W_])")
EDGES = "\"'.,;:?!()[]{}<>&%#*"
#: Longer tokens, as in scripts without spaces, are read in overlapping pieces of this length.
PIECE = 64
OVERLAP = 24


def _cells(line: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(line) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + line[k : k + len(total)]
    return (mix(total + np.uint64(size)) % np.uint64(CELLS)).astype(np.int64)


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            codes = code_points((text.as_py() or "").lower())
            letter = letters()[codes]
            after = np.zeros(len(letter), bool)
            after[1:] = letter[:-1]
            line = np.concatenate([[32], np.where(letter, codes, 32)[letter | after]]).astype(np.uint64)
            np.add.at(counts, _cells(line, 4), 1)
            np.add.at(counts, _cells(line, 3), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cell": used, "n": counts[used]})


def learn_characters(docs: DataFrame) -> np.ndarray:
    """Counts of hashed runs of three and four characters over all texts; at most `CELLS` rows reach the driver."""
    counts = docs.select("text").mapInArrow(_count_characters, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CELLS, np.float32)
    table[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    return table


def disguised(token: str) -> bool:
    """Whether a token has a letter and a sign that may stand for one, or a doubled letter."""
    return bool(SIGN.search(token) and WORDS.search(token) or DOUBLED.search(token))


def pieces(token: str) -> list[str]:
    """The token itself, or the disguised ones of its pieces if it is long."""
    if len(token) <= PIECE:
        return [token]
    return [p for k in range(0, len(token) - OVERLAP, PIECE - OVERLAP) if disguised(p := token[k : k + PIECE])]


class Restorer:
    """Reads disguised words by a character model."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.likelihood = lru_cache(200_000)(self._likelihood)
        self.read = lru_cache(100_000)(self._read)

    def _likelihood(self, four: str) -> float:
        line = code_points(four).astype(np.uint64)
        return float(np.log((self.counts[_cells(line, 4)[0]] + 0.05) / (self.counts[_cells(line[:3], 3)[0]] + 2)))

    def _read(self, word: str) -> str:
        """The likeliest reading: each run of equal characters is one step of the lattice, and a state is its last three characters."""
        states = {"   ": (0.0, "")}
        for run in re.finditer(r"(.)\1*", word, re.S):
            sign, length = run[1], len(run[0])
            if sign in " ._-":
                options = [("", CHANGE / 3), (" ", 0.0)]
            else:
                # a doubled letter is mostly meant, a longer run never is
                lengths = {1: {1: 0}, 2: {2: 0, 1: CHANGE}}.get(length, {1: 0, 2: 0})
                options = [(c * n, CHANGE * (c != sign) + cost) for c in LOOKALIKES.get(sign, sign) for n, cost in lengths.items()]
            reached: dict[str, tuple[float, str]] = {}
            for state, (score, text) in states.items():
                for letter, cost in options:
                    at, total = state, score + cost
                    for c in letter:
                        total += self.likelihood(at + c)
                        at = at[1:] + c
                    if at not in reached or reached[at][0] < total:
                        reached[at] = (total, text + letter)
            states = reached
        return max((score + self.likelihood(at + " "), text) for at, (score, text) in states.items())[1]

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text in lower case, disguised ones as they are read."""
        text = (text or "").lower()
        tokens = set(text.split())
        odd = {t for t in tokens if disguised(t.strip(EDGES))}
        found = set(WORDS.findall(" ".join(tokens - odd)))
        for token in odd:
            found.update(WORDS.findall(token))
            for piece in pieces(token.strip(EDGES)):
                found.update(WORDS.findall(self.read(piece)))
        for apart in set(APART.findall(text)):
            for k in range(0, max(1, len(apart) - OVERLAP), PIECE - OVERLAP):
                found.update(WORDS.findall(self.read(apart[k : k + PIECE])))
        return found


def masked_marks(text: str | None, chosen: Iterable[str]) -> set[str]:
    """Those of the `chosen` marks that a word with letters hidden by asterisks may begin with."""
    found = set()
    for word in {w for w in MASKED.findall((text or "").lower()) if "*" in w and w.strip("*")} if "*" in (text or "") else ():
        whole = word + " "
        found.update(m for m in chosen if len(m) <= len(whole) and "*" in word[: len(m)] and word[: len(m)].strip("*") and all(a == b or a == "*" and b != " " for a, b in zip(whole, m, strict=False)))
    return found


def _gain(hit: np.ndarray, miss: np.ndarray, hits: int, misses: int) -> np.ndarray:
    """Log-likelihood ratio of a word occurring in `hit` of `hits` toxic and `miss` of `misses` other documents, against independence."""
    total, n = hit + miss, hits + misses
    parts = [(hit, total * hits / n), (miss, total * misses / n), (hits - hit, (n - total) * hits / n), (misses - miss, (n - total) * misses / n)]
    return 2 * sum(seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)) for seen, expected in parts)


def marks(words: set[str]) -> list[str]:
    """What may tell a text: its words, with a blank after them, and the stems they begin with."""
    return sorted({w + " " for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n})


def choose_marks(toxic: np.ndarray, row: np.ndarray, mark: np.ndarray, names: pa.Array) -> tuple[dict[str, float], float]:
    """Marks that tell toxic documents, each with the share of its documents that are toxic, and the share among documents without any.

    Document `row[i]` has the mark `names[mark[i]]`. The most telling mark is taken
    first, and the documents it explains are set aside before the next is looked
    for, so marks that merely keep it company are not taken.
    """
    left = np.ones(len(toxic), bool)
    hit_all, miss = (np.bincount(mark[toxic[row] == t], minlength=len(names)) for t in (True, False))
    chosen: dict[str, float] = {}
    while len(names) and (left & toxic).any() and (~toxic).any():
        hit = np.bincount(mark[(left & toxic)[row]], minlength=len(names))
        gain = np.where((hit >= LEAST_DOCUMENTS) & (hit_all >= LEAST_ODDS * miss), _gain(hit, miss, int((left & toxic).sum()), int((~toxic).sum())), 0)
        best = max(np.flatnonzero(gain == gain.max()), key=lambda k: len(names[int(k)].as_py())) if gain.max() >= LEAST_GAIN else -1
        if best < 0:
            break
        chosen[names[int(best)].as_py()] = float((hit_all[best] + 0.5) / (hit_all[best] + miss[best] + 1))
        left[row[mark == best]] = False
    return chosen, float((toxic & left).sum() / max(2, left.sum()))


def learn_toxic_words(labelled: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float]:
    """`choose_marks` on all of `labelled` (doc_id, text, label 0 or 1), which should be a bounded sample: its marks are collected."""
    rows = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    counts = restorer.counts

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Restorer(counts)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([marks(known.words(t.as_py())) for t in batch.column("text")], pa.list_(pa.string()))], ["label", "marks"])

    found = rows.mapInArrow(words, "label int, marks array<string>").toArrow()
    lists = found.column("marks").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return choose_marks(found.column("label").to_numpy() == 1, np.repeat(np.arange(len(sizes)), sizes), coded.indices.to_numpy(), coded.dictionary)


def score_toxicity(docs: DataFrame, restorer: Restorer, model: tuple[dict[str, float], float], keep: list[str]) -> DataFrame:
    """One row for each of `docs`: the columns in `keep`, score (0 to 1) and predicted (1 from 0.5 on).

    The score is the chance that any of the text's telling marks is meant. Texts
    without one, null and empty texts among them, get the share of toxic ones among
    such documents.
    """
    chosen, rest = model
    counts, rows = restorer.counts, docs.select(*keep, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, telling = Restorer(counts), re.compile("(?<= )(?:" + "|".join(sorted(chosen, key=len, reverse=True)) + ")") if chosen else re.compile(r"(?!)")
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [set(telling.findall(f" {' '.join(known.words(t))} ")) | masked_marks(t, chosen) for t in texts]
            scores = np.array([1 - np.prod([1 - chosen[w] for w in sorted(ws)]) if ws else rest for ws in found], float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [*keep, "score", "predicted"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(score, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "score double, predicted int"]))
