"""Quality rules: plain counts of a text, and how it compares with trusted texts.

Two multinomials over hashed n-grams (words, marks and pairs of them) are counted
over the whole corpus: one for all documents, one for the trusted ones. The
log-likelihood ratio of a text between them, divided by its number of n-grams,
decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import blanks, code_points, mix, span_hashes, spans, windows, word_characters

BUCKETS = 1 << 18
PRIOR = 20
LEAST_RATIO = -0.1
WINDOW_WORDS = 5
LEAST_WORDS = 10
REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of all words, runs of marks and pairs of neighbours of a text, case ignored."""
    codes = code_points((text or "").lower())
    kind = np.where(word_characters()[codes], 1, np.where(blanks()[codes], 0, 2))
    starts = np.flatnonzero(np.diff(kind, prepend=-1))
    ends = np.append(starts[1:], len(codes))
    filled = kind[starts] > 0 if len(starts) else np.empty(0, bool)
    tokens = span_hashes(codes, starts[filled], ends[filled])
    return (np.concatenate([tokens, mix(tokens[:-1] * np.uint64(3) + tokens[1:])]) >> np.uint64(40)).astype(np.int64) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column("text"), batch.column("trusted"), strict=True):
            np.add.at(counts[0], found := ngrams(text.as_py()), 1)
            if trusted.as_py():
                np.add.at(counts[1], found, 1)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[0, used], "trusted": counts[1, used]})


def learn_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's frequency in trusted texts to that in all, over every row of `docs` (text, trusted).

    Rare buckets lean towards 0, and so do all where nothing is trusted. At most
    `BUCKETS` rows reach the driver.
    """
    counts = docs.select("text", "trusted").mapInArrow(_count, "bucket long, n long, trusted long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")).toArrow()
    ratios = np.zeros(BUCKETS)
    n, trusted = found.column("n").to_numpy(), found.column("trusted").to_numpy()
    if trusted.sum():
        ratios[found.column("bucket").to_numpy()] = np.log((trusted + PRIOR) / (n * (trusted.sum() / n.sum()) + PRIOR))
    return ratios


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and words in five-word windows found twice or more."""
    text = text or ""
    codes = code_points(text)
    starts, ends = spans(~blanks()[codes])
    _, where, seen = np.unique(windows(span_hashes(codes, starts, ends), WINDOW_WORDS), return_inverse=True, return_counts=True)
    again = np.flatnonzero(seen[where] > 1) if len(where) else where
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, np.minimum(again + WINDOW_WORDS, len(starts)), -1)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(starts), int((ends - starts).sum()), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), int((np.cumsum(covered[:-1]) > 0).sum())


def judge_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row for each of `docs`: doc_id, the counts, base_failed, kept and ratio.

    A text fails the base rules with under ten words or with more than a fifth of
    its words in repeated windows; null and empty texts do. Any other is kept if its
    length-normalised log-likelihood ratio is at least `LEAST_RATIO`.
    """
    rows = docs.select("doc_id", "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            counts = np.array([measure(t) for t in texts], np.int64).reshape(-1, len(MEASURES))
            ratio = np.array([ratios[g].mean() if len(g := ngrams(t)) else 0.0 for t in texts], float)
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > REPEAT_PERCENT * counts[:, 0])
            columns = [batch.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(~failed & (ratio >= LEAST_RATIO)), pa.array(ratio)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES, "base_failed", "kept", "ratio"])

    schema = ", ".join([f"doc_id {dict(rows.dtypes)['doc_id']}", *(f"{m} long" for m in MEASURES), "base_failed boolean, kept boolean, ratio double"])
    return rows.mapInArrow(judge, schema)
