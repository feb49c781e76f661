"""Quality scores from supervised subword embeddings.

A text is the average of learned vectors: one for each word, each pair of
neighbouring words and each run of three characters, hashed into a fixed number
of rows. A softmax over that average gives the label. A pair of equal words is
the same feature whatever the word, so repetition shows.

Vectors and output layer are learned by stochastic gradient descent on a bounded
sample of labelled documents. As the softmax has two outputs and the average is
linear, the learned vectors fold into one number per row for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import blanks, code_points, mix, span_hashes, spans

ROWS = 1 << 16
WIDTH = 12
EPOCHS = 8
RATE = 0.2
SEED = 7
CHARACTERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def features(text: str | None) -> np.ndarray:
    """The rows of all words, word pairs and character triples of a text; none for an empty text."""
    codes = code_points(text or "")
    words = span_hashes(codes, *spans(~blanks()[codes]))
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
    wide = codes.astype(np.uint64)
    triples = wide[:-2] * CHARACTERS[0] + wide[1:-1] * CHARACTERS[1] + wide[2:] * CHARACTERS[2]
    return (np.concatenate([words, mix(pairs), mix(triples)]) >> np.uint64(40)).astype(np.int64) % ROWS


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(features(t.as_py()), return_counts=True) for t in batch.column("text")]
        shares = [(c / max(1, c.sum())).astype(np.float32).tobytes() for _, c in found]
        columns = [batch.column("place"), batch.column("label"), pa.array([r.astype(np.int32).tobytes() for r, _ in found], pa.binary()), pa.array(shares, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["place", "label", "rows", "shares"])


def fit_embeddings(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Weight of each row and the bias, from (label, rows, their shares) of each example."""
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(examples)):
            label, rows, shares = examples[i]
            average = shares @ vectors[rows]
            odds = np.exp((x := average @ output + bias) - x.max())
            wrong = odds / odds.sum()
            wrong[label] -= 1
            step = output @ wrong
            output -= rate * np.outer(average, wrong)
            bias -= rate * wrong
            vectors[rows] -= rate * np.minimum(1, 20 * shares)[:, None] * step
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def learn_quality(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from all of `labelled` (doc_id, text, label 0 or 1), which should be a bounded sample: its features are collected.

    Rows without a label teach nothing, repeated rows teach twice. Without any
    labelled row, every score is 0.5.
    """
    rows = labelled.where("label is not null").select(F.xxhash64("doc_id", "text").alias("place"), "text", F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(_count_features, "place long, label int, rows binary, shares binary").collect()
    found.sort(key=lambda r: (r.place, r.label))  # rows come in any order, but examples teach in a fixed one
    return fit_embeddings([(r.label, np.frombuffer(r.rows, np.int32), np.frombuffer(r.shares, np.float32)) for r in found])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], keep: list[str]) -> DataFrame:
    """One row for each of `docs`: the columns in `keep`, score (0 to 1) and predicted (1 from 0.5 on).

    Null and empty texts have no features and get the score of the bias alone.
    """
    weights, bias = model
    rows = docs.select(*keep, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.array([bias + (weights[f].mean() if len(f) else 0) for f in found], float)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [*keep, "score", "predicted"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(score, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "score double, predicted int"]))
