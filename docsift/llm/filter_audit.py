"""How filters of documents interact, in any order.

Every document gets a mask that tells which filters it fails. All that an order of
filters does follows from how many documents have each mask, so these are counted
once and 120 orders cost no more than one.

One filter drops repeats of whole texts. To find them without shuffling every text,
a counting Bloom filter comes first: each text adds one to a few cells, sketches
are merged, and a text with a cell of its own is unique for sure. Only the others,
possible repeats, are grouped by their full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 2
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))
#: Cells of the sketch. What reaches the driver and every task is one bit of each, 8 MB in all, however many documents there are.
CELLS = 1 << 26
CELLS_PER_TEXT = 3
BITMAP_BYTES = 4096
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_mask(text: bytes) -> int:
    """The filters A to D that a text in UTF-8 fails, one bit each: few words, few distinct words, many capitals, a symbol."""
    words = text.split()
    characters = len(text.translate(None, NOT_FIRST_BYTES))
    few = len(words) < LEAST_WORDS
    dull = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    loud = 100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITAL_PERCENT * characters
    return few | dull << 1 | loud << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


def text_cells(text: Column) -> Column:
    """The cells of the sketch that a text counts in."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(CELLS_PER_TEXT)), lambda k: F.pmod(F.xxhash64(F.xxhash64(text), k), F.lit(CELLS))))


def shared_cells(docs: DataFrame) -> np.ndarray:
    """One bit for each cell, set if two of `docs` (cells) or more count in it (bytes, the lowest bit first)."""
    counts = docs.select(F.explode("cells").alias("cell")).groupBy("cell").count().where("count > 1")
    bits = np.zeros(CELLS // 8, np.uint8)
    size = 8 * BITMAP_BYTES
    parts = counts.groupBy(F.floor(F.col("cell") / size)).agg(F.bitmap_construct_agg(F.col("cell") % size))
    for number, part in parts.collect():
        bits[BITMAP_BYTES * number : BITMAP_BYTES * (number + 1)] = np.frombuffer(part, np.uint8)
    return bits


def _repeats(bits: np.ndarray, cells: pa.ListArray) -> np.ndarray:
    """Whether each text may be a repeat: others count in all of its cells."""
    places, sizes = cells.flatten().to_numpy(), cells.value_lengths().to_numpy()
    shared = bits[places >> 3] >> (places & 7).astype(np.uint8) & 1
    return (np.minimum.reduceat(shared, np.cumsum(sizes) - sizes) if len(sizes) else shared).astype(bool)


def document_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of every document: its source and a bit for each of the filters A to E that it fails.

    A repeat is a document whose whole text a smaller doc_id has, too. Rows without
    a doc_id are never repeats.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("cells", text_cells(F.col("text")))
    bits = shared_cells(rows)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array([text_mask(t.as_py()) for t in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), masks, pa.array(_repeats(bits, batch.column("cells")))], ["doc_id", "part", "mask", "repeat"])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(pa.array(_repeats(bits, batch.column("cells"))))

    flagged = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(flag, "doc_id long, part string, mask int, repeat boolean")
    # equal texts of a task are put together before the shuffle, so it sends one of them, however many copies there are
    again = rows.where("doc_id is not null").mapInArrow(possible, "doc_id long, text string")
    firsts = again.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first")).distinct()
    later = F.col("repeat") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return flagged.join(firsts, "doc_id", "left").select("doc_id", "part", F.when(later, F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))


def order_table() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every (order, step), and for each of these what one document of each mask adds to kept, removed, redundant, unique_fails and shapley."""
    masks = np.arange(32)
    fails = np.array([masks >> k & 1 for k in range(5)], bool)
    n_fails = fails.sum(0)
    steps, adds = [], []
    for order in permutations(range(5)):
        left = np.ones(32, bool)
        for step, k in enumerate(order, 1):
            removed = left & fails[k]
            redundant = ~left & fails[k]
            left = left & ~fails[k]
            # each of a document's n failed filters is the first of them in 1/n of all orders
            first = np.where(fails[k], factorial(5) // np.maximum(n_fails, 1), 0)
            steps.append(("".join(FILTERS[i] for i in order), step))
            adds.append([left, removed, redundant, fails[k] & (n_fails == 1), first])
    return steps, np.array(adds, np.int64)


def _apply_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps, adds = order_table()
    for batch in batches:
        for part, masks in zip(batch.column("part"), batch.column("masks"), strict=True):
            counts = np.zeros((3, 32), np.int64)
            for m in masks.as_py():
                counts[:, m["mask"]] = m["n"], m["good"], m["toxic"]
            kept, removed, redundant, alone, shapley = (adds @ counts[0]).T
            good, toxic = (adds[:, 1] @ counts[1:].T).T
            columns = [[part.as_py()] * len(steps), *zip(*steps, strict=True), kept, removed, redundant, alone, good, toxic, shapley]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) if i == 2 else pa.array(c) for i, c in enumerate(columns)], ["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the five filters and step, what the filter of that step does there.

    `docs` has doc_id, text and source, `labels` doc_id, quality and toxic. Rows have
    part (the source, '' for null), filter_order, step and `COUNTS`: documents kept
    after the step, removed in it, redundant (failed, but removed before),
    unique_fails (failing this filter alone), good_lost and toxic_lost (removed here
    and labelled so), and shapley (removed by this filter, over all orders).

    A null text counts as empty. Repeated rows count each time. If a document has
    several labels, one that says 1 is enough. An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    zero = F.lit(0)
    counts = document_masks(docs).join(known, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum(F.coalesce("good", zero)).alias("good"), F.sum(F.coalesce("toxic", zero)).alias("toxic"))
    # at most 32 masks for each source
    whole = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return whole.mapInArrow(_apply_orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
