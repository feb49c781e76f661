"""Near-duplicate documents by bands of MinHash values.

Texts are compared by the Jaccard similarity of their sets of five-word
shingles. Each of several bands holds some MinHash values of a text; two texts are
candidates if all values of any band agree. Bands are as long as a pair right at
the threshold can be found with for the target recall. All candidates are then
compared exactly on their full sets. In the code a band is a tree and its values
lead to a node.

Texts with equal sets are one text here, however many copies there are, so
copies cost nothing beyond counting them. A node with many different texts is
split into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.components import connected_components
from docsift.llm.text_arrays import mix, windows, word_hashes
from docsift.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
SIGNATURE = 8
RECALL = 0.995
BLOCK = 256
COLUMNS = 4096
SLICE = 1 << 16


def matched_depth(similarity: float, trees: int = TREES, signature: int = SIGNATURE, recall: float = RECALL) -> int:
    """The longest prefix at which a pair of that similarity meets in some tree with the wanted probability (1 at least)."""
    depth = signature
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's five-word shingles as sorted hashes; shorter texts have one shingle, texts without a word none."""
    return np.unique(windows(word_hashes(text or ""), SHINGLE_WORDS))


def tree_nodes(grams: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """For each tree, the node that a set of shingles reaches at that depth."""
    seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(grams), SLICE):
        part = grams[at : at + SLICE]
        for k, seed in enumerate(seeds):
            lowest[k] = min(lowest[k], ((part ^ (part >> np.uint64(31))) * seed).min())
    node = np.arange(1, trees + 1, dtype=np.uint64)
    for level in lowest.reshape(trees, depth).T:
        node = mix(node * np.uint64(0x9E3779B97F4A7C15) + level)
    return node


def _sign(depth: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes = [], []
            for text in batch.column("text"):
                grams = shingles(text.as_py())
                ids.append(text_id(grams))
                nodes.append(tree_nodes(grams, depth).tobytes() if len(grams) else None)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.int64()), pa.array(nodes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "text_id", "nodes"])

    return sign


def text_id(grams: np.ndarray) -> int | None:
    """A hash of a whole set of shingles; none for the empty set."""
    if not len(grams):
        return None
    return int(mix(mix(grams + np.uint64(len(grams))).sum(keepdims=True)).astype(np.int64)[0])


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_pydict({"text_id": pa.array(map(text_id, sets), pa.int64()), "grams": pa.array([s.tobytes() for s in sets], pa.binary())})


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    sizes = [len(s) for s in sets]
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[low:high], column[low:high] - first] = 1
        common += has @ has.T
    np.fill_diagonal(common, sizes)
    return common


def _compare(similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links among the texts of two blocks of a node, and for each linked text the least text that it is tied to here."""
        ids = group.column("text_id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("grams")]
        nodes = np.stack([np.frombuffer(x.as_py(), np.uint64) for x in group.column("nodes")])
        tree, block = group.column("tree")[0].as_py(), group.column("block").to_numpy()
        common, sizes = common_counts(sets), np.array([len(s) for s in sets])
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        new = linked.copy()  # a pair counts in the first tree where it meets
        for k in range(tree):
            new &= nodes[:, k][:, None] != nodes[:, k][None, :]
        least = ids.copy()
        while True:
            lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1))
            if (lower == least).all():
                break
            least = lower
        some = linked.any(1)
        return pa.table({"a": ids[some], "b": least[some], "n": new.sum(1)[some].astype(np.int64)})

    return compare


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each of `docs`, telling its class of near duplicates.

    doc_id, text_hash (of the text as it is); class_id, the least doc_id of all
    documents tied to it by a chain of links; n_links, how many different texts
    are at least `similarity` similar to it; n_copies, how many documents have
    its very shingles, itself included; chosen, true for the one document (with
    its repeated rows) that stands for the class.

    Null and empty texts and texts without a word are never linked: each is a
    class of its own. Rows without a doc_id take part, and stand for a class only
    if no member has an id.
    """
    depth = matched_depth(similarity)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("text"))
    signed = materialize(rows.mapInArrow(_sign(depth), "doc_id long, text_hash long, text_id long, nodes binary"), "signatures")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    texts = signed.where("text_id is not null").groupBy("text_id").agg(F.min(place).alias("first"), F.count("*").alias("n_copies"), F.min("nodes").alias("nodes"))
    texts = materialize(texts, "texts")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    at = texts.select("text_id", tree, "nodes").select("text_id", "tree", F.substring("nodes", F.col("tree") * 8 + 1, F.lit(8)).alias("node"))
    full = at.groupBy("tree", "node").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(at.join(full, ["tree", "node"]), "met")

    wanted = met.select("text_id").distinct().join(texts, "text_id").select("text_id", "nodes", "first.doc_id", "first.text_hash")
    found = rows.join(
        wanted.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")),
        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")),
        "left_semi",
    )
    sets = found.select("text").mapInArrow(_collect_sets, "text_id long, grams binary").groupBy("text_id").agg(F.min("grams").alias("grams"))
    sets = materialize(sets.join(wanted.select("text_id", "nodes"), "text_id"), "sets")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    split = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.select("text_id", "tree", "node", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    compared = split.join(sets, "text_id").groupBy("tree", "node", "left", "right").applyInArrow(_compare(similarity), "a long, b long, n long")
    compared = materialize(compared, "compared")

    links = compared.groupBy("a").agg(F.sum("n").alias("n_links")).withColumnRenamed("a", "text_id")
    tied = connected_components(compared).withColumnRenamed("node", "text_id")
    known = texts.drop("nodes").join(tied, "text_id", "left").join(links, "text_id", "left")
    known = known.withColumn("component", F.coalesce("component", "text_id"))
    least = known.groupBy("component").agg(F.min("first").alias("least"))
    known = known.join(least, "component").select("text_id", "least", "n_copies", "n_links")

    own = F.coalesce(F.col("least"), place)
    return signed.join(known, "text_id", "left").select(
        "doc_id",
        "text_hash",
        own["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        (F.col("doc_id").eqNullSafe(own["doc_id"]) & (F.col("text_hash") == own["text_hash"])).alias("chosen"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one document of each class of near duplicates, and one row of each document that is repeated."""
    chosen = near_duplicate_classes(docs, similarity).where("chosen").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])
