"""Digests of texts from their improbable features, and how alike two digests are.

A feature is a window of 64 bytes. Its entropy is improbable if few windows of the
whole corpus have one like it. Within every run of 64 features the most
improbable one gets a vote, and features with enough votes are selected. They go
into a Bloom filter until it holds `PER_FILTER` of them, then into the next one of
the chain. Two filters are compared by the bits that both have set, beyond those
that any two filters would share by chance.

All sums are whole numbers, so equal texts have equal digests in any company.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import mix

WINDOW = 64
LEAST_VOTES = 16
LEVELS = 1000
#: Windows of less than this share of the highest entropy, such as drawn lines, are only selected where there is nothing else.
LEAST_ENTROPY = 0.2
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
PER_FILTER = 160
SLICE = 1 << 19
BLOCK = 1 << 15
FLUSH_BYTES = 1 << 22

_counts = np.arange(WINDOW + 1)
#: c * log2(c) for c equal bytes in a window, in 65536ths.
REPEATS = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 65536).astype(np.int64)
STEPS = np.diff(REPEATS)
NEVER = np.iinfo(np.int64).max


def window_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of `data` as a level: 0 if all its bytes differ, `LEVELS` if all are equal."""
    n = len(data) - WINDOW + 1
    ahead, behind, same = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8), np.empty(BLOCK, bool)
    for first in range(0, len(data), BLOCK):
        for lag in range(1, WINDOW):
            last = min(first + BLOCK, len(data) - lag)
            if last <= first:
                break
            equal = np.equal(data[first:last], data[first + lag : last + lag], out=same[: last - first]).view(np.uint8)
            ahead[first:last] += equal
            behind[first + lag : last + lag] += equal
    # from window to window, one byte leaves and one comes in
    sums = np.empty(n, np.int64)
    sums[0] = REPEATS[np.bincount(data[:WINDOW])].sum()
    np.cumsum(STEPS[behind[WINDOW:]] - STEPS[ahead[: n - 1]], out=sums[1:])
    sums[1:] += sums[0]
    return sums * LEVELS // REPEATS[WINDOW]


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with a window of zeros after each; where each begins, and its number of features (one for a text under a window)."""
    data = np.frombuffer(b"".join(part for t in texts for part in (t, bytes(WINDOW))), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + WINDOW) - sizes - WINDOW
    return data, starts, np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)


def _inside(starts: np.ndarray, features: np.ndarray, first: int, last: int) -> np.ndarray:
    """For each place from `first` to `last`, whether a feature of a text begins there."""
    edges = np.zeros(last - first + 1, np.int32)
    np.add.at(edges, np.clip(starts - first, 0, last - first), 1)
    np.add.at(edges, np.clip(starts + features - first, 0, last - first), -1)
    return np.cumsum(edges[:-1]) > 0


def select_features(data: np.ndarray, starts: np.ndarray, features: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the selected features of all texts, in order; memory for ranking is bounded by `SLICE`."""
    places = len(data) - WINDOW + 1
    votes = np.zeros(places + 2 * WINDOW, np.uint8)
    # runs may begin before the first feature, so that those at the edges have as many as any
    for first in range(1 - WINDOW, places, SLICE):
        low, high = max(first, 0), min(first + SLICE + WINDOW - 1, places)
        keys = np.full(-(-(SLICE + WINDOW) // WINDOW) * WINDOW, NEVER)
        ranked = ranks[window_levels(data[low : high + WINDOW - 1])] << 40 | np.arange(low, high)
        keys[low - first : high - first] = np.where(_inside(starts, features, low, high), ranked, NEVER)
        keys = keys[: -(-(high - first + WINDOW) // WINDOW) * WINDOW]
        blocks = keys.reshape(-1, WINDOW)
        ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        back = np.minimum.accumulate(blocks, 1).ravel()
        runs = min(SLICE, places - first, len(keys) - WINDOW + 1)
        best = np.minimum(ahead[:runs], back[WINDOW - 1 : WINDOW - 1 + runs])
        chosen, n = np.unique(best[best != NEVER] & ((1 << 40) - 1), return_counts=True)
        votes[chosen] += n.astype(np.uint8)
    return np.flatnonzero(votes >= LEAST_VOTES)


def make_digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The digest of each text: its filters one after another; nothing for an empty text."""
    if not any(texts):
        return [b""] * len(texts)
    data, starts, features = lay_out(texts)
    selected = select_features(data, starts, features, ranks)
    hashes = np.empty(len(selected), np.uint64)
    for first in range(0, len(selected), BLOCK):
        words = np.ascontiguousarray(data[selected[first : first + BLOCK, None] + np.arange(WINDOW)]).view(np.uint64)
        total = np.zeros(len(words), np.uint64)
        for column in words.T:
            total = mix(total + column)
        hashes[first : first + BLOCK] = total
    out = []
    cuts = np.searchsorted(selected, np.append(starts, len(data)))
    for low, high in zip(cuts, cuts[1:], strict=False):
        own = hashes[low:high]
        own = own[np.sort(np.unique(own, return_index=True)[1])]  # a repeated feature counts once
        filters = np.zeros((-(-len(own) // PER_FILTER), FILTER_BITS), bool)
        at = np.arange(len(own)) // PER_FILTER
        for k in range(BITS_PER_FEATURE):
            filters[at, (own >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
        out.append(np.packbits(filters).tobytes())
    return out


def likeness(a: bytes, b: bytes) -> float:
    """From 0 to 1: how much of the shorter chain the other one holds, each filter by its best match."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    sizes = np.bitwise_count(many).sum(1, dtype=np.int64)
    total, weight = 0.0, 0
    for own in few:
        n = int(np.bitwise_count(own).sum())
        by_chance = n * sizes / FILTER_BITS
        shared = np.bitwise_count(many & own).sum(1, dtype=np.int64)
        total += n * max(0.0, float(((shared - by_chance) / (np.minimum(n, sizes) - by_chance)).max()))
        weight += n
    return min(1.0, total / weight)


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS + 1, np.int64)
    for batch in batches:
        texts, size = [], 0
        for text in [*batch.column("text"), None]:
            if text is not None:
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
            if texts and (text is None or size > FLUSH_BYTES):
                data, starts, features = lay_out(texts)
                for first in range(0, len(data) - WINDOW + 1, SLICE):
                    last = min(first + SLICE, len(data) - WINDOW + 1)
                    levels = window_levels(data[first : last + WINDOW - 1])
                    counts += np.bincount(levels[_inside(starts, features, first, last)], minlength=LEVELS + 1)
                texts, size = [], 0
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"level": seen, "n": counts[seen]})


def learn_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of every level of entropy, the rarest among all windows of all texts first; at most `LEVELS` + 1 rows reach the driver."""
    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_levels, "level long, n long").groupBy("level").agg(F.sum("n")).collect()
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, n in found:
        counts[level] = n
    dull = np.arange(LEVELS + 1) > (1 - LEAST_ENTROPY) * LEVELS
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((counts, dull))] = np.arange(LEVELS + 1)
    return ranks


def _stretch(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted `bounds` but the first are at most `key`, by bisection."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    known = F.array(*map(F.lit, bounds))
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= key, at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt by ranges of doc_id: (stretch, guest, doc_id, text), to be put in order within partitions.

    Texts are shuffled once. Each stretch of ids also gets the first document of the
    next one as a guest, and the last stretch that of the first one, so every
    document has the one after it in its own partition. Only the ids at which
    stretches begin reach the driver, one for each partition.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = [k / parts for k in range(parts)]
    found = docs.select(F.percentile_approx(key, shares, max(10_000, 10 * parts))).first()[0]
    bounds = sorted(set(found or [0]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = rows.withColumn("stretch", _stretch(F.col("key"), bounds))
    before = F.pmod(F.col("stretch") - 1, F.lit(len(bounds)))
    first = F.get(F.array(*map(F.lit, bounds)), F.col("stretch")) == F.col("key")
    places = F.array(F.struct(F.lit(False).alias("guest"), F.col("stretch").alias("at")))
    places = F.when(first, F.concat(places, F.array(F.struct(F.lit(True).alias("guest"), before.alias("at"))))).otherwise(places)
    dealt = own.select("doc_id", "key", "text", F.inline(places)).repartitionById(len(bounds), F.col("at"))
    return dealt.sortWithinPartitions("at", "guest", "key", "text").select("at", "guest", "doc_id", "text")


def edit(text: str, other: str) -> str:
    """`text` with its last quarter replaced by as many characters from the beginning of `other`, or all of them."""
    n = len(text) // 4
    return text[: len(text) - n] + other[:n]


def digest_documents(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """One row for each of `docs` (doc_id, text): its digest, that of an edited copy, and how alike it is to that and to the next document.

    The next document is that with the next doc_id, after the last one the first;
    rows with the same doc_id, or none, which come first, are in order of their
    texts. The edited copy ends with the beginning of the next document (`edit`). A null text counts as empty; an
    empty text has an empty digest, which is like other empty ones alone. Texts
    are read whole; the time to compare two very long ones grows with the product of their
    numbers of filters, one for about 6 KB.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[str] = []
        pairs: list[tuple[int | None, int]] = []  # doc_id and place in texts; the next document is at the next place
        last: tuple[int | None, int] | None = None
        size = 0

        def finished() -> pa.RecordBatch:
            edited = [edit(texts[i], texts[i + 1]).encode() for _, i in pairs]
            digests = make_digests([t.encode() for t in texts] + edited, ranks)
            own, new = digests[: len(texts)], digests[len(texts) :]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
                    pa.array([len(texts[i]) for _, i in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
                    pa.array([b64encode(own[i]).decode() for _, i in pairs], pa.string()),
                    pa.array([b64encode(d).decode() for d in new], pa.string()),
                    pa.array([likeness(own[i], d) for (_, i), d in zip(pairs, new, strict=True)], pa.float64()),
                    pa.array([likeness(own[i], own[i + 1]) for _, i in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        stretch = None
        for batch in batches:
            for at, guest, doc_id, text in zip(*(batch.column(c) for c in ("at", "guest", "doc_id", "text")), strict=True):
                if at.as_py() != stretch:
                    stretch, last = at.as_py(), None
                if guest.as_py() and last is None:
                    continue  # further rows with the id of the guest
                texts.append(text.as_py())
                size += len(texts[-1])
                if last is not None:
                    pairs.append(last)
                last = None if guest.as_py() else (doc_id.as_py(), len(texts) - 1)
                if size > FLUSH_BYTES and pairs:
                    yield finished()
                    texts, pairs, size = texts[-1:], [], 0
                    last = last and (last[0], 0)
        if pairs:
            yield finished()

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(digest, schema)
