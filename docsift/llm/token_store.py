"""Token ids in files of directly addressable codes.

Ids are cut into chunks of eight bits. The first level holds the lowest chunk
of every id and a bitmap that tells which ids go on; the next level holds the
next chunk of those alone, and so on. A rank directory (set bits before every
512th) says where an id goes on in the next level, so any id is read by looking
up one byte and one rank in each of its levels, without decoding its
neighbours.

A store is a folder of Parquet files whose rows are segments: runs of whole
documents, with their doc_ids, where each ends, and the levels of their ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
SEGMENT_IDS = 1 << 20
RANK_BYTES = 64
KNOWN_PIECES = 300_000
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level BPE splits texts before it merges, and always where white space follows something else.
PIECES = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
#: So it does between a letter and the marks after it, unless those begin with an apostrophe.
MARKS_AT_END = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f][^\w\s'][^\w\s]*\Z")
SEGMENT = "part int, start long, doc_ids array<long>, ends array<long>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Levels, continuation bitmaps and rank directories of an array of ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits).astype(np.uint32), np.arange(0, len(bits), RANK_BYTES)) if len(bits) else np.empty(0, np.uint32)
        levels.append(rest.astype(np.uint8).tobytes())
        bitmaps.append(bits.tobytes())
        ranks.append((np.cumsum(counts) - counts).astype(np.uint32).tobytes())
        if not more.any():
            return {"levels": levels, "bitmaps": bitmaps, "ranks": ranks}
        rest = rest[more] >> np.uint32(8)


def unpack(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.empty(0, np.uint32)
    for level, bitmap in zip(reversed(levels), reversed(bitmaps), strict=True):
        own = np.frombuffer(level, np.uint8).astype(np.uint32)
        own[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(own), bitorder="little").astype(bool)] |= ids << np.uint32(8)
        ids = own
    return ids


def id_at(position: int, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]) -> int:
    """The id at one position, read without decoding any other."""
    value = 0
    for depth, (level, bitmap, rank) in enumerate(zip(levels, bitmaps, ranks, strict=True)):
        value |= level[position] << 8 * depth
        byte, bit = divmod(position, 8)
        if not bitmap[byte] >> bit & 1:
            break
        group = byte // RANK_BYTES
        before = int.from_bytes(bitmap[group * RANK_BYTES : byte + 1], "little") & ((1 << position - group * RANK_BYTES * 8) - 1)
        position = int.from_bytes(rank[4 * group : 4 * group + 4], "little") + before.bit_count()
    return value


class Encoder:
    """Ids of texts, as bytes of 32-bit integers, with those of recurring pieces kept at hand.

    When enough pieces are known, they become the old ones; of those, the next
    generation takes over what still occurs.
    """

    def __init__(self, tokenizer: str, size: int = KNOWN_PIECES):
        self.size = size
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # the tokenizer finds these before it splits a text, so texts with one are not cut into pieces
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        # a byte-level token is written with one character for each byte that it stands for
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        pieces = PIECES.findall(text)
        if len(self.known) > self.size:
            self.old, self.known = self.known, {}
        ids = list(map(self.known.get, pieces))
        new = [i for i, known in enumerate(ids) if known is None]
        if new:
            self._learn({pieces[i] for i in new})
            for i in new:
                ids[i] = self.known[pieces[i]]
        return b"".join(ids)

    def _learn(self, pieces: set[str]) -> None:
        known, old, split, parts = self.known, self.old, [], set()
        for p in pieces:
            if p in old:
                known[p] = old[p]
            elif marks := MARKS_AT_END.search(p):
                word, end = p[: marks.start() + 1], p[marks.start() + 1 :]
                split.append((p, word, end))
                parts.update((word, end))
            else:
                parts.add(p)
        parts = [p for p in parts if p not in known]
        # pieces that begin with white space and end with something else give the same ids in one text as each alone
        spaced, others = [], []
        for p in parts:
            (spaced if p[0] in " \n" and not p[-1].isspace() else others).append(p)
        found = np.array(self.tokenizer.encode_batch_fast(["".join(spaced)], add_special_tokens=False)[0].ids, np.uint32)
        ids, ends = found.tobytes(), np.cumsum(self.n_bytes[found])
        cuts = (4 * np.searchsorted(ends, np.cumsum([0, *(len(p.encode()) for p in spaced)]), "right")).tolist()
        for part, first, last in zip(spaced, cuts, cuts[1:], strict=False):
            known[part] = ids[first:last]
        for part, alone in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[part] = np.array(alone.ids, np.uint32).tobytes()
        for p, word, end in split:
            known[p] = known[word] + known[end]


@lru_cache(1)
def encoder(tokenizer: str, size: int) -> Encoder:
    """The encoder of this process; Spark runs a process for each core, so it takes no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer, size)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, order: list[Column] | None = None, known_pieces: int = KNOWN_PIECES) -> None:
    """Write the ids of every text of `docs`, each followed by `END_ID`, to a new store.

    `tokenizer` is the JSON of a byte-level BPE tokenizer. Documents come in
    ascending `order`, by default that of doc_id, nulls first; ties by text. A null
    text counts as empty: it has the end id alone. Each Python process keeps the
    ids of up to twice `known_pieces` words, about 200 bytes each; more save time.
    """
    keys = order or [F.col("doc_id")]
    names = [f"key{i}" for i in range(len(keys))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *(k.alias(n) for k, n in zip(keys, names, strict=True)))
    end = np.array([END_ID], np.uint32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, start = encoder(tokenizer, known_pieces), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            packed = pack(np.frombuffer(b"".join(ids), np.uint32))
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns + [pa.array([packed[k]], pa.list_(pa.binary())) for k in packed], ["part", "start", "doc_ids", "ends", *packed])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(known.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield segment()

    ranged = rows.repartitionByRange(*names).sortWithinPartitions(*names, "text").select("doc_id", "text")
    ranged.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document of a store: doc_id, start (ids before it in the store), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    # one row for each part that was written, in the order of the parts
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, ends, levels, bitmaps = (batch.column(c)[row].as_py() for c in ("part", "start", "doc_ids", "ends", "levels", "bitmaps"))
                ids, ends = unpack(levels, bitmaps).astype("<u4").tobytes(), np.array(ends)
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array([part] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(start + starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = segments.select("part", "start", "doc_ids", "ends", "levels", "bitmaps").mapInArrow(digest, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
