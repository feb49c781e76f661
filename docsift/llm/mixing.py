"""Mix the documents of several sources so that every stretch has their target weights.

Each source is cut into blocks of equally many documents, and each slot of the
mixture takes one block. With a share w, a source's block k (from 0) is released
at slot floor(k / w) and due by slot ceil((k + 1) / w). Every slot goes to the
released block that is due first. All blocks are then in time, so at no moment
is a source a whole block away from its exact share.

Slots are scheduled in stretches, each by itself. What a slot gets depends only
on blocks released since the lightest source's last release: from any state that
rounds the exact shares, the schedule is the same after that many slots. So each
stretch starts that much earlier, and equals its part of one long schedule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators.sequence import dense_number

BLOCK_DOCS = 16
#: Shares are whole parts of about this, so rounding them moves no source by a block within a billion slots.
WHOLE = 10**9
STRETCH = 1024
FLATTEN = 0.5


def whole_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Weights as whole numbers in the same proportions, in the order in which sources win ties."""
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    total = sum(map(Fraction, weights.values()))
    return {s: max(1, round(Fraction(weights[s]) / total * WHOLE)) for s in sorted(weights, key=lambda s: (s is not None, s))}


def schedule_blocks(spark: SparkSession, shares: Sequence[int], blocks: Sequence[int], stretch: int = STRETCH) -> DataFrame:
    """(target, block, slot) for the first blocks of each source: `blocks` of them, by shares from `whole_shares`.

    Sources are known by their place in `shares`. There are as many slots as the
    source that takes longest needs, so a large source with a tiny share makes
    for a long schedule.
    """
    whole = sum(shares)
    slots = max((-(-n * whole // own) for own, n in zip(shares, blocks, strict=True)), default=0)
    warm = whole // min(shares, default=1) + 2
    stretch = max(stretch, min(warm, 8 * stretch))

    own = f"array({', '.join(f'{s}L' for s in shares)})"
    ends = f"array({', '.join(f'{n}L' for n in blocks)})"
    # at the start every source has its exact share, rounded down for all but as many as fill the slots so far
    floors = f"transform({own}, w -> w * start div {whole})"
    behind = f"filter(transform({own}, (w, i) -> if(w * start % {whole} > 0, i, null)), i -> i is not null)"
    extra = f"slice({behind}, 1, cast(start - aggregate({floors}, 0L, (a, n) -> a + n) as int))"
    done = f"transform({floors}, (n, i) -> if(array_contains({extra}, i), n + 1, n))"
    released = f"n * {whole} div {own}[i] <= t"
    due = f"((n + 1) * {whole} + {own}[i] - 1) div {own}[i]"
    first = f"array_min(transform(a.done, (n, i) -> if({released}, struct({due} as due, i as target, n as block), null)))"
    step = f"""transform(array({first}), f -> struct(
        transform(a.done, (n, i) -> if(i = f.target, n + 1, n)) as done,
        if(t < first_slot, a.taken, array_append(a.taken, struct(f.target as target, f.block as block, t as slot))) as taken))[0]"""
    nothing = "cast(array() as array<struct<target: int, block: bigint, slot: bigint>>)"

    at = spark.range(-(-slots // stretch)).select((F.col("id") * stretch).alias("first_slot"))
    at = at.withColumn("start", F.greatest(F.lit(0).cast("long"), F.col("first_slot") - warm)).withColumn("done", F.expr(done) if shares else F.lit(None))
    taken = F.expr(f"aggregate(sequence(start, first_slot + {stretch - 1}), struct(done, {nothing} as taken), (a, t) -> {step}, a -> a.taken)") if shares else F.expr(nothing)
    placed = at.select(F.explode(taken).alias("taken")).select("taken.*")
    return placed.where(F.expr(f"block < {ends}[target]")) if shares else placed


def flattened_weights(docs: DataFrame, power: float = FLATTEN) -> dict[str | None, float]:
    """Target weights by a power of each source's number of documents; under 1, it favours small sources."""
    return {r.source: float(r["count"]) ** power for r in docs.groupBy("source").count().collect()}


def schedule_sources(docs: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """Every row of `docs` as (row, source, number, slot): its place within its source and the slot of its block.

    Ordered by slot and number, the rows are the mixture. Within a source they
    come in an order that depends on doc_id and text alone. When a source runs
    out, its slots stay empty and the others go on at their own rates; no row is
    left out or repeated. A null source is a source of its own. Sources that
    `weights` lacks raise an error. One row for each source reaches Spark's driver.
    """
    spark, shares = docs.sparkSession, whole_shares(weights)
    sizes = {r.source: r["count"] for r in docs.groupBy(F.col("source").cast("string").alias("source")).count().collect()}
    if unknown := sizes.keys() - shares.keys():
        raise ValueError(f"no weight for sources {sorted(unknown, key=str)}")
    slots = schedule_blocks(spark, list(shares.values()), [-(-sizes.get(s, 0) // BLOCK_DOCS) for s in shares])
    known = spark.createDataFrame([(s, k) for k, s in enumerate(shares)], "name string, target int")

    key = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    rows = docs.select(F.col("source").cast("string").alias("source"), F.xxhash64(*key).alias("place"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    numbered = dense_number(rows, ["target"], ["place"], "number").withColumn("block", F.floor((F.col("number") - 1) / BLOCK_DOCS))
    return numbered.join(slots, ["target", "block"]).select("row", "source", "number", "slot")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], row_id: Sequence[Column] = ()) -> DataFrame:
    """`docs` in the order of the mixture: written to files, it is the order of the files and of the rows in them.

    If `row_id` tells rows apart, whole rows move only once their slots are known.
    """
    if not row_id:
        return schedule_sources(docs, weights).orderBy("slot", "number").select("row.*")
    names = [f"row_id_{k}" for k in range(len(row_id))]
    ids = [c.alias(n) for c, n in zip(row_id, names, strict=True)]
    placed = schedule_sources(docs.select("source", F.xxhash64("doc_id", "text").alias("doc_id"), *ids), weights)
    placed = placed.select(*(F.col("row")[n].alias(n) for n in names), "slot", "number")
    return docs.select(F.struct(*docs.columns).alias("row"), *ids).join(placed, names).orderBy("slot", "number").select("row.*")
