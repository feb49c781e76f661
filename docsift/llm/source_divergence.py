"""How differently the sources of a language use its terms.

Each source's terms are smoothed into whole-number shares of a billion. Two
sources are compared in tasks of their own, one for each slice of the language's
term ids: a task gets both sources' sorted (term id, count) arrays, finds the
terms that both have by a galloping search, and adds up the prices of those, of
the terms that only one side has, and how many terms it saw. Terms that neither
has all cost the same and are added by their number. As the price of a term is
the same from both sides, one task serves both directions.

No task holds more than two slices of `SLICE` terms, however large a source is.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.operators.sequence import dense_number
from docsift.operators.topk import top_k_per_group
from docsift.session import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SLICE = 1 << 16
SHARES = 10**9
#: Terms that a task counts before it hands them on.
KNOWN_TERMS = 400_000
#: Only A-Z are lower-cased, and every other character below U+0080 ends a term.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
GALLOP = 256


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            own = documents[lang, source]
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string())]
            columns += [pa.array(list(terms.values()), pa.int64()), pa.array([own[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            group, terms = (lang.as_py(), source.as_py()), text.as_py().translate(LETTERS).split()
            uses[group].update(terms)
            documents[group].update(set(terms))
        if sum(map(len, uses.values())) > KNOWN_TERMS:
            yield from counted()
    yield from counted()


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where each value of `short` belongs in `long` (both sorted): steps double from the last place until they pass the next few values."""
    places, at = np.empty(len(short), np.int64), 0
    for first in range(0, len(short), GALLOP):
        some = short[first : first + GALLOP]
        step = GALLOP
        while at + step < len(long) and long[at + step] < some[-1]:
            step *= 2
        places[first : first + GALLOP] = at + np.searchsorted(long[at : at + step + 1], some)
        at = int(places[first + len(some) - 1])
    return places


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(`SHARES` * (count + 2) / total), exact for totals below 9e15: a long division in three steps of a thousand."""
    rest, share = counts.astype(np.int64) + 2, np.zeros(len(counts), np.int64)
    for _ in range(3):
        share = share * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return share + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """The summed price of the terms of two sources in one slice, and how many different ones these are."""
    some = left if left.num_rows else right
    lang, a, b = (some.column(c)[0].as_py() for c in ("lang", "a", "b"))
    whole = [some.column(c)[0].as_py() for c in ("whole_a", "whole_b")]
    sides = []
    for side in (left, right):
        ids, counts = (side.column(c)[0].values.to_numpy() if side.num_rows else np.empty(0, np.int64) for c in ("ids", "counts"))
        sides.append((ids, counts))
    if len(sides[0][0]) > len(sides[1][0]):
        sides.reverse()
        whole.reverse()
    (few, few_counts), (many, many_counts) = sides
    places = gallop(few, many)
    shared = places < len(many)
    shared[shared] = many[places[shared]] == few[shared]
    other = np.zeros(len(few), np.int64)
    other[shared] = many_counts[places[shared]]
    alone = np.ones(len(many), bool)
    alone[places[shared]] = False
    value = price(shares(few_counts, whole[0]), shares(other, whole[1])).sum()
    value += price(shares(many_counts[alone], whole[1]), shares(np.zeros(1), whole[0])).sum()
    return pa.table({"lang": [lang], "a": [a], "b": [b], "value": [int(value)], "seen": [len(few) + int(alone.sum())]})


def _share(count: Column, whole: Column) -> Column:
    """`shares` as a column."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SHARES), whole.cast("decimal(20,0)")) + 1


def _price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by `docs` (text, lang, source); null counts as ''.

    Rows have lang, source, part, item, value and rank (from 1, the largest value
    first, then by item). In part 'pair', item is every other source of the
    language and value the divergence between the two. In part 'term', items are
    the ten terms that the source uses most above the language as a whole.

    A language keeps the terms of at least ten of its documents. Without any, its
    sources have pairs of value 0. A language with one source has no pairs, and an
    empty table no rows. Repeated rows count each time.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = materialize(found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")

    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    kept = materialize(dense_number(kept.drop("docs"), ["lang"], ["term"], "id"), "kept")
    used = materialize(counts.drop("docs").join(kept, ["lang", "term"]), "used")

    # one row for each language, and one for each of its sources
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    zero = F.lit(0).cast("long")
    terms = F.coalesce("terms", zero)
    groups = materialize(groups.select("lang", "source", terms.alias("terms"), (F.coalesce("n", zero) + 2 * terms).alias("whole"), (F.coalesce("total", zero) + 2 * terms).alias("whole_lang")), "groups")

    pairs = _pair_values(used, groups)
    both = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(pairs.select("lang", "b", "a", "value"))
    by_value = [F.col("value").desc(), F.col("item")]
    ranked = both.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))

    priced = used.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("whole"))).withColumn("q", _share(F.col("in_lang"), F.col("whole_lang")))
    above = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), _price(F.col("p"), F.col("q")).alias("value"))
    top = top_k_per_group(above, ["lang", "source"], by_value, TOP_TERMS, ["item"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).union(top.withColumn("part", F.lit("term")).select(columns))


def _pair_values(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources a < b of a language."""
    entry = F.struct("id", "n")
    arrays = used.groupBy("lang", "source", F.floor((F.col("id") - 1) / SLICE).alias("slice")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    arrays = materialize(arrays.select("lang", "source", "slice", F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts")), "slices")
    a = groups.select("lang", F.col("source").alias("a"), "terms", F.col("whole").alias("whole_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("whole").alias("whole_b"))
    pairs = a.join(b, "lang").where("a < b")

    key = ["lang", "a", "b", "slice"]
    own = [*key, "whole_a", "whole_b", "ids", "counts"]
    # new columns on each side, as both come from the same tables
    left, right = (pairs.join(arrays.withColumnRenamed("source", side), ["lang", side]).select(own).toDF(*own) for side in "ab")
    compared = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_compare, "lang string, a string, b string, value long, seen long")
    sums = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))

    zero = F.lit(0).cast("long")
    absent = _price(_share(zero, F.col("whole_a")), _share(zero, F.col("whole_b")))
    value = F.when(F.col("terms") == 0, zero).otherwise(F.coalesce("value", zero) + (F.col("terms") - F.coalesce("seen", zero)) * absent)
    return pairs.join(sums, ["lang", "a", "b"], "left").select("lang", "a", "b", value.alias("value"))
