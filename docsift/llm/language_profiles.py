"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, most
frequent first. A document gets the same kind of list, and the language whose
list is the least out of place with it: the sum over the document's n-grams of
how far their ranks lie apart, or the list's length where the language lacks
the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.text_arrays import code_points, letters

PROFILE_SIZE = 400
UNKNOWN = "und"
SHIFT = np.uint64(21)
#: The share of a language's own texts that its limit is drawn from; the rest may be mislabelled.
TYPICAL = 0.99


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of a text's words, and their counts.

    Case is ignored, and each run of other characters counts as one blank. An
    n-gram is packed into one integer.
    """
    codes = code_points(text.lower())
    letter = letters()[codes]
    after = np.zeros(len(letter), bool)
    after[1:] = letter[:-1]
    kept = np.where(letter, codes, 32)[letter | after].astype(np.uint64)
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    blank = np.array([32], np.uint64)
    line = np.concatenate([blank, kept, blank if kept[-1] != 32 else blank[:0]])
    pairs = (line[:-1] << SHIFT) | line[1:]
    return np.unique(np.concatenate([line[line != 32], pairs, (pairs[:-1] << SHIFT) | line[2:]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, ties by their code."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language: `ranks[i, j]` is that of `grams[i]` in `languages[j]`, `size` where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def out_of_place(self, grams: np.ndarray) -> np.ndarray:
        """For each language, how far its ranks lie apart from those of a text's most frequent n-grams, summed up."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = np.where((self.grams[at] == grams)[:, None], self.ranks[at], self.size)
        return np.where(known < self.size, np.abs(known - np.arange(len(grams))[:, None]), self.size).sum(0)

    def distances(self, text: str | None) -> np.ndarray | None:
        """For each language, how far it is out of place with a text: from 0 to 1, where they share no n-gram. None for a text without letters."""
        grams = most_frequent(*letter_grams(text or ""), self.size)
        if not len(grams):
            return None
        return self.out_of_place(grams) / (self.size * len(grams)) if self.languages else np.empty(0)

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language least out of place and how clearly it leads: 0.5 for a tie with the next, towards 1 for a perfect match."""
        grams = most_frequent(*letter_grams(text or ""), self.size)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        apart = self.out_of_place(grams)
        best = int(apart.argmin())
        others = np.delete(apart, best)
        if not len(others):
            return self.languages[best], 1.0
        return self.languages[best], float(others.min() / max(1, others.min() + apart[best]))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            found.setdefault(lang, []).append(letter_grams(text))
        for lang, parts in found.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64), "n": counts})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in `labelled` (text, lang), from n-gram counts over all its rows.

    Rows without a text or language teach nothing. What reaches the driver is
    `size` n-grams for each language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank").collect()
    languages = sorted({r.lang for r in top})
    grams = np.unique(np.array([r.gram for r in top], np.uint64))
    ranks = np.full((len(grams), len(languages)), size)
    for r in top:
        ranks[np.searchsorted(grams, np.uint64(r.gram)), languages.index(r.lang)] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def identify_language(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """One row for each of `docs`: the columns in `keep`, lang_pred and score (0 to 1).

    A text that is null, empty or without any letter gets `und` and 0.
    """
    names = [f"kept{i}" for i in range(len(keep))]
    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, names, strict=True)), F.col("text").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.closest(t.as_py()) for t in batch.column("text")]
            columns = [batch.column(n) for n in names] + [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"{n} {kinds[n]}" for n in names), "lang_pred string", "score double"])
    return rows.mapInArrow(predict, schema).toDF(*keep, "lang_pred", "score")


def learn_limits(labelled: DataFrame, profiles: Profiles) -> dict[str, float]:
    """How far out of place a text of each language may be: half-way from the farthest of its own texts in `labelled` to sharing nothing.

    Scripts with many characters lie farther from their profile than alphabets do, so each language has a limit of its own.
    """
    places = {lang: k for k, lang in enumerate(profiles.languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, profiles.distances(text)) for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True) if lang in places]
            found = [(lang, float(apart[places[lang]])) for lang, apart in found if apart is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "apart"])

    own = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(measure, "lang string, apart double")
    return {r.lang: (1 + r.far) / 2 for r in own.groupBy("lang").agg(F.percentile_approx("apart", TYPICAL).alias("far")).collect()}


def drop_unidentified(docs: DataFrame, profiles: Profiles, limits: Mapping[str, float] | None = None) -> DataFrame:
    """`docs` without those in no language: they have no letters, or lie beyond the limits of all languages.

    A language that `limits` lacks takes any text with letters, and so do
    profiles without a language.
    """
    place = docs.columns.index("text")
    farthest = np.array([(limits or {}).get(lang, 1.0) for lang in profiles.languages])

    def identified(text: str | None) -> bool:
        apart = profiles.distances(text)
        return apart is not None and (not len(apart) or bool((apart <= farthest).any()))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([identified(t.as_py()) for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
