"""Find secrets in texts: by fixed patterns and by a conditional random field.

The field tags every token of a text as the begin of a secret, its inside, or
outside, from its shape, its neighbours and how much of the whole text is digits.
Tags are decoded together by the Viterbi algorithm. It learns from passages of the
corpus: what the patterns find there, passages without secrets, and the same
passages with made-up ones put in.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.text_arrays import BASE, code_points, mix, span_hashes, spans, white_space
from docsift.session import materialize

KINDS = ["assign", "access", "hex", "tagged"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

OUTSIDE, BEGIN, INSIDE = range(3)
NEAR = (-4, -3, -2, -1, 1)
AROUND = 60
#: What passages for learning lie around: numbers, long tokens and capitals inside a word.
NOTABLE = re.compile(r"\d\S*|\S{14,}|[a-z]+[A-Z]\S*")
WEIGHTS = 1 << 16
SAMPLE = 3000
EPOCHS = 6
RATE = 0.3
TOGETHER = 32
NEVER = -20.0
SEED = 11

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind; those of one kind never overlap."""
    lower = text.lower()
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in lower for n in NAMES) else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def passages(text: str) -> list[tuple[int, int]]:
    """Stretches to learn from, cut at white space: the beginning of a text, and what lies around its notable tokens."""
    found: list[list[int]] = [[0, min(len(text), 2 * AROUND)]] if text else []
    for m in NOTABLE.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if start <= found[-1][1]:
            found[-1][1] = max(end, found[-1][1])
        else:
            found.append([start, end])
    out = []
    for start, end in found:
        while start and not text[start - 1].isspace() and not text[start].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        out.append((start, end))
    return out


def token_features(text: str, digits: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each token, and its rows of the weight table.

    Tokens are runs of A-Z, a-z, 0-9 and + / _ -, and every other character that is no white
    space. The rows stand for a token's kinds of characters, its length and how these mix,
    for the words and marks near it, and for `digits`, the whole text's share of digits.
    """
    codes = code_points(text)
    lower, upper, digit = (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    sign = np.isin(codes, (43, 45, 47, 95))
    word = lower | upper | digit | sign
    starts, ends = spans(word)
    marks = np.flatnonzero(~word & ~white_space()[codes])
    starts, ends = np.concatenate([starts, marks]), np.concatenate([ends, marks + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    if not len(starts):
        return starts, ends, np.empty((0, 0), np.int64)

    def within(flags: np.ndarray, first: np.ndarray = starts) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[ends] - sums[np.minimum(first, ends)]

    letter = lower | upper
    turn = np.zeros(len(codes), bool)
    turn[1:] = letter[:-1] & digit[1:] | digit[:-1] & letter[1:] | lower[:-1] & upper[1:]
    size = ends - starts
    hashes = span_hashes(np.where(upper, codes + 32, codes), starts, ends)
    is_mark = within(word) == 0
    kinds = np.where(is_mark, 16 + codes[starts].astype(np.int64), (within(lower) > 0) + 2 * (within(upper) > 0) + 4 * (within(digit) > 0) + 8 * (within(sign) > 0)).astype(np.uint64)
    length = np.minimum(size // 4, 8).astype(np.uint64)
    low_hex, high_hex = within(digit | (codes >= 97) & (codes <= 102)) == size, within(digit | (codes >= 65) & (codes <= 70)) == size
    plain = (within(letter) == size) & (size < 12) | (size == 1)
    said = np.concatenate([np.zeros(4, np.uint64), np.where(plain, hashes, np.uint64(9)), np.zeros(1, np.uint64)])
    near = [said[4 + k : 4 + k + len(starts)] for k in NEAR]
    one = np.ones(len(starts), np.uint64)
    own = [one, one * np.uint64(min(4, int(digits * 50))), kinds, length, kinds * np.uint64(9) + length]
    own += [np.minimum(within(turn, starts + 1), 6).astype(np.uint64), (low_hex | high_hex) * np.uint64(9) + length, *near]
    own.append(mix(mix(kinds + near[2]) + near[3]))
    rows = np.stack([mix(value + np.uint64(k + 1) * np.uint64(BASE)) for k, value in enumerate(own)], 1)
    return starts, ends, (rows >> np.uint64(20)).astype(np.int64) % WEIGHTS


def _sum_out(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis)
    return top + np.log(np.exp(scores - np.expand_dims(top, axis)).sum(axis))


def fit_field(examples: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of moves between tags, by stochastic gradient ascent on the likelihood of whole tag sequences.

    Examples are (rows, tags). A few of about the same length are learned from at a time.
    """
    weights, moves = np.zeros((WEIGHTS, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = NEVER  # a secret has a begin
    examples = sorted(examples, key=lambda e: len(e[1]))
    groups = [examples[k : k + TOGETHER] for k in range(0, len(examples), TOGETHER)]
    random = np.random.default_rng(SEED)
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for g in random.permutation(len(groups)):
            group = groups[g]
            n, longest = len(group), len(group[-1][1])
            rows, tags, real = np.zeros((n, longest, group[0][0].shape[1]), np.int64), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
            for i, (r, t) in enumerate(group):
                rows[i, : len(t)], tags[i, : len(t)], real[i, : len(t)] = r, t, True
            local = np.where(real[:, :, None], weights[rows].sum(2), [0, NEVER, NEVER])
            local[:, 0, INSIDE] += NEVER
            ahead, back = local.copy(), np.zeros_like(local)
            for i in range(1, longest):
                ahead[:, i] += _sum_out(ahead[:, i - 1, :, None] + moves, 1)
            for i in range(longest - 2, -1, -1):
                back[:, i] = _sum_out(moves + (local[:, i + 1] + back[:, i + 1])[:, None, :], 2)
            total = _sum_out(ahead[:, -1], 1)[:, None, None]
            wrong = np.eye(3)[tags] - np.exp(ahead + back - total)
            wrong[~real] = 0
            pairs = np.exp(ahead[:, :-1, :, None] + moves + (local + back)[:, 1:, None, :] - total[..., None])
            pairs[np.arange(n)[:, None], np.arange(longest - 1), tags[:, :-1], tags[:, 1:]] -= 1
            moves -= rate / TOGETHER * pairs[real[:, 1:]].sum(0)
            moves[OUTSIDE, INSIDE] = NEVER
            some = np.abs(wrong).max(2) > 1e-3
            np.add.at(weights, rows[some], rate * wrong[some][:, None, :])
    return weights, moves


def decode(local: np.ndarray, moves: np.ndarray) -> list[int]:
    """The likeliest sequence of tags, given each token's score for every tag."""
    best = local[0] + [0, 0, NEVER]
    came = []
    for own in local[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(0))
        best = ways.max(0) + own
    tags = [int(best.argmax())]
    for c in reversed(came):
        tags.append(int(c[tags[-1]]))
    return tags[::-1]


def possible_secrets(local: np.ndarray, moves: np.ndarray) -> list[tuple[int, int]]:
    """Runs of tokens outside of which the likeliest tags are all `OUTSIDE`, for sure.

    A secret only pays if its tokens gain more than they would outside. So a token
    matters if the best run that it is part of has a gain, with the best moves assumed.
    """
    rest = moves[OUTSIDE, OUTSIDE]
    stay = moves[1:, 1:].max() - rest
    gain = local[:, 1:].max(1) - local[:, OUTSIDE] + stay
    slack = max(0.0, moves[OUTSIDE, BEGIN] - rest) + max(0.0, moves[1:, OUTSIDE].max() - rest) - stay

    def best_end(g: np.ndarray) -> np.ndarray:
        sums = np.cumsum(g)
        return sums - np.minimum.accumulate(np.concatenate([[0.0], sums[:-1]]))

    runs = spans(best_end(gain) + best_end(gain[::-1])[::-1] - gain + slack > -1e-6)
    return list(zip(*(r.tolist() for r in runs), strict=True))


def _digits(text: str) -> float:
    return sum(map(text.count, string.digits)) / max(1, len(text))


def _training_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = text or ""
            spans = [s for s in pattern_spans(text) if s[0] != "assign"] or pattern_spans(text)
            for start, end in passages(text):
                inside = [(a - start, b - start) for _, a, b in spans if start <= a and b <= end]
                rows.append((doc_id, text[start:end], _digits(text), [x for s in inside for x in s]))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "passage", "digits", "spans"])


def _first_of_each(sample: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps, of the passages of a task, the first `sample` with secrets and as many without."""

    def first(passages: pa.Table) -> pa.Table:
        keys = [("order", "ascending"), ("doc_id", "ascending")]
        passages = passages.take(pc.sort_indices(passages, sort_keys=keys, null_placement="at_start"))
        secret = pc.greater(pc.list_value_length(passages["spans"]), 0)
        return pa.concat_tables([passages.filter(secret)[:sample], passages.filter(pc.invert(secret))[:sample]])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(b.num_rows for b in kept) > 8 * sample:
                kept = first(pa.Table.from_batches(kept)).to_batches()
        if kept:
            yield from first(pa.Table.from_batches(kept)).to_batches()

    return keep


def _draw_secret(random: np.random.Generator) -> tuple[str, str, str]:
    """A made-up key with what stands before and after it: characters drawn at random or, where a name announces it, sometimes words run together."""
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/_-", string.ascii_letters]
    quote = ("", '"', "'")[random.integers(3)]
    name = (*NAMES, "pwd", "pass", "key", "login")[random.integers(len(NAMES) + 4)]
    before = (" ", f"{name}: {quote}", f"{name}={quote}", f"{name} = {quote}", f"{name} is ")[random.integers(5)]
    k = random.integers(len(alphabets) + 2 * (before != " "))
    if k >= len(alphabets):
        key = "".join("".join(random.choice(list(string.ascii_lowercase), random.integers(4, 9))).capitalize() for _ in range(random.integers(3, 6)))
    else:
        key = "".join(random.choice(list(alphabets[k]), random.integers(16, 48)))
    return before, key, quote if quote in before else ""


def learn_field(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Learn the field from `sample` passages of `docs` at most with secrets and as many without, picked by a hash."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_training_passages, "doc_id long, passage string, digits double, spans array<int>")
    ranked = rows.where("length(passage) < 2000").withColumn("order", F.xxhash64("passage"))
    ranked = ranked.mapInArrow(_first_of_each(sample), ranked.schema).transform(materialize)  # texts are read once for both kinds
    random, examples = np.random.default_rng(SEED), []
    for some in ("size(spans) > 0", "size(spans) = 0"):
        for r in ranked.where(some).orderBy("order", "doc_id").limit(sample).collect():
            cases = [(r.passage, list(zip(r.spans[::2], r.spans[1::2], strict=True)))]
            places = [m.end() for m in re.finditer(r"\s", r.passage)]
            if not r.spans and places:  # the same passage with a secret in it
                at = places[random.integers(len(places))]
                before, key, after = _draw_secret(random)
                cases.append((f"{r.passage[:at]}{before}{key}{after} {r.passage[at:]}", [(at + len(before), at + len(before) + len(key))]))
            for text, spans in cases:
                starts, ends, features = token_features(text, r.digits)
                tags = np.zeros(len(starts), np.int64)
                for a, b in spans:
                    own = np.flatnonzero((starts >= a) & (ends <= b))
                    tags[own] = INSIDE
                    tags[own[:1]] = BEGIN
                if len(starts):
                    examples.append((features, tags))
    return fit_field(examples)


def tagged_spans(text: str, weights: np.ndarray, moves: np.ndarray) -> list[Span]:
    """Secrets that the field finds among all tokens of a text."""
    found: list[Span] = []
    starts, ends, features = token_features(text, _digits(text))
    if not len(starts):
        return found
    local = sum(weights[column] for column in features.T)
    for first, last in possible_secrets(local, moves):
        first, last = max(0, first - 1), min(len(starts), last + 1)
        for i, tag in enumerate(decode(local[first:last], moves), first):
            if tag == BEGIN or tag == INSIDE and not found:
                found.append(("tagged", int(starts[i]), int(ends[i])))
            elif tag == INSIDE:
                found[-1] = ("tagged", found[-1][1], int(ends[i]))
    return found


def find_secrets(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row for each of `docs`: doc_id, how many matches each pattern has, a checksum of those, and all spans.

    Spans are written kind:start:end in code points, end exclusive, joined by
    commas. What the field finds is added unless a pattern's match covers it. Null
    and empty texts have no spans.
    """
    weights, moves = field
    rows = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                base = pattern_spans(text := text.as_py() or "")
                more = [s for s in tagged_spans(text, weights, moves) if not any(a <= s[1] and s[2] <= b for _, a, b in base)]
                counts = [sum(k == kind for k, _, _ in base) for kind in KINDS[:3]]
                found.append((*counts, hashlib.sha256(write_spans(base).encode()).hexdigest(), write_spans(in_order(base + more))))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return rows.mapInArrow(search, f"doc_id {dict(rows.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
