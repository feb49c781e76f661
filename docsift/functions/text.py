"""Word tokenizer as a native Spark expression (no Python in the hot path).

The rule follows Unicode word segmentation (UAX #29 word boundaries) as used
by standard full-text analyzers: lower-case, then each Han or
Hiragana character is a token, a Katakana run is a token, and otherwise a token
is a run of letter runs and digit runs; letters continue across one of
. : ' · ’ before a letter, digits across one of . , ; ' ’ before a digit, and
underscores join neighbouring runs. Tokens longer than 255 characters are cut
into 255-character pieces. There are no stop words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsift.functions.values import computed_once

# Letter class: alphabetic characters and marks, minus ideographs, kana and digits.
# Plain letters and digits stand first, as they are found without looking up properties.
_LETTER = r"[a-z[\p{IsAlphabetic}\p{M}&&[^\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{Nd}]]]"
_DIGIT = r"[0-9\p{Nd}]"
# Characters that join two letter runs, and two digit runs.
_LETTER_JOINERS = "[.:'·’]"
_DIGIT_JOINERS = "[.,;'’]"

# Possessive quantifiers keep very long runs from exhausting the regex stack.
TOKEN_PATTERN = (
    r"[\p{IsIdeographic}\p{IsHiragana}]"
    r"|[\p{IsKatakana}ー]++"
    r"|(?:_*+(?:" + _LETTER + r"++(?:" + _LETTER_JOINERS + _LETTER + r"++)*+"
    r"|" + _DIGIT + r"++(?:" + _DIGIT_JOINERS + _DIGIT + r"++)*+))++_*+"
)

MAX_TOKEN_LENGTH = 255


def _cut_long(tokens: Column) -> Column:
    """The tokens with long ones in pieces; most texts have none."""
    pieces = F.transform(
        tokens,
        lambda t: F.transform(
            F.sequence(F.lit(0), ((F.length(t) - 1) / MAX_TOKEN_LENGTH).cast("int")),
            lambda i: F.substring(t, i * MAX_TOKEN_LENGTH + 1, MAX_TOKEN_LENGTH),
        ),
    )
    return F.when(F.exists(tokens, lambda t: F.length(t) > MAX_TOKEN_LENGTH), F.flatten(pieces)).otherwise(tokens)


def tokenize(text: Column) -> Column:
    """array<string> of the tokens of one text value, in order (null text gives [])."""
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return computed_once(raw, _cut_long)


def tokenize_values(values: Column) -> Column:
    """Tokens of every value of a multi-valued text field, concatenated in value order."""
    return F.flatten(F.transform(F.coalesce(values, F.array().cast("array<string>")), tokenize))


def only_chars_of(token: Column, chars: Column) -> Column:
    """True when a non-empty token consists only of characters found in `chars`."""
    stripped = F.call_function("translate", token, chars, F.lit(""))
    return (F.length(token) > 0) & (F.length(stripped) == 0)
