"""Typed value parsing and the query value syntax, as Column expressions.

Numbers follow Java's parsers: integers are an optional sign and digits only;
floating point allows surrounding white space, exponent notation, NaN and
Infinity. A query value containing a comma is a range whose first and last
characters are brackets; the text between is split at the first comma.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_TYPES = ["string", "text", "store", "int", "long", "float", "double", "date", "binary"]
SORT_KINDS = ["sorted", "sortedset", "numeric", "sortednumeric"]
NUMERIC_TYPES = ["int", "long", "float", "double"]
# Types whose values are fixed-width points: the value count (and byte width for
# binary) is fixed per collection by the first committed document with a value.
POINT_TYPES = ["int", "long", "float", "double", "date", "binary"]
LONG_TYPES = ["int", "long", "date"]
DOUBLE_TYPES = ["float", "double"]

INT_TEXT = r"^[+-]?[0-9]+\z"
FLOAT_TEXT = r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?\s*\z"
OPEN_BRACKETS = "[({"
CLOSE_BRACKETS = "])}"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed a single time however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def parse_integer(text: Column, type_name: str = "long") -> Column:
    """bigint of an integer text that fits `type_name` (int or long), else null."""
    target = "int" if type_name == "int" else "bigint"
    return F.when(text.rlike(INT_TEXT), text.try_cast(target).cast("bigint"))


def parse_floating(text: Column, type_name: str = "double") -> Column:
    """double of a floating-point text; float values are rounded to 32 bits first."""
    core = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), "[fFdD]$", "")

    def number(core: Column) -> Column:
        return (
            F.when(core.isin("NaN", "+NaN", "-NaN"), F.lit(float("nan")))
            .when(core == "-Infinity", F.lit(float("-inf")))
            .when(core.isin("Infinity", "+Infinity"), F.lit(float("inf")))
            .otherwise(core.try_cast("float").cast("double") if type_name == "float" else core.try_cast("double"))
        )

    return F.when(text.rlike(FLOAT_TEXT), computed_once(core, number))


def decode_base64(text: Column) -> Column:
    """Lenient base64: characters outside the alphabet are ignored and padding restored.

    A dangling single character is dropped, as lenient decoders do.
    """
    clean = F.regexp_replace(text, "[^A-Za-z0-9+/]", "")
    rem = F.length(clean) % 4
    fixed = (
        F.when(rem == 2, F.concat(clean, F.lit("==")))
        .when(rem == 3, F.concat(clean, F.lit("=")))
        .when(rem == 1, F.substring(clean, F.lit(1), F.length(clean) - 1))
        .otherwise(clean)
    )
    return F.coalesce(F.try_to_binary(fixed, F.lit("base64")), F.lit(bytearray()))


def range_parts(value: Column) -> dict[str, Column]:
    """Pieces of a query value: is_range, lo, hi, lo_inclusive, hi_inclusive, bracketed.

    The first and last characters are taken as brackets; `bracketed` tells
    whether they really are bracket characters.
    """
    pos = F.instr(value, ",")
    n = F.length(value)
    first = F.substring(value, 1, 1)
    last = F.substring(value, n, 1)
    return {
        "is_range": pos > 0,
        "lo": F.substring(value, F.lit(2), pos - 2),
        "hi": F.substring(value, pos + 1, n - pos - 1),
        "lo_inclusive": first == "[",
        "hi_inclusive": last == "]",
        "bracketed": (n >= 3)
        & (pos < n)
        & (F.instr(F.lit(OPEN_BRACKETS), first) > 0)
        & (F.instr(F.lit(CLOSE_BRACKETS), last) > 0),
    }
