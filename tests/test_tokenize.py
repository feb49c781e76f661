import pytest
from pyspark.sql import functions as F

from docsift.functions.text import tokenize


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("Red BLUE", ["red", "blue"]),
        ("o'clock i.e l'été", ["o'clock", "i.e", "l'été"]),  # joined between letters
        ("3.5 1,024 7.", ["3.5", "1,024", "7"]),  # joined between digits
        ("v.2 2.v", ["v", "2", "2", "v"]),  # not between a letter and a digit
        ("mid_night _x", ["mid_night", "_x"]),
        ("k8s", ["k8s"]),
        ("左岸 port", ["左", "岸", "port"]),
        ("スキー ゆき", ["スキー", "ゆ", "き"]),
        ("(-) / !", []),
        ("", []),
        (None, []),
        ("z" * 520, ["z" * 255, "z" * 255, "z" * 10]),
    ],
)
def test_words(spark, text, tokens):
    assert spark.range(1).select(tokenize(F.lit(text).cast("string")).alias("t")).first()["t"] == tokens
