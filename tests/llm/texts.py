"""Small document tables for the text jobs; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, source string"
#: Null, empty, blank, one word, signs only, and words of several scripts.
ODD = [None, "", " \n\t ", "one", "?! ...", "Größe café naïve 東京 tower it's", "a\x00b a b", "x" * 70_000]


def documents(spark: SparkSession, texts: list, source: str | None = "site") -> DataFrame:
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], DOCUMENTS)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) + draw.choice(["", "", "", "", ",", "."]) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """The text with some words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)
