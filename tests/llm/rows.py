"""Small made-up rows for the text operators' tests."""

from __future__ import annotations

import random

SYLLABLES = ["an", "ber", "cor", "du", "el", "fi", "gan", "hu", "il", "jo", "ka", "lum"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


#: Texts that are odd in some way: missing, empty, blank, unusual letters, very long.
ODD_TEXTS = [None, "", " \t\n", "ÅÉ ß", "a", "A a", "日本語 текст", "\x00 x\x85y", "word " * 30_000]
