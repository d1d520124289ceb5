from __future__ import annotations

import random
from collections import Counter

import pytest

from equilens.llm import spelling_variants as variants
from tests.llm.rows import ODD_TEXTS, table


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    """Compare every word with every other."""
    form, links = {}, {}
    for word, n in counts.items():
        links[word] = [other for other in counts if near(word, other)]
        best = min(links[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(links[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_equals_comparing_all_words(spark, monkeypatch, cell_words):
    # Small cells and leaves make the tree deep, so that most pairs lie in two cells.
    monkeypatch.setattr(variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(variants, "_LEAST_SAMPLE", 2)
    rng = random.Random(3)
    counts = Counter({"".join(rng.choices("abcdé", k=rng.randint(1, 7))): rng.randint(1, 9) for _ in range(900)})
    counts.update({"colour": 40, "color": 30, "colouur": 15, "colouuur": 7, "collouuur": 3, "z" * 30_000: 3, "z" * 30_001: 6, "日本語の文字": 3, "日本語の文": 9})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = variants.spelling_variants(table(spark, rows, "word string"), least_letters=3, least_occurrences=2).collect()
    expected = by_hand({w: n for w, n in counts.items() if len(w) >= 3 and n >= 2})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_words_are_runs_of_letters(spark):
    docs = table(spark, [(1, "Ab-cÉ9é ÀB"), (None, "x"), (2, None), *[(9, t) for t in ODD_TEXTS[1:]]])
    words = Counter(tuple(r) for r in variants.words_of(docs).collect())
    assert {w for i, w in words if i == 1} == {"ab", "cÉ", "é", "Àb"} and words[None, "x"] == 1
    assert words[9, "word"] == 30_000 and words[9, "ÅÉ"] == 1


def test_no_words(spark):
    assert variants.spelling_variants(table(spark, [], "word string")).count() == 0
