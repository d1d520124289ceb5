from __future__ import annotations

import random
from collections import Counter

import pytest

from equilens.llm.repeated_passages import COVERS, cover_period, without_repeated_passages
from tests.llm.rows import ODD_TEXTS, sentence, table


def by_hand(texts, window):
    """Count every window of every text and drop the words of those that occur twice."""
    words = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 12, 35])
def test_equals_counting_every_window(spark, window):
    rng = random.Random(window)
    passages = [sentence(rng, n) for n in (window - 1, window, window + 1, 3 * window) if n]
    texts = [
        " ".join(part for _ in range(rng.randint(1, 4)) for part in (sentence(rng, rng.randint(1, 40)), rng.choice(passages)))
        for _ in range(60)
    ]
    texts += [texts[0], texts[0], texts[1].replace(" ", " \n"), "a " * 90, *ODD_TEXTS]
    # Ids repeat and are missing, and a column has the name of one that the operator makes.
    rows = [(None if i % 7 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = table(spark, rows, "doc_id long, text string, row long")
    found = Counter(tuple(r) for r in without_repeated_passages(docs, window=window).collect())
    expected = by_hand(texts, window)
    assert found == Counter((i, *e) for (i, _, _), e in zip(rows, expected, strict=True))


def test_no_documents(spark):
    assert without_repeated_passages(table(spark, [])).count() == 0


def test_anchors_are_long_enough_for_the_usual_window():
    assert cover_period(35) == 21
