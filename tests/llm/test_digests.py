"""Digests and the comparison of each text with the next one."""

from __future__ import annotations

import random

import pytest

from equilens.llm.digests import _compare_with_edit, digest_of, edited_like, likeness_of, with_following
from tests.llm.rows import ODD_TEXTS, sentence, table

COLUMNS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


@pytest.mark.parametrize("ranges", [1, 5, 200])
def test_every_row_meets_the_next_one(spark, ranges):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randint(1, 300)) for _ in range(40))]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    found = with_following(table(spark, rows).repartition(7), "doc_id", "text", _compare_with_edit, COLUMNS, ranges).collect()
    ordered = [(i, t or "") for i, t in sorted(rows)]
    expected = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        expected[i] = _compare_with_edit(text, digest_of(text), following, digest_of(following))
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(rows)


def test_small_tables_and_null_ids(spark):
    def following(rows):
        frame = table(spark, rows)
        return sorted(tuple(r)[1:] for r in with_following(frame, "doc_id", "text", lambda t, a, n, b: (t, n), "own string, next string").collect())

    assert following([]) == []
    assert following([(4, "only")]) == [("only", "only")]
    assert following([(4, "last"), (None, "first")]) == [("first", "last"), ("last", "first")]


def test_likeness_falls_with_the_size_of_the_edit():
    rng = random.Random(6)
    text, other = sentence(rng, 400), " ".join(str(rng.random()) for _ in range(150))
    small = text.replace(text[100:130], "changed here")
    half = edited_like(text, other)
    assert likeness_of(digest_of(text), digest_of(text)) == 1
    scores = [likeness_of(digest_of(text), digest_of(t)) for t in (small, half, other)]
    assert 1 > scores[0] > scores[1] > scores[2] >= 0
    assert digest_of(None) == digest_of("")
