"""Language labels of made-up languages, mixed texts, and the Viterbi pass."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from equilens.llm.language_id import fit_languages, language_of, spans_of
from tests.llm.rows import ODD_TEXTS, table

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "ru": ["да", "не", "ро", "ви"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_new_texts_get_their_language(spark):
    rng = random.Random(7)
    known = [(i, text_in(rng, lang, 60), lang) for i, lang in enumerate([*SYLLABLES] * 10)]
    known += [(90, None, "aa"), (91, "no language", None)]
    model = fit_languages(table(spark, known, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "ru"]
    new = [(i, text_in(rng, lang, 20), lang) for i, lang in enumerate([*SYLLABLES] * 5)]
    new += [(50, text_in(rng, "aa", 30) + ". " + text_in(rng, "bb", 12), "aa")]
    new += [(60 + i, t, "und") for i, t in enumerate([None, "", "12 ½ ... €", "\n"])]
    frame = table(spark, new, "doc_id long, text string, score string")
    found = frame.select("doc_id", "score", language_of(spark, frame["text"], model).alias("f")).collect()
    assert {r.doc_id: r.f.lang for r in found} == {i: lang for i, _, lang in new}
    assert all(0 <= r.f.score <= 1 for r in found)
    odd = table(spark, list(enumerate(ODD_TEXTS)))
    assert odd.select(language_of(spark, odd["text"], model)).count() == len(ODD_TEXTS)
    nothing = fit_languages(table(spark, [], "doc_id long, text string, lang string"))
    assert {r[0].lang for r in odd.select(language_of(spark, odd["text"], nothing)).collect()} == {"und"}


def test_passages_of_mixed_texts_are_returned_with_their_places(spark):
    rng = random.Random(17)
    known = [(i, text_in(rng, lang, 60), lang) for i, lang in enumerate([*SYLLABLES] * 10)]
    model = fit_languages(table(spark, known, "doc_id long, text string, lang string"))
    parts = [(lang, text_in(rng, lang, 15)) for lang in ("aa", "ru", "bb")]
    for before in ("", "12: ", "İ"):
        text = before + " ... ".join(part for _, part in parts) + "!"
        frame = table(spark, [(1, text), (2, None), (3, "12")])
        found, *others = [r[0].spans for r in frame.select(language_of(spark, frame["text"], model)).collect()]
        assert others == [[], []]
        assert [(s.lang, text[s.start : s.end].lstrip(before)) for s in found] == parts


def test_spans_are_the_best_of_all_labelings():
    rng = np.random.default_rng(8)
    lengths = np.array([3, 0, 6, 1])
    scores = rng.normal(size=(lengths.sum(), 3)).astype(np.float32) * 3
    labels, at = spans_of(scores, lengths, penalty=2.0), 0
    for n in lengths:
        own = scores[at : at + n]

        def value(path, own=own):
            return sum(own[i, s] for i, s in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:], strict=False))

        if n:
            assert np.isclose(value(labels[at : at + n].tolist()), max(map(value, product(range(3), repeat=int(n)))))
        at += n
