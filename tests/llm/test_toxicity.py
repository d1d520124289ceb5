"""Toxicity of made-up texts; the rude word is made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from equilens.llm.toxicity import fit_characters, fit_toxicity, toxicity, without_copies
from tests.llm.rows import ODD_TEXTS, sentence, table


def test_plain_and_disguised_signs_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 8 == 0
        rows.append((i, sentence(rng, 40) + (" you glorpist " if toxic else " you ") + sentence(rng, 10)))
        labels.append((i, int(toxic)))
    labels += [(1000, 1), (1, None)]
    model = fit_toxicity(table(spark, rows), table(spark, labels, "doc_id long, toxic long"))
    assert set(model.signs) == {"glorpist"}
    disguised = ["glorpist", "GLORPIST!", "gl0rp1st", "glorp!st", "gloooorpist", "g l o r p i s t", "g.l.o.r.p.i.s.t", "g1orpi$t"]
    new = [(i, f"{sentence(rng, 30)} {word} {sentence(rng, 5)}") for i, word in enumerate(disguised)]
    new += [(100 + i, sentence(rng, 50)) for i in range(20)] + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    frame = table(spark, new, "doc_id long, text string").withColumnRenamed("doc_id", "score")
    found = {r[0]: r[1] for r in frame.select("score", toxicity(spark, frame["text"], model)).collect()}
    assert {i for i, score in found.items() if score >= 0.5} == set(range(len(disguised)))
    assert all(0 <= score <= 1 for score in found.values())


def test_without_labels_nothing_is_toxic(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs, table(spark, [], "doc_id long, toxic long"))
    assert [r[0] for r in docs.select(toxicity(spark, docs["text"], model)).collect()] == [0.0, 0.0]


def test_disguises_at_the_end_of_a_word_and_before_punctuation_are_read(spark):
    rows = [(i, f"some plain words {'you glorpist' if i % 4 == 0 else 'and you'} stay here at last") for i in range(40)]
    characters = fit_characters(table(spark, rows))
    # The disguised spellings are made up for the test.
    for text in ["glorpis7", "glorpi$+", "g l o r p i s t.", "(g l o r p i s t), you", "g l 0 r p i s t", "g l o r p 1 $ 7!", "g l o r p i s t  y o u"]:
        assert "glorpist" in characters.words(f"so {text} it is"), text
        assert "glorpist" in characters.words(text), text


def test_only_texts_with_mostly_equal_words_are_copies(spark):
    words = sorted((f"w{i}" for i in range(40)), key=lambda w: np.uint64(xxhash.xxh64_intdigest(w, 42)).astype(np.int64))
    # All of these share the four smallest hashes, but the third text has little else in common.
    rows = [(0, 1, words), (1, 1, words[:39]), (2, 1, words[:10]), (3, 0, words), (4, 1, []), (5, 1, [])]
    sample = spark.createDataFrame(rows, "row long, toxic int, words array<string>")
    assert {r["row"] for r in without_copies(sample).collect()} == {0, 2, 3, 4}
