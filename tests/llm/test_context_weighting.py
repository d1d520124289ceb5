"""Language-model scores against a direct implementation on small texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from equilens.llm import context_weighting as cw
from tests.llm.rows import ODD_TEXTS, sentence, table



def plain_model(lines):
    """Context trees with one node for each context and known part of a byte."""
    counts = defaultdict(lambda: [0, 0])
    for line in lines:
        data = b"\n" * cw.DEPTH + line
        for i in range(cw.DEPTH, len(data)):
            for depth in range(cw.DEPTH + 1):
                for bit in range(8):
                    node = data[i - depth : i], data[i] >> 8 - bit | 1 << bit
                    counts[node][data[i] >> 7 - bit & 1] += 1
    longer = defaultdict(list)
    for context, known in counts:
        if context:
            longer[context[1:], known].append((context, known))

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def coded(node):
        if len(node[0]) == cw.DEPTH:
            return own(node)
        return math.log(0.5) + np.logaddexp(own(node), sum(map(coded, longer[node])))

    def chance(context, known, depth=0):
        node = context[len(context) - depth :], known
        a, b = counts[node]
        here = (b + 0.5) / (a + b + 1)
        if depth == cw.DEPTH or (context[len(context) - depth - 1 :], known) not in counts:
            return here
        share = math.exp(math.log(0.5) + own(node) - coded(node))
        return share * here + (1 - share) * chance(context, known, depth + 1)

    def score(line):
        data, total = b"\n" * cw.DEPTH + line, 0.0
        for i in range(cw.DEPTH, len(data)):
            for bit in range(8):
                known = data[i] >> 8 - bit | 1 << bit
                p = chance(data[i - cw.DEPTH : i], known) if (b"", known) in counts else 0.5
                total += math.log10(p if data[i] >> 7 - bit & 1 else 1 - p)
        return total

    return score


def test_scores_match_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(cw, "FREQUENT_TOKENS", 5)
    rng = random.Random(10)
    texts = [*(sentence(rng, 30).title() for _ in range(12)), *ODD_TEXTS[:-1], "the the the new"]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in cw.model_scores(table(spark, rows), F.col("doc_id") % 3 != 0).collect()}
    lines = {i: b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n" for i, t in rows}
    tokens = {i: line[:-1].split() + [None] for i, line in lines.items()}
    known = Counter(t for i in lines if i % 3 for t in tokens[i])
    score = plain_model([line for i, line in lines.items() if i % 3])
    for i, line in lines.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 3 == 0, len(tokens[i]), sum(known.values()))
        assert r.n_known == sum(known[t] > 0 for t in tokens[i])
        assert math.isclose(r.base_score, sum(math.log10((known[t] + 1) / (sum(known.values()) + len(known) + 1)) for t in tokens[i]))
        assert math.isclose(r.score, score(line), rel_tol=2e-3), texts[i]


def test_no_context_is_lost_however_many_there_are(spark, monkeypatch):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=9)) for _ in range(1500)]
    rows = [(i, " ".join(words[i::5] + words[:20])) for i in range(5)]
    score = plain_model([f"{text} \n".encode() for i, text in rows if i])
    expected = {i: score(f"{text} \n".encode()) for i, text in rows}
    monkeypatch.setattr(cw, "FREQUENT_CODES", 50)
    found = {r.doc_id: r.score for r in cw.model_scores(table(spark, rows), F.col("doc_id") > 0).collect()}
    assert all(math.isclose(found[i], expected[i], rel_tol=1e-6) for i in expected)


def test_decisions_of_a_byte_add_up_to_one(spark):
    rows = [(i, "abc abd abe") for i in range(4)]
    model = cw.fit_contexts(cw.corpus_counts(table(spark, rows)))
    context = int.from_bytes(b"ba\n\n\n", "little") << 8
    assert np.isclose((10 ** model.byte_logs(context | np.arange(256))).sum(), 1)


def test_nothing_to_learn_from(spark):
    rows = cw.model_scores(table(spark, [(1, "a b"), (2, None)]), F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert cw.model_scores(table(spark, []), F.lit(True)).count() == 0


def test_frequent_tokens_are_the_most_frequent_and_bounded(spark):
    tokens = spark.createDataFrame([(i, 2**i) for i in range(20)] + [(100 + i, 1) for i in range(50)], "code long, n long")
    assert {r.code for r in cw.frequent_tokens(tokens, 10).collect()} == set(range(10, 20))
    assert cw.frequent_tokens(tokens.where("n = 1"), 10).count() == 0
