"""Benchmark windows in documents against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from equilens.llm.decontamination import benchmark_hits, without_benchmark_passages
from tests.llm.rows import ODD_TEXTS, sentence, table


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        parts = plain_words(body)
        size = min(10, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == parts[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    rng = random.Random(3)
    items = [(i, sentence(rng, n).capitalize()) for i, n in enumerate([3, 9, 10, 11, 25, 40])]
    items += [(7, None), (None, "no id " * 8), (8, " ... "), (2, items[2][1]), (9, items[5][1])]
    docs = list(ODD_TEXTS)
    for _ in range(30):
        parts = sentence(rng, 20).split()
        for _ in range(rng.randint(0, 3)):
            words = plain_words(rng.choice(items[:6])[1])
            a = rng.randrange(len(words))
            parts[rng.randrange(len(parts)) : 0] = words[a : a + rng.randint(1, 30)] if rng.random() < 0.5 else words
        docs.append((", ".join(parts)).upper())
    return items, list(enumerate(docs))


def test_hits_match_plain_search_for_one_and_for_several_blocks(spark):
    items, docs = made_up_rows()
    benchmark = table(spark, items, "item_id long, text string")
    usable = [x for x in items if x[0] is not None]
    expected = {i: plain_hits(t, usable) for i, t in docs}
    for block_chars in (10**6, 150):
        frame = table(spark, docs)
        found = frame.select("doc_id", "text", benchmark_hits(frame["text"], benchmark, block_chars=block_chars).alias("h")).collect()
        assert {r.doc_id: (r.h.n_words, r.h.n_hit, r.h["items"]) for r in found} == expected
        for r in found:
            for span in r.h.spans:
                inside = plain_words(r.text[span.start : span.end])
                assert inside == plain_words(r.text)[span.first_word : span.last_word + 1]


def test_contaminated_documents_go_and_clean_ones_stay(spark):
    items, docs = made_up_rows()
    frame = table(spark, docs).withColumn("items", F.lit("own column"))
    kept = without_benchmark_passages(frame, table(spark, items, "item_id long, text string"))
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in docs if not plain_hits(t, [x for x in items if x[0] is not None])[1]}
    assert without_benchmark_passages(frame, table(spark, [], "item_id long, text string")).count() == len(docs)


def test_digest_of_no_items_is_that_of_the_empty_text(spark):
    row = spark.range(1).select(F.sha2(F.concat_ws(",", F.array().cast("array<string>")), 256).alias("x")).first()
    assert row.x == hashlib.sha256(b"").hexdigest()
