"""The whole pipeline on the small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from equilens.llm.common import written
from equilens.sources.tables import read_table
from tests.llm.rows import sentence, table


def test_stages_keep_the_columns_and_the_last_one_encodes(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, numbers = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        numbers.append(docs.count())
    assert numbers == sorted(numbers, reverse=True)
    assert 0.5 * numbers[0] < numbers[-1] < numbers[0]
    assert corpus_pipeline.run(spark, small_dir).count() == numbers[-1]


def test_no_unique_text_is_lost_where_ids_repeat_or_are_missing(spark, small_dir):
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(12)]
    rows = [(None if i % 4 == 0 else i // 3, text, "en", "web", len(text)) for i, text in enumerate(texts + texts[:3])]
    docs = table(spark, rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, small_dir), name)
        assert {r.text for r in docs.collect()} == set(texts)
    assert docs.count() == len(texts)
    name, encode = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, small_dir).count() == len(texts)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
