"""Encodings equal those of the tokenizers library; decoding is a round trip."""

from __future__ import annotations

import random
import time

import numpy as np
from tokenizers import Tokenizer

from equilens.llm.bpe import ForcedBoundaryBpe, bpe_decode, encoded_documents, vocabulary_path
from tests.llm.rows import ODD_TEXTS, sentence, table


def test_ids_and_decoded_text_match_the_library(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "<|endoftext|>x<|startoftext|><|endoftext|", "It's we'LL 12,5 ΑΣ ΣΑΣ İ é", "zqxjkvw" * 40]
    texts += [sentence(rng, 200) for _ in range(10)]
    library = Tokenizer.from_file(vocabulary_path())
    found = {r.doc_id: r for r in encoded_documents(table(spark, list(enumerate(texts))), vocabulary_path()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, repr(text)[:80]
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids)


def test_every_character_is_encoded_as_the_library_does():
    with open(vocabulary_path(), encoding="utf-8") as file:
        bpe = ForcedBoundaryBpe(file.read())
    library = Tokenizer.from_file(vocabulary_path())
    points = [p for p in range(0x20000) if not 0xD800 <= p < 0xE000]
    lines = [" ".join(f"a{chr(p)}b" for p in points[i : i + 64]) for i in range(0, len(points), 64)]
    different = []
    for line, encoding in zip(lines, library.encode_batch(lines, add_special_tokens=False), strict=True):
        ids = bpe.encode(line)
        if np.frombuffer(ids, "<u4").tolist() != encoding.ids:
            different.append(line)
    assert different == []


def test_very_long_words_take_time_in_proportion(spark):
    rng = random.Random(8)
    # Made-up words without any blank: one letter, a common syllable, and all letters in any order.
    words = ["a" * 30_000, "the" * 20_000, "".join(rng.choices("etaoinshr", k=60_000)), "".join(rng.choices("etaoinshr", k=1_000_000))]
    with open(vocabulary_path(), encoding="utf-8") as file:
        bpe = ForcedBoundaryBpe(file.read())
    library = Tokenizer.from_file(vocabulary_path())
    start = time.perf_counter()
    found = [bpe.encode(w) for w in words]
    assert time.perf_counter() - start < 60
    for word, ids in zip(words, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_stored_ids_are_decoded(spark):
    docs = table(spark, [(i, t) for i, t in enumerate(ODD_TEXTS)])
    stored = encoded_documents(docs, vocabulary_path())
    decoded = stored.select("decoded", bpe_decode(spark, stored["ids"], vocabulary_path()).alias("again")).collect()
    assert [r.again for r in decoded] == [r.decoded for r in decoded]


def test_cuts_fall_only_where_no_token_spans():
    with open(vocabulary_path(), encoding="utf-8") as file:
        bpe = ForcedBoundaryBpe(file.read())
    assert any((a, b) not in bpe.inside for a in "zqx" for b in "zqxj")
    bodies = [token.removesuffix("</w>") for token in bpe.ids]
    assert all(pair in bpe.inside for body in bodies for pair in zip(body, body[1:], strict=False))
