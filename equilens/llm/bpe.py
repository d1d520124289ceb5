"""Byte-pair encoding and decoding with forced boundaries.

Merges only ever build tokens of the vocabulary. A pair of neighbouring bytes
that occurs inside no token can therefore never be merged across: it is a
certain cut. Words are split at these cuts, the fragments are encoded
independently, and their ids are concatenated.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing BPE with word
ends; its path is a parameter.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equilens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words whose encodings a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000

#: Letters from which on a fragment is merged with a heap, which short ones do without.
LONG_FRAGMENT = 100

ENCODED = "ids binary, decoded string"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


#: Where characters that Python's Unicode tables do not know yet may begin.
_LATE = regex.compile("[\u0558-\U0010FFFF]")


class _Memo(dict):
    """Results by word, computed on first use."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        self[word] = value = self.compute(word)
        return value


class ForcedBoundaryBpe:
    """Encoder and decoder for one vocabulary file (the text of its JSON)."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): i for i, pair in enumerate(model["merges"])}
        self.symbols = byte_alphabet()
        self.bytes_of = {symbol: byte for byte, symbol in self.symbols.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.packed = {t: i.to_bytes(4, "little") for t, i in (self.ids | self.special).items()}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        inside = set()
        for token in self.ids:
            body = token.removesuffix(self.end)
            inside.update(zip(body, body[1:], strict=False))
        self.inside = inside
        self.fragments = _Memo(self._merge)
        self.encoded = _Memo(self._encode_word)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def words_of(self, text: str) -> list[str]:
        """The normalised words of a text.

        Texts with characters that are newer than Python's Unicode tables are
        cut by the vocabulary's own library, whose tables decide what is a letter.
        """
        if _LATE.search(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
            parts = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.bytes_of.__getitem__, word)).decode() for word, _ in parts]
        # A capital sigma is lowered on its own, whatever stands around it.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _merge(self, symbols: tuple[str, ...]) -> list[str]:
        """Apply merges to one fragment: the best-ranked pair first, of equal pairs the leftmost."""
        if len(symbols) > LONG_FRAGMENT:
            return self._merge_long(symbols)
        parts, ranks, none = list(symbols), self.ranks, len(self.ranks)
        order = [ranks.get(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while order and (best := min(order)) < none:
            i = order.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del order[i]
            if i:
                order[i - 1] = ranks.get((parts[i - 1], parts[i]), none)
            if i < len(order):
                order[i] = ranks.get((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, symbols: tuple[str, ...]) -> list[str]:
        """As ``_merge``, with a heap of pairs and linked neighbours: its time grows with the length, not its square."""
        parts, ranks, size = list(symbols), self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in ranks]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # Pairs that a merge has changed since are left in the heap and skipped here.
            if parts[i] is None or j == size or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    pair = parts[left], parts[after[left]]
                    if pair in ranks:
                        heappush(heap, (ranks[pair], left))
        return [part for part in parts if part is not None]

    def _encode_word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.symbols)
        symbols = [*letters[:-1], letters[-1] + self.end]
        if self.inside.issuperset(zip(letters, letters[1:], strict=False)):
            tokens = self._merge(symbols)
        else:
            cuts = [i for i in range(1, len(letters)) if (letters[i - 1], letters[i]) not in self.inside]
            fragments = zip([0, *cuts], [*cuts, len(letters)], strict=True)
            tokens = [token for a, b in fragments for token in self.fragments[tuple(symbols[a:b])]]
        return b"".join([self.packed[t] for t in tokens])

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null is the empty text."""
        if len(self.encoded) > REMEMBERED_WORDS:
            self.encoded.clear()
            self.fragments.clear()
        found = []
        for i, part in enumerate(self.specials.split(text or "")):
            if i % 2:
                found.append(self.packed[part])
            elif part:
                found += map(self.encoded.__getitem__, self.words_of(part))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for: their tokens, word ends included, separated by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _sent(spark: SparkSession, vocabulary: str):
    """The content of a vocabulary file, which has a fixed size, sent to the executors once."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def bpe_encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """A struct ``ids, decoded`` for each text; ``vocabulary`` is the path of a vocabulary file.

    ``ids`` holds unsigned 32-bit integers, ``decoded`` the text that they decode to. A null text is empty.
    """
    content = _sent(spark, vocabulary)

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ForcedBoundaryBpe(content.value)
        for texts in batches:
            ids = [bpe.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return encode(text)


def bpe_decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of stored ids, as ``bpe_encode`` returns them; null stays null."""
    content = _sent(spark, vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ForcedBoundaryBpe(content.value)
        for stored in batches:
            yield pd.Series([None if i is None else bpe.decode(i) for i in stored], dtype=object)

    return decode(ids)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, number of tokens, token ids and decoded text of every row."""
    encoded = bpe_encode(docs.sparkSession, F.col(text_col), vocabulary)
    return docs.select(F.col(id_col).alias("doc_id"), encoded.alias("e")).select(
        "doc_id", (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"), "e.ids", "e.decoded"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encoded_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
