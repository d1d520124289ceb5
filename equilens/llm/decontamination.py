"""Benchmark decontamination: find test questions and answers inside documents.

The benchmark's texts are cut into windows of consecutive words. One
Aho-Corasick automaton over all windows reads each normalised document once;
hits are mapped back to word numbers and to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.sources.tables import read_table

WINDOW_WORDS = 10
#: Characters of benchmark text that one automaton holds; a larger benchmark is read in several blocks.
BLOCK_CHARS = 16_000_000

#: Words are runs of ASCII digits and letters and of all other non-ASCII characters.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BLANKS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

HITS = (
    "n_words long, items array<string>, "
    "spans array<struct<first_word: long, last_word: long, start: long, end: long>>"
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, as UTF-8."""
    return (text or "").encode().lower().translate(_BLANKS).split()


def window_patterns(items: list[tuple[str, str | None]], size: int = WINDOW_WORDS) -> dict[str, set[str]]:
    """Item ids by window; an item with fewer words than ``size`` is one window, an item without words none."""
    windows: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[(b" " + b" ".join(words[i : i + size]) + b" ").decode("latin-1")].add(item)
    return windows


class WindowScanner:
    """Finds windows in texts with one automaton."""

    def __init__(self, windows: dict[str, set[str]]):
        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            self.automaton.add_word(window, (len(window), window.count(" ") - 1, items))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[str], list[dict]]:
        """Number of words, sorted items found, and the merged spans of hit words."""
        words = words_of(text)
        if not words or not len(self.automaton):
            return len(words), [], []
        line = b" " + b" ".join(words) + b" "
        found = list(self.automaton.iter(line.decode("latin-1")))
        if not found:
            return len(words), [], []
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        first = np.searchsorted(blanks, np.array([end - length + 1 for end, (length, _, _) in found]))
        edges = np.zeros(len(words) + 2, np.int64)
        np.add.at(edges, first + 1, 1)
        np.add.at(edges, first + 1 + np.array([n for _, (_, n, _) in found]), -1)
        steps = np.diff((np.cumsum(edges) > 0).astype(np.int8))
        places = [m.span() for m in WORD.finditer(text)]
        spans = [
            {"first_word": int(a), "last_word": int(b) - 1, "start": places[a][0], "end": places[b - 1][1]}
            for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1), strict=True)
        ]
        return len(words), sorted(set().union(*(items for _, (_, _, items) in found))), spans


def _block_hits(spark: SparkSession, items: list[tuple[str, str | None]], size: int):
    windows = spark.sparkContext.broadcast(dict(window_patterns(items, size)))

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = WindowScanner(windows.value)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "items", "spans"])

    return hits


def benchmark_hits(text: Column, benchmark: DataFrame, size: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> Column:
    """A struct for each text: ``n_words, n_hit, items, spans``.

    ``benchmark`` has columns ``item_id`` and ``text``. Its text is measured
    before it is sent to the executors, in blocks of about ``block_chars``
    characters with one automaton each; a test set of usual size is one block.
    ``spans`` give word numbers and offsets in the original text (end
    exclusive); spans of different blocks may overlap, and ``n_hit`` counts
    each word once. Null texts have no words. Items without id or words match nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        parts.append(_block_hits(spark, [tuple(r) for r in rows], size)(text))
    found = F.struct(
        parts[0]["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts])))).alias("items"),
        F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts]))).alias("spans"),
    )
    covered = F.aggregate(
        found["spans"],
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(acc["upto"], s["first_word"] - 1))).alias("n"),
            F.greatest(acc["upto"], s["last_word"]).alias("upto"),
        ),
    )["n"]
    return F.struct(found["n_words"].alias("n_words"), covered.alias("n_hit"), found["items"].alias("items"), found["spans"].alias("spans"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in which any benchmark window occurs."""
    return docs.where(benchmark_hits(F.col(text_col), benchmark)["n_hit"] == 0)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found, over all documents."""
    docs = read_table(spark, data_dir, "documents")
    hits = benchmark_hits(docs["text"], read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", hits.alias("hits")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )
