"""Parallel reading of delimited text whose quoted cells may hold line breaks.

Spark can split a text file at any line end, but a line may begin inside a
quoted cell. Whether it does follows from all quotes before it. So each split
first tells how it would end if it began inside a cell and if it did not; these
answers, one row per split, are combined in the order of the file. Knowing how
they begin, all splits put their lines together to rows at once. The few rows
that reach over the end of a split are joined afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["file", "block"]

#: How a piece of text lies in its split: a whole row, or the end, begin or middle of one that other splits share.
WHOLE, END, BEGIN, MIDDLE = range(4)


class Quotes:
    """Tells whether a line ends inside a quoted cell; doubled quotes stand for one."""

    def __init__(self, sep: str):
        self.closing = re.compile(r'(?:[^"]|"")*+"')
        self.opening = re.compile(f'(?:^|{re.escape(sep)})"')
        # A line of whole cells without doubled or stray quotes, which leaves no cell open.
        one = f'(?:"[^"]*+"|[^"{re.escape(sep)}]*+)'
        self.plain = re.compile(f"{one}(?:{re.escape(sep)}{one})*+\r?")

    def ends_open(self, line: str, is_open: bool) -> bool:
        if not is_open and self.plain.fullmatch(line):
            return False
        at = 0
        while True:
            if is_open:
                closed = self.closing.match(line, at)
                if not closed:
                    return True
                at = closed.end()
            # A quote inside a cell that does not begin with one is a letter like any other.
            opened = self.opening.search(line, at)
            if not opened:
                return False
            at, is_open = opened.end(), True


def _split_ends(sep: str):
    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quotes, found = Quotes(sep), {}
        for batch in batches:
            for split, lines in batch.groupby(SPLIT, sort=False):
                closed, opened, breaks = found.get(split, (False, True, False))
                for line in lines["quoted"].dropna():
                    # Both mostly agree after the first line, and then stay equal.
                    same = closed == opened
                    closed = quotes.ends_open(line, closed)
                    opened = closed if same else quotes.ends_open(line, opened)
                    breaks = breaks or closed
                found[split] = closed, opened, breaks
        yield pd.DataFrame([(*split, *state) for split, state in found.items()], columns=[*SPLIT, "if_closed", "if_open", "breaks"])

    return ends


def _rows(sep: str):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quotes = Quotes(sep)
        now, is_open, shared, header, lines, out = None, False, False, False, [], []

        def finish() -> None:
            nonlocal shared, header, lines
            kind = (MIDDLE if shared else BEGIN) if is_open else (END if shared else WHOLE)
            if lines and not header:
                out.append((*now, kind, "\n".join(lines)))
            shared, header, lines = False, header and not lines, []

        for batch in batches:
            for split, some in batch.groupby(SPLIT, sort=False):
                if split != now:
                    finish()
                    now, is_open, header = split, bool(some["starts_open"].iloc[0]), split[1] == 0
                    shared = is_open
                for line in some["value"]:
                    if not is_open:
                        finish()
                    lines.append(line)
                    if '"' in line:
                        is_open = quotes.ends_open(line, is_open)
            yield pd.DataFrame(out, columns=[*SPLIT, "kind", "row"])
            out.clear()
        finish()
        yield pd.DataFrame(out, columns=[*SPLIT, "kind", "row"])

    return rows


def split_states(lines: DataFrame, sep: str) -> DataFrame:
    """For each split: whether it starts and ends inside a quoted cell, and whether cells in it hold line breaks."""
    quoted = F.when(F.col("value").contains('"'), F.col("value")).alias("quoted")
    ends = lines.select(*SPLIT, quoted).mapInPandas(
        _split_ends(sep), "file string, block long, if_closed boolean, if_open boolean, breaks boolean"
    )
    upto = Window.partitionBy("file").orderBy("block")
    # A split either fixes the state at its end, or keeps or turns the one before; turns since the last fixed one count.
    turns = F.sum(F.when(F.col("if_closed") & ~F.col("if_open"), 1).otherwise(0)).over(upto) % 2
    ends = ends.withColumn("turns", turns)
    fixed = F.when(F.col("if_closed") == F.col("if_open"), (F.col("if_closed").cast("int") + F.col("turns")) % 2)
    ends = ends.withColumn("ends_open", (F.coalesce(F.last(fixed, ignorenulls=True).over(upto), F.lit(0)) + F.col("turns")) % 2 == 1)
    starts = F.coalesce(F.lag("ends_open").over(upto), F.lit(False))
    return ends.select(*SPLIT, starts.alias("starts_open"), "ends_open", (F.col("breaks") | starts).alias("breaks"))


def text_rows(spark: SparkSession, path: str, sep: str) -> DataFrame | None:
    """The rows of the text files at ``path`` as text, without each file's first; None if every line is a row."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    states = split_states(lines, sep).persist()
    if states.where("breaks").isEmpty():
        states.unpersist()
        return None
    # One short row per split of the files, so a terabyte of text needs less than a megabyte; the order of lines is kept.
    marked = lines.join(F.broadcast(states), SPLIT)
    schema = "file string, block long, kind int, row string"
    needed = [*SPLIT, "value", "starts_open"]
    whole = marked.select(*needed).mapInPandas(_rows(sep), schema).where(F.col("kind") == WHOLE)
    pieces = marked.where("starts_open OR ends_open").select(*needed).mapInPandas(_rows(sep), schema).where(F.col("kind") != WHOLE)
    chain = F.sum(F.when(F.col("kind") == BEGIN, 1).otherwise(0)).over(Window.partitionBy("file").orderBy("block", "kind"))
    joined = pieces.withColumn("chain", chain).groupBy("file", "chain").agg(
        F.array_sort(F.collect_list(F.struct("block", "kind", "row"))).alias("pieces")
    )
    joined = joined.select(F.array_join("pieces.row", "\n").alias("row"))
    rows = whole.select("row").union(joined)
    return rows.select(F.regexp_replace("row", "\r$", "").alias("row")).where("row != ''")
