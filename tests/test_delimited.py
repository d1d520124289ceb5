"""Text extracts read in many splits equal those read file by file."""

from __future__ import annotations

import random
import re

import pytest

from equilens.sources.delimited import Quotes
from equilens.sources.tables import read_delimited

PIECES = ["a", "bc", " ", "long words ", "é", "1.5", "tab\t", "new\nline", "\n\n", 'quo""te', '""', "line\r\nfeed"]


def cell(rng: random.Random, breaks: bool) -> str:
    """A made-up cell, quoted if it must be; an unquoted one may hold a quote that opens nothing."""
    text = "".join(rng.choices(PIECES if breaks else PIECES[:7], k=rng.randint(0, 4)))
    if any(c in text for c in '\t\n"') or rng.random() < 0.2:
        return f'"{text}"'
    return f'{text}5" pipe' if text and rng.random() < 0.1 else text


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("breaks", [True, False])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_splits_equal_whole_files(spark, tmp_path, small_splits, breaks, end):
    rng = random.Random(5)
    for n in range(3):
        lines = ['id\t"na""me"\tlast cell', *("\t".join([f"{n}-{i}", *(cell(rng, breaks) for _ in range(2))]) for i in range(150))]
        if breaks:
            lines.append(f'{n}-long\t"{"many lines" + chr(10) * 400}"\tend')
        (tmp_path / f"part{n}.txt").write_text(end.join([*lines, ""]), newline="")
    found = read_delimited(spark, str(tmp_path))
    whole = spark.read.csv(
        str(tmp_path), sep="\t", header=True, multiLine=True, quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    assert found.columns == whole.columns
    rows = {r[0]: tuple(c or None for c in r) for r in whole.collect()}
    # Read whole, a file whose lines end in two characters loses the first of them inside cells too.
    assert {r[0]: tuple(c and c.replace("\r\n", end[-1] if len(end) > 1 else "\r\n") for c in r) for r in found.collect()} == rows
    assert found.count() == len(rows) == 450 + 3 * breaks
    assert found.rdd.getNumPartitions() > 20


def test_lines_end_inside_a_cell_or_not():
    quotes = Quotes("\t")
    cases = {'a\tb': False, 'a\t"b': True, '"a""': True, '"a"\t"b"': False, '5" pipe\tx': False, '"a\t': True, '"a"\t"': True, "": False}
    assert {line: quotes.ends_open(line, False) for line in cases} == cases
    cases = {"": True, 'b"': False, 'b""': True, 'b"\t"c': True, 'b"\tc"d': False, 'b"""': False}
    assert {line: quotes.ends_open(line, True) for line in cases} == cases


def test_empty_file(spark, tmp_path):
    (tmp_path / "t.txt").write_text("a\tb\n")
    assert read_delimited(spark, str(tmp_path)).columns == ["a", "b"]
    assert read_delimited(spark, str(tmp_path)).count() == 0


def test_plain_lines_leave_no_cell_open():
    # Most lines are plain and need one match instead of two for each cell.
    quotes, slow = Quotes("\t"), Quotes("\t")
    slow.plain = re.compile("(?!)")
    assert quotes.plain.fullmatch('"a"\tb\t""\t"c d"') and not quotes.plain.fullmatch('"a"\t"b')
    rng = random.Random(7)
    for _ in range(500):
        for line in "\t".join(cell(rng, True) for _ in range(3)).split("\n"):
            assert quotes.ends_open(line, False) == slow.ends_open(line, False)
