"""Text extracts: quoted cells read back unchanged, and cells that are no numbers are reported."""

from __future__ import annotations

from equilens.plans import extracts
from equilens.sources.tables import read_delimited


def test_dirty_cells_become_null_and_are_reported(spark, tmp_path):
    # Invented rows, with cells that a careless number parser accepts.
    (tmp_path / "months.txt").write_text(
        'permno\tcomnam\tbid\tvol\texchcd\n'
        '1\t"A\tB ""Co""\nInc "\t1d\t12\t1.0\n'
        '2\tNA\t0x1p3\t1.5\t\n'
        '3\t\t-2.5e1\t""\tn/a\n'
    )
    text = read_delimited(spark, str(tmp_path / "months.txt"))
    typed = extracts.typed_cells(text, extracts.SECURITY_CELLS)
    assert [tuple(r) for r in typed.orderBy("permno").collect()] == [
        (1, 'A\tB "Co"\nInc ', None, 12, 1), (2, "NA", None, None, None), (3, None, -25.0, None, None)
    ]
    bad = extracts.untyped_cells(text, extracts.SECURITY_CELLS, ["permno"]).collect()
    assert {tuple(r) for r in bad} == {("1", "bid", "1d"), ("2", "bid", "0x1p3"), ("2", "vol", "1.5"), ("3", "exchcd", "n/a")}
