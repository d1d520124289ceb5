from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from equilens.llm.filter_audit import filter_interactions, later_copies, text_facts
from tests.llm.rows import ODD_TEXTS, table

FILTERS = {"x": {1, 2, 3, 7}, "y": {2, 3, 4}, "z": {3, 9}}
DOCS = [(1, "a", True), (2, "a", False), (3, "a", None), (4, "b", True), (5, "b", True), (7, None, True), (2, "a", True), (None, "b", True)]


def by_hand(docs, filters, orders):
    """Apply every order to every part, one document at a time."""
    rows = {}
    for part in {d[1] for d in docs}:
        mine = [d for d in docs if d[1] == part]
        shares = Counter()
        for order in orders:
            alive = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in alive if d[0] in filters[name]]
                alive = [d for d in alive if d[0] not in filters[name]]
                fail = [d for d in mine if d[0] in filters[name]]
                only = [d for d in fail if sum(d[0] in f for f in filters.values()) == 1]
                shares[name] += len(gone)
                rows[part, tuple(order), step] = [len(alive), len(gone), len(fail) - len(gone), len(only), sum(d[2] is True for d in gone), name]
        for key in [k for k in rows if k[0] == part]:
            rows[key].append(shares[rows[key][5]])
    return rows


@pytest.mark.parametrize("orders", [None, [("y", "x", "z"), ("z", "y", "x")]])
def test_every_order_gives_the_counts_of_applying_it(spark, orders):
    # Column names that the operator uses itself must not disturb it.
    docs = table(spark, [(*d, 0, "extra") for d in DOCS], "doc_id long, part string, good boolean, failed int, n string")
    failing = {name: table(spark, [(i,) for i in [*ids, min(ids), None]], "doc_id long") for name, ids in FILTERS.items()}
    found = filter_interactions(docs, failing, label_cols=["good"], orders=orders).collect()
    expected = by_hand(DOCS, FILTERS, orders or list(permutations(FILTERS)))
    assert len(found) == len(expected)
    for r in found:
        counts = [r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["filter"], r["shapley"]]
        assert counts == expected[r["part"], tuple(r["filter_order"]), r["step"]]


def test_no_documents_and_incomplete_orders(spark):
    docs = table(spark, [], "doc_id long, part string")
    failing = {"x": table(spark, [], "doc_id long")}
    assert filter_interactions(docs, failing).count() == 0
    with pytest.raises(ValueError):
        filter_interactions(docs, failing, orders=[()])


def test_facts_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "a b a\tB  c", "|x| A"]
    facts = text_facts(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    for text, r in zip(texts, facts, strict=True):
        plain = text or ""
        for blank in "\t\n\x0b\x0c\r":
            plain = plain.replace(blank, " ")
        words = [w for w in plain.split(" ") if w]
        assert (r["n_words"], r["n_distinct"], r["n_chars"]) == (len(words), len(set(words)), len(text or ""))
        assert r["n_capitals"] == sum("A" <= c <= "Z" for c in text or "")
        assert r["markup"] == any(c in "#$%&*|" for c in text or "")


def test_copies_are_judged_by_smaller_ids(spark):
    rows = [(3, "a"), (5, "a"), (5, "b"), (5, "a"), (6, None), (7, ""), (None, "a"), (3, "a"), (2, "c")]
    facts = text_facts(table(spark, [(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, row long"))
    assert sorted(r["row"] for r in later_copies(facts, "doc_id", "row").collect()) == [1, 3, 5]
