"""SimHash fingerprints, near pairs and groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from equilens.llm.common import connected_components
from equilens.llm.near_duplicates import near_duplicate_groups, near_pairs, without_near_duplicates
from tests.llm.rows import ODD_TEXTS, sentence, table


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = sentence(rng, rng.choice([3, 40, 300])).split()
        for _ in range(rng.choice([1, 1, 4])):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += texts[10:14]
    rows = list(enumerate(texts, 100))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    roots = plain_roots(prints, linked)
    found = near_duplicate_groups(table(spark, rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", roots[i]) for i, p in prints.items()
    }
    assert len(found) == len(rows)


def test_near_pairs_finds_every_pair_once(spark):
    rng = random.Random(2)
    values = {0, -1, 1 << 62}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(6):
            near = value
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                near ^= 1 << bit
            values.add(near - (1 << 64) if near >> 63 else near)
    expected = sorted((a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    assert sorted(map(tuple, near_pairs(frame, "fp").collect())) == expected


def test_cells_of_near_pairs_are_never_broadcast(spark):
    # Each fingerprint has 70 cells, so few fingerprints can still be too many cells for one machine.
    prints = spark.range(100).select(F.xxhash64("id").alias("fp"))
    assert "Broadcast" not in near_pairs(prints, "fp")._jdf.queryExecution().executedPlan().toString()


def test_groups_and_components_are_found_without_any_broadcast(spark):
    # A broadcast table is held in the driver's memory; with this limit, Spark refuses every one.
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), F.col("id") % 20).alias("text"))
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        roots = connected_components(chain, "a", "b").collect()
        groups = near_duplicate_groups(docs).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(41)]
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(n, n % 20) for n in range(60)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    nodes = {n for a, b in links if a is not None and a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, found)) == plain_roots(nodes, [x for x in links if None not in x])
    assert len(found) == len(nodes)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "one two three four five", "x"), (3, "ONE two three four five", "y"), (9, "another text stands alone", "z"), (None, "no id", "n")]
    docs = table(spark, rows, "doc_id long, text string, component_id string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 9, None}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_with_shared_or_missing_ids_are_told_apart(spark):
    one, other = "one two three four five", "another text stands alone here"
    rows = [(3, one), (5, one), (5, other), (None, "only this one has no id"), (None, one), (7, None), (7, None), (None, "only this one has no id")]
    kept = without_near_duplicates(table(spark, rows)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, one), (5, other), (None, "only this one has no id"), (7, None)]))
