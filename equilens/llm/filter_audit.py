"""How the filters of a corpus act on each other, for every order of applying them.

Each filter is a relation of the ids that fail it. The documents are split by
one relation after the other: a left-semi join keeps those that fail the
filter, a left-anti join those that pass. After the last split each part
holds the documents with one set of failed filters. What survives a prefix of
any order are the parts that fail none of its filters, so removals,
redundancies and label losses of all orders follow from the parts' counts,
with two joins per filter instead of some for each prefix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import written
from equilens.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_by_failures(docs: DataFrame, failing: Mapping[str, DataFrame], id_col: str) -> DataFrame:
    """``docs`` with the column ``failed``: bit ``i`` is set if the ``i``-th relation of ids holds the row's id.

    A relation may hold an id several times. Rows without an id fail nothing.
    """
    split = docs.withColumn("failed", F.lit(0))
    for i, (name, ids) in enumerate(failing.items()):
        ids = ids.select(id_col)
        fail = split.join(ids, id_col, "left_semi").withColumn("failed", F.col("failed").bitwiseOR(F.lit(1 << i)))
        split = written(fail.unionByName(split.join(ids, id_col, "left_anti")), f"split-{i}")
    return split


def filter_interactions(
    docs: DataFrame,
    failing: Mapping[str, DataFrame],
    id_col: str = "doc_id",
    part_col: str = "part",
    label_cols: Sequence[str] = (),
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """One row per value of ``part_col``, order of the filters and step.

    ``failing`` maps each filter to a frame whose column ``id_col`` lists the
    ids that fail it; ``label_cols`` are boolean columns of ``docs``. All orders
    are returned unless ``orders`` lists some. Columns: ``part, filter_order``
    (array), ``step`` (from 1), ``filter`` (the step's), and numbers of rows:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this filter
    but were removed before), ``unique_fails`` (fail no other filter),
    ``<label>_lost`` (removed here with that label true) and ``shapley``
    (removed by this filter, summed over the orders).

    Rows that share an id share its failures; each counts. A null id fails no
    filter, a null label counts as false, a null part is a part of its own.
    Without documents there are no rows.
    """
    names = list(failing)
    orders = list(permutations(names)) if orders is None else [tuple(o) for o in orders]
    if any(sorted(o) != sorted(names) for o in orders):
        raise ValueError("each order must hold every filter once")
    base = docs.select(
        F.col(id_col), F.col(part_col).alias("part"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(f"label_{i}") for i, c in enumerate(label_cols)],
    )
    labels = [f"label_{i}" for i in range(len(label_cols))]
    cells = split_by_failures(base, failing, id_col).groupBy("part", "failed", *labels).agg(F.count("*").alias("n"))

    def survivors(counted: Column) -> Column:
        """An array whose element ``s`` is the number of counted rows that fail no filter of the set ``s``."""
        sets = range(1 << len(names))
        return F.array(*[
            F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, counted).otherwise(0)) for s in sets
        ])

    totals = cells.groupBy("part").agg(
        survivors(F.col("n")).alias("all"),
        *[survivors(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in labels],
    )
    steps = []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            steps.append((list(order), step, name, before, before | bit, bit))
            before |= bit
    spark = docs.sparkSession
    plan = spark.createDataFrame(steps, "filter_order array<string>, step int, filter string, before int, after int, bit int")
    every = (1 << len(names)) - 1

    def removed(counts: str) -> Column:
        return F.get(counts, F.col("before")) - F.get(counts, F.col("after"))

    # The steps are as many as the orders allow, whatever the number of documents.
    rows = totals.join(F.broadcast(plan), F.size("all") > F.col("before")).select(
        "part", "filter_order", "step", "filter",
        F.get("all", F.col("after")).alias("kept"),
        removed("all").alias("removed"),
        (F.get("all", F.lit(0)) - F.get("all", F.col("bit")) - removed("all")).alias("redundant"),
        (F.get("all", F.lit(every) - F.col("bit")) - F.get("all", F.lit(every))).alias("unique_fails"),
        *[removed(c).alias(f"{name}_lost") for c, name in zip(labels, label_cols, strict=True)],
    )
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    shares = shares.select(F.col("part").alias("of_part"), F.col("filter").alias("of_filter"), "shapley")
    same = F.col("part").eqNullSafe(F.col("of_part")) & (F.col("filter") == F.col("of_filter"))
    return rows.join(shares, same).drop("of_part", "of_filter")


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with what the filters ask of it: word, letter and character counts and a digest.

    A null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.withColumn("_words", F.array_remove(F.split(text, BLANKS), ""))
        .withColumns({
            "n_words": F.size("_words"),
            "n_distinct": F.size(F.array_distinct("_words")),
            "n_chars": F.length(text),
            "n_capitals": F.length(text) - F.length(F.translate(text, CAPITALS, "")),
            "markup": text.rlike(MARKUP),
            "digest": F.unhex(F.sha2(text, 256)),
        })
        .drop("_words", text_col)
    )


def later_copies(facts: DataFrame, id_col: str, key_col: str, digest_col: str = "digest") -> DataFrame:
    """Values of ``key_col`` of the rows whose text also occurs under a smaller id.

    The smallest id of each text is found by a partial aggregation; all rows
    not among those are copies, so a text with very many copies is never
    gathered. Rows without an id are no copies.
    """
    firsts = facts.groupBy(digest_col).agg(F.min(id_col).alias(id_col))
    return facts.where(F.col(id_col).isNotNull()).join(firsts, [id_col, digest_col], "left_anti").select(key_col)


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of five text filters on all documents, for each language and order.

    A: few words; B: few different words; C: many capitals; D: markup
    characters; E: copy of an earlier document. ``labels`` tells which
    documents are good and which toxic.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # Rows get a number of their own, so repeated and missing ids are counted right.
    facts = text_facts(docs).withColumn("row", F.monotonically_increasing_id())
    facts = written(facts.join(labels, "doc_id", "left"), "text-facts")
    conditions = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MOST_CAPITALS_PERCENT * F.col("n_chars"),
        "D": F.col("markup"),
    }
    failing = {name: written(facts.where(c).select("row"), f"failing-{name}") for name, c in conditions.items()}
    failing["E"] = written(later_copies(facts, "doc_id", "row"), "failing-E")
    found = filter_interactions(facts, failing, "row", "part", ["good", "toxic"])
    return found.withColumn("filter_order", F.array_join("filter_order", "")).drop("filter")
