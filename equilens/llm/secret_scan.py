"""Secrets in texts, told from examples by how many owners share them.

Candidates are found by pattern with their offsets. Their values are counted
over the whole collection by distinct repository and owner: a value that many
owners hold is a copied example, one that a single owner holds looks live.
Live values are then found wherever else they stand, with or without a label.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import named, settled, sums_before, written
from equilens.sources.tables import read_table

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
#: Runs that could hold a live value without a label.
BARE = r"[A-Za-z0-9+/_.=-]{12,}"
#: Characters of a run that may belong to a value or set it apart from what stands beside it.
SEPARATOR = r"[+/_.=-]"
#: Letters and digits that a part of a run needs at least, separators between them included.
LEAST_PART = 12
#: Kinds of spans in the order in which they are listed.
KINDS = ["assign", "access", "hex", "reuse"]
REDACTED = "[secret]"
#: A value that this many owners hold is a copied example.
SHARED_OWNERS = 3


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: an array of ``start, end, found`` (code points, end exclusive).

    The text is split at the matches; the lengths of pieces and matches add up to the offsets.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda piece, found: F.struct(F.length(piece).alias("gap"), F.length(found).alias("size"), found.alias("found")),
    )

    def place(step: Column, before: Column) -> Column:
        start = before + step["gap"]
        return F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["found"].alias("found"))

    def placed(steps: Column) -> Column:
        return F.zip_with(steps, sums_before(F.transform(steps, lambda s: s["gap"] + s["size"])), place)

    # What follows the last match has no match of its own.
    return named(F.filter(steps, lambda s: s["found"].isNotNull()), placed)


def _spans(found: Column, kind: str, value, keep) -> Column:
    """Matches that ``keep``, as structs ``start, kind, end, value`` with the kind's number."""
    number = F.lit(KINDS.index(kind))
    return F.transform(
        F.filter(found, lambda m: keep(value(m["found"]))),
        lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end"), value(m["found"]).alias("value")),
    )


def _whole(match: Column) -> Column:
    return match


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """Labelled spans (``base``) and bare ones of every row, kept so that each text is searched once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        matches(text, ASSIGN).alias("assign"),
        matches(text, ACCESS).alias("access"),
        matches(text, HEX).alias("hex"),
        matches(text, BARE).alias("bare"),
    )
    base = F.concat(
        _spans(F.col("assign"), "assign", lambda m: F.regexp_extract(m, ASSIGN, 2), lambda v: F.length(v) >= 12),
        _spans(F.col("access"), "access", _whole, lambda v: F.length(v) >= 18),
        _spans(F.col("hex"), "hex", _whole, lambda v: F.length(v) >= 16),
    )
    return settled(
        found.select("doc_id", "owner", "repository", F.array_sort(base).alias("base"), _spans(F.col("bare"), "reuse", _whole, lambda v: F.length(v) >= 12).alias("bare"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def ownership(rows: DataFrame) -> DataFrame:
    """For each hash of a labelled value: in how many repositories and with how many owners it occurs.

    ``core`` is the hash of the value without separators at its ends, ``sizes`` the lengths of both.
    """
    core = F.regexp_replace("span.value", f"^{SEPARATOR}+|{SEPARATOR}+$", "")
    held = rows.select("owner", "repository", F.explode("base").alias("span")).select(
        F.sha2("span.value", 256).alias("hash"),
        F.when(F.length(core) >= LEAST_PART, F.sha2(core, 256)).alias("core"),
        F.array(F.length("span.value"), F.length(core)).alias("sizes"),
        "owner",
        "repository",
    )
    value = ["hash", "core", "sizes"]
    return (
        held.groupBy(*value, "owner", "repository").agg(F.count("*").alias("n"))
        .groupBy(*value, "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
        .groupBy(*value).agg(F.sum("n").alias("occurrences"), F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def parts(run: Column, sizes: list[int]) -> Column:
    """The run itself and every part of it between separators, if its length is one of ``sizes``: spans like ``run``."""
    lengths = F.transform(F.split(run["value"], SEPARATOR, -1), F.length)
    edges = named(lengths, lambda sizes: F.zip_with(
        sums_before(F.transform(sizes, lambda n: n + 1)), sizes, lambda at, n: F.struct(at.alias("start"), (at + n).alias("end"))
    ))
    known = F.array(*map(F.lit, sizes)).cast("array<int>")

    def span(start: Column, end: Column) -> Column:
        value = run["value"].substr(start + 1, end - start)
        return F.struct((run["start"] + start).alias("start"), run["kind"].alias("kind"), (run["start"] + end).alias("end"), value.alias("value"))

    def from_piece(pieces: Column, first: Column, i: Column) -> Column:
        # Each piece adds a character at least, so no later one can end within the longest size.
        near = F.slice(pieces, i + 1, F.lit(max(sizes, default=0) + 1))
        fits = F.filter(near, lambda p: (p["end"] - first["start"] >= LEAST_PART) & F.array_contains(known, p["end"] - first["start"]))
        return F.transform(fits, lambda last: span(first["start"], last["end"]))

    inner = named(edges, lambda pieces: F.flatten(F.transform(pieces, lambda first, i: from_piece(pieces, first, i))))
    whole = F.filter(F.array(span(F.lit(0), F.length(run["value"]))), lambda s: F.array_contains(known, s["end"] - s["start"]))
    return F.array_distinct(F.concat(whole, inner))


def secret_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    shared_owners: int = SHARED_OWNERS,
) -> DataFrame:
    """``doc_id`` and ``spans`` (structs ``start, kind, end, value, live``) of every row, in order.

    Spans with a label or a known form are always returned; ``live`` is true
    unless ``shared_owners`` owners or more hold the value. Bare occurrences
    of live values are added as kind ``reuse``, also inside paths, assignments
    and sentences, where a separator or another character sets them apart. A null text is empty; a null
    owner or repository counts as one of its own. Repeated rows are returned as often as they occur.
    """
    rows = candidates(docs, id_col, text_col, owner_col, repository_col)
    held = settled(ownership(rows))
    live = F.col("owners") < shared_owners
    sizes = [r[0] for r in held.where(live).select(F.explode("sizes")).distinct().collect()]
    labelled = rows.select("row", F.explode("base").alias("span")).withColumn("hash", F.sha2("span.value", 256))
    labelled = labelled.join(held.select("hash", live.alias("live")), "hash").select("row", F.struct("span.*", "live").alias("span"))
    # A copied example stays one where a sentence or path has added a separator to it.
    cores = held.where(live & F.col("core").isNotNull()).select(F.col("core").alias("hash"))
    wanted = held.where(live).select("hash").union(cores.join(held.where(~live), "hash", "left_anti")).distinct()
    found = F.flatten(F.transform("bare", lambda run: parts(run, sizes)))
    apart = F.filter(found, lambda b: ~F.exists("base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    bare = rows.select("row", F.explode(apart).alias("span")).withColumn("hash", F.sha2("span.value", 256))
    reused = bare.join(wanted, "hash").select("row", F.struct("span.*", F.lit(True).alias("live")).alias("span"))
    kept = labelled.union(reused)
    by_row = kept.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    nothing = F.array().cast("array<struct<start: int, kind: int, end: int, value: string, live: boolean>>")
    return rows.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """``docs`` with every live secret replaced by a placeholder; copied examples stay.

    Overlapping spans are replaced together. Rows are told apart by a number
    of their own, so ids may be missing or repeated.
    """
    numbered = written(docs.withColumn("_secret_row", F.monotonically_increasing_id()), "numbered")
    spans = secret_spans(numbered, "_secret_row", text_col, owner_col, id_col)
    live = spans.withColumn("spans", F.filter("spans", lambda s: s["live"])).where(F.size("spans") > 0)
    live = live.select(F.col("doc_id").alias("_secret_doc"), F.col("spans").alias("_secret_spans"))

    text = F.col(text_col)

    def cut(acc: Column, span: Column) -> Column:
        apart = span["start"] >= acc["at"]
        out = F.when(apart, F.concat(acc["out"], text.substr(acc["at"] + 1, span["start"] - acc["at"]), F.lit(REDACTED)))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.otherwise(acc["out"]).alias("out"))

    clean = F.aggregate(
        "_secret_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        cut,
        lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))),
    )
    joined = numbered.join(live, F.col("_secret_row") == F.col("_secret_doc"), "left")
    return joined.withColumn(text_col, F.coalesce(clean, text)).select(docs.columns)


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: numbers by kind, digest of the labelled spans, all spans, and how many look live."""
    spans = secret_spans(read_table(spark, data_dir, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return spans.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < KINDS.index("reuse"))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
