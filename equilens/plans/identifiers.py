"""Dated names, tickers and exchanges of companies, so that outside data keyed by ticker and date finds the right one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.operators.windows import entity_window, forward_fill
from equilens.plans import securities

IDENTIFIERS = ["company_name", "ticker", "exchange_code"]


def identifier_spells(panel: DataFrame) -> DataFrame:
    """Runs of a company's rows with the same last known name, ticker and exchange, with their first and last month.

    Missing months do not end a run; going back to earlier values starts a new one.
    """
    w = entity_window("company_id", "month_end")
    filled = forward_fill(panel.select(*securities.KEY, *IDENTIFIERS), "company_id", "month_end", IDENTIFIERS)
    same = F.lit(True)
    for c in IDENTIFIERS:
        same &= F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = (F.row_number().over(w) == 1) | ~same
    runs = filled.withColumn("changed", changed.cast("long")).withColumn("run", F.sum("changed").over(w))
    return runs.groupBy("company_id", "run", *IDENTIFIERS).agg(
        F.min("month_end").alias("valid_from"), F.max("month_end").alias("valid_to"), F.count("*").alias("months")
    ).drop("run")


def add_sharing_companies(spells: DataFrame) -> DataFrame:
    """``sharing_companies``: other companies with a spell of the same ticker whose dates overlap this one's.

    A company does not overlap a spell if it first had the ticker later, last had
    it earlier, or had it before and after but not meanwhile. These three are
    counted per ticker and month, so a ticker with very many spells is never
    joined to itself.
    """
    known = spells.where(F.col("ticker").isNotNull())
    w = Window.partitionBy("company_id", "ticker").orderBy("valid_from")
    ordered = known.select(
        "ticker", "valid_from", "valid_to", F.lag("valid_to").over(w).alias("before"), F.lead("valid_from").over(w).alias("after")
    )
    events = ordered.select("ticker", F.inline(F.array(
        F.struct(F.col("valid_from").alias("month"), F.col("before").isNull().cast("long").alias("starts"), F.lit(0).cast("long").alias("ends")),
        F.struct(F.col("valid_to").alias("month"), F.lit(0).cast("long").alias("starts"), F.col("after").isNull().cast("long").alias("ends")),
    )))
    months = events.groupBy("ticker", "month").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    upto = Window.partitionBy("ticker").orderBy("month")
    counted = months.select(
        "ticker", "month", F.sum("starts").over(upto).alias("started"), (F.sum("ends").over(upto) - F.col("ends")).alias("ended")
    )
    # One entry per month in which a company was without the ticker, with the month it came back.
    pauses = ordered.where("before < last_day(add_months(valid_from, -1))").select(
        "ticker",
        F.col("valid_from").alias("back"),
        F.explode(F.expr("sequence(1, CAST(months_between(valid_from, before) AS INT) - 1)")).alias("k"),
    ).select("ticker", "back", F.last_day(F.add_months("back", -F.col("k"))).alias("valid_from"))
    pauses = pauses.groupBy("ticker", "valid_from", "back").agg(F.count("*").alias("n"))
    pauses = pauses.groupBy("ticker", "valid_from").agg(F.collect_list(F.struct("back", "n")).alias("pauses"))
    paused = F.aggregate(
        "pauses", F.lit(0).cast("long"), lambda s, p: s + F.when(p["back"] > F.col("valid_to"), p["n"]).otherwise(F.lit(0))
    )
    sharing = F.col("started") - F.col("ended") - F.coalesce(paused, F.lit(0)) - 1
    return (
        spells.join(counted.select("ticker", F.col("month").alias("valid_to"), "started"), ["ticker", "valid_to"], "left")
        .join(counted.select("ticker", F.col("month").alias("valid_from"), "ended"), ["ticker", "valid_from"], "left")
        .join(pauses, ["ticker", "valid_from"], "left")
        .select(
            "company_id", "valid_from", "valid_to", *IDENTIFIERS, "months",
            F.coalesce(sharing, F.lit(0)).cast("long").alias("sharing_companies"),
        )
    )


def identifier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company and spell of equal name, ticker and exchange."""
    return add_sharing_companies(identifier_spells(securities.security_panel_stage(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

IDENTIFIER_HISTORY_SQL = f"""
WITH filled AS (
  SELECT company_id, month_end, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in IDENTIFIERS)}
  FROM ({securities.SECURITY_PANEL_SQL}) WINDOW w AS (PARTITION BY company_id ORDER BY month_end)
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in IDENTIFIERS)} AS changed
  FROM filled WINDOW w AS (PARTITION BY company_id ORDER BY month_end)
),
runs AS (SELECT *, sum(CAST(changed AS BIGINT)) OVER (PARTITION BY company_id ORDER BY month_end) AS run FROM marked),
spells AS (
  SELECT company_id, min(month_end) AS valid_from, max(month_end) AS valid_to, {", ".join(f"any_value({c}) AS {c}" for c in IDENTIFIERS)},
    count(*) AS months
  FROM runs GROUP BY company_id, run
)
SELECT s.*, (SELECT count(DISTINCT o.company_id) FROM spells o WHERE o.ticker = s.ticker AND o.company_id <> s.company_id
  AND o.valid_from <= s.valid_to AND o.valid_to >= s.valid_from) AS sharing_companies
FROM spells s
"""
