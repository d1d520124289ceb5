"""Physical plans: filters reach the scan, no Cartesian product, no Python outside user functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equilens.operators.quality import continuity_report, split_duplicates
from equilens.operators.quantiles import quantiles_by_group
from equilens.plans import evaluation, explore, extracts, forecast, fundamentals, merged, portfolios, securities


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_share_code_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(securities.consolidate_share_classes(securities.panel_input_rows(securities.typed_security_months(spark, small_dir))))
    assert "PushedFilters: [In(shrcd, [10,11])]" in plan


def exchanges_over_partial_aggregates(plan: str) -> list[bool]:
    """For each hash exchange in the plan: is its input already partially aggregated?"""
    lines = plan.splitlines()
    aggregates = ("+- HashAggregate", "+- SortAggregate", "+- ObjectHashAggregate")
    return [
        lines[i + 1].strip().startswith(aggregates)
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning" in line
    ]


@pytest.mark.parametrize("consolidate", [securities.consolidate_share_classes, securities.consolidate_cap_weighted])
def test_consolidation_shuffles_only_combined_rows(spark, small_dir, consolidate):
    # Copies of a row and the classes of a company-month are combined map-side, so a
    # company-month holding a large share of the rows never reaches one task as raw rows.
    rows = securities.panel_input_rows(securities.typed_security_months(spark, small_dir))
    shapes = exchanges_over_partial_aggregates(plan_text(consolidate(rows)))
    assert shapes and all(shapes)


@pytest.mark.parametrize(
    "job",
    [
        merged.merged_panel,
        forecast.factor_history,
        portfolios.strategy_returns,
        portfolios.size_distribution,
        explore.company_history,
        evaluation.forecast_correlations,
    ],
)
def test_no_cartesian_product_or_python_udf(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_duplicate_reports_use_no_window_over_raw_rows(spark, small_dir):
    # Counting a key's rows with a window would put every row of a hot key in one task.
    typed = fundamentals.typed_account_quarters(spark, small_dir)
    plans = [plan_text(fundamentals.fundamentals_column_differences(spark, small_dir))]
    plans += [plan_text(part) for part in split_duplicates(typed, fundamentals.KEY)]
    for plan in plans:
        assert "Window [" not in plan and "Window(" not in plan


def test_stages_by_company_are_read_without_a_shuffle(spark, small_dir):
    panel = securities.security_panel_stage(spark, small_dir)
    features = securities.security_features_stage(spark, small_dir)
    accounts = fundamentals.fundamentals_features_stage(spark, small_dir)
    readers = {
        "features": securities.add_security_features(panel),
        "gaps": continuity_report(panel, "company_id", "month_end", 1),
        "merge": merged.merge_panels(features, accounts),
        "momentum": portfolios.add_momentum(features),
        "loadings": forecast.trailing_loadings(forecast.forecasting_sample_stage(spark, small_dir)),
    }
    assert [name for name, df in readers.items() if "Exchange" in plan_text(df)] == []


def test_merge_sorts_once_and_without_the_columns_of_the_other_side(spark, small_dir):
    # Sorting full rows of both panels spills to disk as soon as they outgrow the memory.
    features = securities.security_features_stage(spark, small_dir)
    accounts = fundamentals.fundamentals_features_stage(spark, small_dir)
    rows = merged.merge_panels(features, accounts).sortWithinPartitions(*merged.KEY)
    lines = plan_text(rows).splitlines()
    sorts = [i for i, line in enumerate(lines) if "Sort [" in line]
    assert len(sorts) == 1
    union = next(line for line in lines[sorts[0] :] if "Project [" in line)
    assert "struct(" in union and "null AS _accounts" in union


def test_training_factors_shuffle_only_sums_of_the_windows(spark, small_dir):
    # Months of a window are listed after the shuffle by company and added up before the next one.
    sample = forecast.forecasting_sample_stage(spark, small_dir)
    universe = forecast.largest_universe(sample, forecast.target_months(sample))
    series = sample.select("month_end", "next_return").limit(1)
    lines = plan_text(forecast.training_month_factors(sample, universe, series)).splitlines()
    listed = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    shuffle = max(i for i, line in enumerate(lines[:listed]) if "Exchange hashpartitioning(target_month" in line)
    assert "Aggregate" in lines[shuffle + 1] and "partial_regr" in lines[shuffle + 1]


def test_equal_values_are_added_up_before_quantiles_are_shuffled(spark):
    # Otherwise a month in which most companies share one value would be sorted by one task.
    rows = spark.range(100).select(F.expr("id % 2").alias("g"), F.expr("id % 5").alias("v"))
    lines = plan_text(quantiles_by_group(rows, ["g"], "v", {"one": F.lit(1.0)}, [("c", "one", 0.5)])).splitlines()
    sources = [i for i, line in enumerate(lines) if "Range (" in line]
    first_shuffles = [max(i for i, line in enumerate(lines[:s]) if "Exchange hashpartitioning" in line) for s in sources]
    assert first_shuffles and all("HashAggregate(keys=[g#" in lines[i + 1] and ", _v#" in lines[i + 1] for i in first_shuffles)


def test_loadings_of_all_targets_expand_no_windows(spark):
    # Expanded, each target would shuffle up to 61 rows for each of its companies.
    month = F.expr("last_day(add_months(DATE '1980-01-31', CAST(id AS INT)))")
    sample = spark.range(9).select(F.lit(1).alias("company_id"), month.alias("month_end"), F.rand().alias("ma_gap"), F.rand().alias("next_return"))
    plan = plan_text(forecast.universe_loadings(sample, sample.select("company_id", F.col("month_end").alias("target_month"))))
    assert "Generate" not in plan and "Join" not in plan and plan.count("Exchange") == 1


def test_competing_records_are_shuffled_with_each_value_once(spark, small_dir):
    kept = fundamentals.most_complete_records(fundamentals.typed_account_quarters(spark, small_dir))
    shuffled = plan_text(kept).split("Exchange hashpartitioning")[1]
    assert "partial_min(record_order" in shuffled and "min_by" not in shuffled


def test_bad_cells_are_found_by_compiled_code(spark):
    # Spark interprets the arguments of array functions that take a function.
    text = spark.createDataFrame([("1", "x")], "permno string, prc string")
    cells = extracts.untyped_cells(text, extracts.SECURITY_CELLS, ["permno"])
    assert "lambdafunction" not in plan_text(cells)
    assert [tuple(r) for r in cells.collect()] == [("1", "prc", "x")]
