"""The Spark jobs against their reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from equilens.plans import fundamentals as fund
from equilens.plans import earnings, evaluation, explore, factors, forecast, identifiers, market, merged, portfolios, returns
from equilens.plans import risk, samples, trading, value
from equilens.plans import securities as sec
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    ("typed_security_months", sec.typed_security_months, sec.TYPED_SECURITY_MONTHS_SQL,
     ["security_id", "company_id", "month_end", "ret", "price", "shares", "volume"]),
    ("security_panel", sec.security_panel, sec.SECURITY_PANEL_SQL, ["company_id", "month_end"]),
    ("security_features", sec.security_features, sec.SECURITY_FEATURES_SQL, ["company_id", "month_end"]),
    ("duplicate_security_keys", sec.duplicate_security_keys, sec.DUPLICATE_SECURITY_KEYS_SQL, ["company_id", "month_end"]),
    ("security_continuity_report", sec.security_continuity_report, sec.SECURITY_CONTINUITY_REPORT_SQL, ["company_id"]),
    ("share_class_split", sec.share_class_split, sec.SHARE_CLASS_SPLIT_SQL,
     ["company_id", "month_end", "security_id", "share_class", "market_cap", "ret"]),
    ("market_return_check", returns.market_return_check, returns.MARKET_RETURN_CHECK_SQL, ["month_end"]),
    ("market_beta_panel", risk.market_beta_panel, risk.MARKET_BETA_PANEL_SQL, ["company_id", "month_end"]),
    ("ticker_first_values", explore.ticker_first_values, explore.TICKER_FIRST_VALUES_SQL, ["request_id", "company_id"]),
    ("typed_account_quarters", fund.typed_account_quarters, fund.TYPED_ACCOUNT_QUARTERS_SQL,
     ["company_id", "month_end", "filer_id", "security_id", "fiscal_year", "fiscal_quarter", "assets", "sales", "cash"]),
    ("fundamentals_duplicate_keys", fund.fundamentals_duplicate_keys, fund.FUNDAMENTALS_DUPLICATE_KEYS_SQL,
     ["company_id", "month_end"]),
    ("fundamentals_panel", fund.fundamentals_panel, fund.FUNDAMENTALS_PANEL_SQL, ["company_id", "month_end"]),
    ("share_class_consolidation_capweighted", sec.share_class_consolidation_capweighted,
     sec.SHARE_CLASS_CONSOLIDATION_CAPWEIGHTED_SQL, ["company_id", "month_end"]),
    ("security_coercion_failures", sec.security_coercion_failures, sec.SECURITY_COERCION_FAILURES_SQL,
     ["permno", "datadate", "source_column", "bad_value"]),
    ("largest_companies_on_date", explore.largest_companies_on_date,
     sec.LARGEST_COMPANIES_ON_DATE_SQL, ["company_id"]),
    ("company_first_last_values", explore.company_first_last_values,
     sec.COMPANY_FIRST_LAST_VALUES_SQL, ["company_id"]),
    ("fundamentals_features", fund.fundamentals_features, fund.FUNDAMENTALS_FEATURES_SQL, ["company_id", "month_end"]),
    ("fundamentals_continuity_report", fund.fundamentals_continuity_report, fund.FUNDAMENTALS_CONTINUITY_REPORT_SQL,
     ["company_id"]),
    ("ytd_to_quarterly_by_filer", fund.ytd_to_quarterly_by_filer, fund.YTD_TO_QUARTERLY_BY_FILER_SQL,
     ["company_id", "month_end"]),
    ("merged_panel", merged.merged_panel, merged.MERGED_PANEL_SQL, ["company_id", "month_end"]),
    ("stage_size_report", merged.stage_size_report, merged.STAGE_SIZE_REPORT_SQL, ["dataset"]),
    ("market_series", market.market_series, market.MARKET_SERIES_SQL, ["month_end"]),
    ("market_series_gaps", market.market_series_gaps, market.MARKET_SERIES_GAPS_SQL, ["month_end"]),
    ("group_top_row", samples.group_top_row, samples.GROUP_TOP_ROW_SQL, ["g1"]),
    ("size_distribution", portfolios.size_distribution, portfolios.SIZE_DISTRIBUTION_SQL, ["month_end", "probability"]),
    ("momentum_signal_panel", portfolios.momentum_signal_panel, portfolios.MOMENTUM_SIGNAL_PANEL_SQL,
     ["company_id", "month_end"]),
    ("forecasting_sample", forecast.forecasting_sample, forecast.FORECASTING_SAMPLE_SQL, ["company_id", "month_end"]),
    ("invalid_market_returns", forecast.invalid_market_returns, forecast.INVALID_MARKET_RETURNS_SQL,
     ["company_id", "month_end"]),
    ("company_missing_share", forecast.company_missing_share, forecast.COMPANY_MISSING_SHARE_SQL, ["company_id"]),
    ("largest_company_universe", forecast.largest_company_universe, forecast.LARGEST_COMPANY_UNIVERSE_SQL,
     ["target_month", "company_id"]),
    ("factor_loadings", forecast.factor_loadings, forecast.FACTOR_LOADINGS_SQL, ["target_month", "company_id"]),
    ("factor_history", forecast.factor_history, forecast.FACTOR_HISTORY_SQL, ["target_month"]),
    ("factor_on_date", forecast.factor_on_date, forecast.FACTOR_ON_DATE_SQL, ["target_month"]),
    ("training_factors", forecast.training_factors, forecast.TRAINING_FACTORS_SQL, ["target_month", "month_end"]),
    ("predictive_fit", forecast.predictive_fit, forecast.PREDICTIVE_FIT_SQL, ["target_month"]),
    ("factor_date_diagnostics", forecast.factor_date_diagnostics, forecast.FACTOR_DATE_DIAGNOSTICS_SQL, ["company_id"]),
    ("fundamentals_column_differences", fund.fundamentals_column_differences, fund.FUNDAMENTALS_COLUMN_DIFFERENCES_SQL,
     ["company_id", "month_end", "column_name"]),
    ("ticker_candidates", explore.ticker_candidates, explore.TICKER_CANDIDATES_SQL, ["request_id", "company_id"]),
    ("ticker_resolution", explore.ticker_resolution, explore.TICKER_RESOLUTION_SQL, ["request_id"]),
    ("company_history", explore.company_history, explore.COMPANY_HISTORY_SQL, ["request_id", "month_end"]),
    ("cap_reconciliation", explore.cap_reconciliation, explore.CAP_RECONCILIATION_SQL, ["request_id", "month_end"]),
    ("split_date_r2", evaluation.split_date_r2, evaluation.SPLIT_DATE_R2_SQL, ["month_end"]),
    ("split_date_r2_to_2010", evaluation.split_date_r2_to_2010, evaluation.SPLIT_DATE_R2_TO_2010_SQL, ["month_end"]),
    ("rolling_forecast", evaluation.rolling_forecast, evaluation.ROLLING_FORECAST_SQL, ["month_end"]),
    ("expanding_forecast", evaluation.expanding_forecast, evaluation.EXPANDING_FORECAST_SQL, ["month_end"]),
    ("rolling_oos_r2", evaluation.rolling_oos_r2, evaluation.ROLLING_OOS_R2_SQL, ["month_end"]),
    ("timing_backtest", evaluation.timing_backtest, evaluation.TIMING_BACKTEST_SQL, ["month_end"]),
    ("forecast_correlations", evaluation.forecast_correlations, evaluation.FORECAST_CORRELATIONS_SQL,
     ["column_a", "column_b"]),
    ("forecast_evaluation_table", evaluation.forecast_evaluation_table, evaluation.FORECAST_EVALUATION_TABLE_SQL,
     ["month_end"]),
    ("estimation_window_study", evaluation.estimation_window_study, evaluation.ESTIMATION_WINDOW_STUDY_SQL,
     ["window_years"]),
    ("earnings_surprise_study", earnings.earnings_surprise_study, earnings.EARNINGS_SURPRISE_STUDY_SQL,
     ["surprise_group", "event_month"]),
    ("identifier_history", identifiers.identifier_history, identifiers.IDENTIFIER_HISTORY_SQL, ["company_id", "valid_from"]),
    ("size_value_factors", factors.size_value_factors, factors.SIZE_VALUE_FACTORS_SQL, ["month_end"]),
    ("point_in_time_panel", value.point_in_time_panel, value.POINT_IN_TIME_PANEL_SQL, ["company_id", "month_end"]),
]

# The portfolio queries need months with at least 100 stocks, which only the larger tables have.
PORTFOLIO_CASES = [
    ("portfolio_breakpoints", portfolios.portfolio_breakpoints, portfolios.PORTFOLIO_BREAKPOINTS_SQL, ["month_end"]),
    ("portfolio_holdings", portfolios.portfolio_holdings, portfolios.PORTFOLIO_HOLDINGS_SQL, ["month_end", "company_id"]),
    ("strategy_returns", portfolios.strategy_returns, portfolios.STRATEGY_RETURNS_SQL, ["month_end", "strategy"]),
    ("strategy_cumulative_wide", portfolios.strategy_cumulative_wide, portfolios.STRATEGY_CUMULATIVE_WIDE_SQL,
     ["month_end"]),
    ("value_strategy_returns", value.value_strategy_returns, value.VALUE_STRATEGY_RETURNS_SQL, ["month_end", "strategy"]),
    ("strategy_trading_study", trading.strategy_trading_study, trading.STRATEGY_TRADING_STUDY_SQL, ["month_end", "strategy"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    path = f"{data_root}/{folder}"
    got = job(spark, path).toPandas()
    want = duck_for(path).execute(sql).fetchdf()
    assert_same_rows(got, want[list(got.columns)], keys)


@pytest.mark.parametrize("name,job,sql,keys", PORTFOLIO_CASES, ids=[c[0] for c in PORTFOLIO_CASES])
def test_portfolio_job_matches_reference_sql(spark, data_root, name, job, sql, keys):
    path = f"{data_root}/sf0.1"
    got = job(spark, path).toPandas()
    assert len(got) > 0
    want = duck_for(path).execute(sql).fetchdf()
    assert_same_rows(got, want[list(got.columns)], keys, rel=1e-8, abs_tol=1e-10)
