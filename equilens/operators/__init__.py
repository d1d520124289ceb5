"""Reusable panel operators: windows, quality checks, quantiles, regressions, top-k."""
