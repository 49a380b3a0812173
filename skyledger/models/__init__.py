"""Models fitted on the fact tables: seasonal baselines, imputation, day-type clustering and next-day forecasts."""
