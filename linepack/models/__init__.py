"""Forecasting models: per-series models fitted in parallel, or one model pooled over all series."""
