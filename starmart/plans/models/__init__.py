"""Forecasting models. Each is trained on data before a cutoff and evaluated on data after it."""

from datetime import date

TRAINING_CUTOFF = date(2025, 7, 1)
