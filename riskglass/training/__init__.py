"""Fitting boosted, logistic and surrogate models from distributed aggregates."""
