"""Fitted models exposed as Spark columns for scoring, what-if analysis and explanation."""
