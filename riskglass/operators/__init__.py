"""DataFrame transformations for data preparation, scoring, evaluation and explanation."""
